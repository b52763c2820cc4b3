"""What the risk jobs return, stated again in plain DuckDB SQL. Tests compare the two."""


def _json_object_sql(text: str) -> str:
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def _typed(document: str, name: str, sql_type: str, *json_types: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{name}') IN {[*json_types]}
        THEN try_cast({document} ->> '$.{name}' AS {sql_type}) END"""


def _decode_base64_sql(text: str) -> str:
    return f"try(decode(from_base64({text})))"


_CTES = f"""
WITH RECURSIVE
risk_objects AS (SELECT *, {_json_object_sql("msg_value")} AS doc FROM risk_events),
risk AS (
    SELECT seq, msg_value, doc, doc ->> '$.customer' AS customer,
        {_typed("doc", "score", "DOUBLE", "DOUBLE", "BIGINT", "UBIGINT")} AS score,
        CASE WHEN regexp_full_match(doc ->> '$.riskDate',
            '\\d{{4}}-\\d\\d-\\d\\dT([01]\\d|2[0-3]):\\d\\d:\\d\\d(\\.\\d+)?(Z|[+-]\\d\\d:\\d\\d)')
        THEN make_timestamp(epoch_us(try_cast(doc ->> '$.riskDate' AS TIMESTAMPTZ))) END AS risk_ts
    FROM risk_objects),
scores AS (
    SELECT DISTINCT seq, customer, score, risk_ts FROM risk
    WHERE customer IS NOT NULL AND score IS NOT NULL AND risk_ts IS NOT NULL),
change_objects AS (SELECT *, {_json_object_sql("msg_value")} AS doc FROM store_changes),
change_fields AS (
    SELECT seq, make_timestamp(epoch_us(received_at)) AS received_at, msg_value, doc,
        {_decode_base64_sql("doc ->> '$.key'")} AS store_key,
        {_decode_base64_sql("doc ->> '$.zSetEntries[0].element'")} AS first_member
    FROM change_objects),
changes AS (SELECT *, {_json_object_sql("first_member")} AS member FROM change_fields),
records AS (
    SELECT *, split_part(birth_day, '-', 1) AS birth_year
    FROM (SELECT seq, received_at, member ->> '$.email' AS email,
            member ->> '$.customerName' AS customer_name, member ->> '$.phone' AS phone,
            member ->> '$.birthDay' AS birth_day
        FROM changes)
    WHERE email IS NOT NULL AND birth_day IS NOT NULL),
latest_records AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq DESC) = 1),
years AS (
    SELECT email, try_cast(birth_year AS INT) AS birth_year FROM latest_records
    WHERE regexp_full_match(latest_records.birth_year, '[0-9]{{4}}'))
"""

CUSTOMER_BIRTH_YEAR_STREAM = f"{_CTES} SELECT email, birth_year FROM records"

RISK_SCORE_STREAM = f"{_CTES} SELECT customer, score::FLOAT AS score FROM risk"

DECODE_STORE_CHANGES = f"""{_CTES}
SELECT DISTINCT seq, store_key, doc ->> '$.existType' AS exist_type,
    {_typed("doc", "ch", "BOOLEAN", "BOOLEAN")} AS ch,
    {_typed("doc", "incr", "BOOLEAN", "BOOLEAN")} AS incr,
    CASE WHEN json_type(doc, '$.zSetEntries') = 'ARRAY'
        THEN json_array_length(doc, '$.zSetEntries')::INT END AS member_count,
    first_member
FROM changes
"""

CUSTOMER_MEMBERS_ALL_ENTRIES = f"""{_CTES},
entries AS (
    SELECT seq, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS member_no
    FROM (SELECT seq, json_extract(doc, '$.zSetEntries[*]') AS items FROM changes
        WHERE store_key = 'Customer')),
texts AS (SELECT *, {_decode_base64_sql("entry ->> '$.element'")} AS content FROM entries),
members AS (SELECT *, {_json_object_sql("content")} AS member FROM texts)
SELECT DISTINCT seq, member_no::INT AS member_no, member ->> '$.customerName' AS customer_name,
    member ->> '$.email' AS email, member ->> '$.phone' AS phone,
    member ->> '$.birthDay' AS birth_day
FROM members WHERE member IS NOT NULL
"""

QUARANTINE_RISK_MESSAGES = f"""{_CTES}
SELECT DISTINCT * FROM (
    SELECT 'risk_events' AS source, seq, CASE
        WHEN msg_value IS NULL THEN 'no_value' WHEN doc IS NULL THEN 'not_json'
        WHEN customer IS NULL THEN 'no_customer' WHEN score IS NULL THEN 'bad_score'
        WHEN risk_ts IS NULL THEN 'bad_date' END AS reason, msg_value
    FROM risk
    UNION ALL
    SELECT 'store_changes', seq, CASE
        WHEN msg_value IS NULL THEN 'no_value' WHEN doc IS NULL THEN 'not_json'
        WHEN store_key IS DISTINCT FROM 'Customer' THEN NULL
        WHEN (doc ->> '$.zSetEntries[0].element') IS NULL THEN 'no_member'
        WHEN member IS NULL THEN 'bad_member'
        WHEN (member ->> '$.email') IS NULL OR (member ->> '$.birthDay') IS NULL
            THEN 'missing_field' END, msg_value
    FROM changes)
WHERE reason IS NOT NULL
"""

CUSTOMER_TABLE_STREAM = f"""{_CTES}
SELECT email, customer_name, phone, birth_day, seq AS last_seq FROM latest_records
"""

CUSTOMER_HISTORY = f"""{_CTES},
openings AS (
    SELECT * FROM (SELECT DISTINCT *, [customer_name, phone, birth_day] AS details FROM records)
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY email ORDER BY seq))
SELECT email, (row_number() OVER w)::INT AS version_no, customer_name, phone, birth_day,
    received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM openings WINDOW w AS (PARTITION BY email ORDER BY seq)
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""{_CTES},
traits AS (
    SELECT email, 'e' || lower(trim(email, ' ')) AS trait FROM records
    UNION SELECT email, 'p' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM records),
links AS (SELECT DISTINCT a.email, b.email AS other FROM traits a JOIN traits b USING (trait)),
reach AS (
    SELECT email, other FROM links
    UNION SELECT reach.email, links.other FROM reach JOIN links ON reach.other = links.email)
SELECT email, min(other) AS cluster_email, count(*) AS cluster_size FROM reach GROUP BY email
"""

RISK_JOIN_STREAM = f"""{_CTES}
SELECT customer AS msg_key, customer, score::FLOAT AS score, email, birth_year
FROM risk JOIN records ON customer = email
"""

RISK_WITH_CURRENT_CUSTOMER_STREAM = f"""{_CTES}
SELECT risk.seq, customer, score::FLOAT AS score, birth_year
FROM risk LEFT JOIN latest_records ON customer = email
WHERE customer IS NOT NULL AND score IS NOT NULL
"""

RISK_WITH_CUSTOMER_AS_OF = f"""{_CTES}
SELECT s.seq, customer, score, risk_ts, r.seq AS record_seq, birth_year
FROM scores s LEFT JOIN records r ON customer = email AND received_at <= risk_ts
QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY received_at DESC, r.seq DESC) = 1
"""

NEW_CUSTOMER_SCORES_STREAM = f"""{_CTES}
SELECT DISTINCT r.seq AS record_seq, s.seq AS score_seq, email, risk_ts, score
FROM records r LEFT JOIN scores s
    ON customer = email AND risk_ts >= received_at AND risk_ts < received_at + INTERVAL 7 DAY
"""

RISK_JOIN_AUDIT = f"""{_CTES},
counts AS (
    SELECT address, count(*) FILTER (is_event) AS event_count,
        count(*) FILTER (NOT is_event) AS record_count
    FROM (SELECT customer AS address, true AS is_event FROM risk WHERE customer IS NOT NULL
        UNION ALL SELECT email, false FROM records)
    GROUP BY address)
SELECT *, event_count * record_count AS joined_rows, CASE
    WHEN event_count = 0 THEN 'no_scores' WHEN record_count = 1 THEN 'matched'
    WHEN record_count > 1 THEN 'multiplied'
    WHEN lower(trim(address, ' ')) IN (SELECT lower(trim(email, ' ')) FROM records) THEN 'near_miss'
    ELSE 'unknown' END AS verdict
FROM counts
"""

RISK_BY_BIRTH_YEAR = f"""{_CTES}
SELECT birth_year, count(DISTINCT email) AS customers, count(*) AS scores, avg(score) AS mean_score,
    stddev_samp(score) AS sd_score, min(score) AS min_score, median(score) AS median_score,
    max(score) AS max_score
FROM scores JOIN years ON customer = email GROUP BY birth_year
"""

RISK_RANK_IN_COHORT = f"""{_CTES},
members AS (
    SELECT email, birth_year // 10 * 10 AS birth_decade, score AS last_score
    FROM scores JOIN years ON customer = email
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY risk_ts DESC, seq DESC) = 1)
SELECT *, count(*) OVER (PARTITION BY birth_decade) AS cohort_size,
    percent_rank() OVER (PARTITION BY birth_decade ORDER BY last_score) AS percentile
FROM members
"""

RISK_AGE_REGRESSION = f"""{_CTES},
points AS (
    SELECT email, birth_year, avg(score) AS mean_score
    FROM scores JOIN years ON customer = email GROUP BY ALL),
fit AS (
    SELECT avg(birth_year) AS x, avg(mean_score) AS y,
        if(count(DISTINCT birth_year) > 1, regr_slope(mean_score, birth_year), 0) AS slope
    FROM points)
SELECT points.*, (SELECT y + slope * (birth_year - x) FROM fit) AS fitted_score,
    (SELECT slope FROM fit) AS slope
FROM points
"""

RISK_TREND_PER_CUSTOMER = f"""{_CTES},
numbered AS (
    SELECT *, row_number() OVER w AS age,
        (epoch_us(risk_ts) - epoch_us(first(risk_ts) OVER w)) / 86400e6 AS days
    FROM scores WINDOW w AS (PARTITION BY customer ORDER BY risk_ts DESC, seq DESC))
SELECT customer, count(*) AS scores, max(risk_ts) AS last_ts, arg_min(score, age) AS last_score,
    CASE WHEN count(*) >= 4 THEN avg(score) FILTER (age <= 4) END AS recent_mean,
    CASE WHEN count(*) >= 4 AND min(days) < 0 THEN regr_slope(score, days) END AS slope_per_day
FROM numbered GROUP BY customer
"""

RISK_CHANGE_ALERTS_STREAM = f"""{_CTES}
SELECT seq, customer, risk_ts, score,
    lag(score) OVER (PARTITION BY customer ORDER BY risk_ts, seq) AS previous_score
FROM scores QUALIFY abs(score - previous_score) >= 10
"""

ASSESSMENT_ELIGIBILITY = f"""{_CTES},
copies AS (
    SELECT member ->> '$.customer' AS customer,
        {_typed("member", "startTime", "BIGINT", "BIGINT", "UBIGINT")} AS start_ms,
        json_array_length(member, '$.stepMillis') AS steps
    FROM changes WHERE store_key = 'Assessment'),
tested AS (
    SELECT customer, count(*) AS tests, count(*) FILTER (steps >= 30) AS completed,
        epoch_ms((list(start_ms ORDER BY start_ms) FILTER (steps >= 30))[4]) AS eligible_ts
    FROM (SELECT customer, start_ms, max(steps) AS steps FROM copies
        WHERE customer IS NOT NULL AND start_ms IS NOT NULL GROUP BY ALL)
    GROUP BY customer)
SELECT customer, coalesce(max(tests), 0) AS tests, coalesce(max(completed), 0) AS completed,
    max(eligible_ts) AS eligible_ts, count(seq) AS scores,
    count(seq) FILTER (eligible_ts IS NULL OR risk_ts < eligible_ts) AS unsupported_scores
FROM tested FULL JOIN scores USING (customer) GROUP BY customer
"""

# The exact figures behind the estimating jobs and the model.
DATED_SCORES = f"{_CTES} SELECT customer, risk_ts, seq, score FROM scores"

EXACT_ACTIVE_CUSTOMERS = f"""{_CTES},
days AS (SELECT risk_ts::DATE AS risk_day, count(*) AS scores FROM scores GROUP BY ALL)
SELECT risk_day, days.scores,
    count(DISTINCT customer) FILTER (risk_day = risk_ts::DATE) AS customers_1d,
    count(DISTINCT customer) FILTER (risk_day - risk_ts::DATE < 7) AS customers_7d,
    count(DISTINCT customer) AS customers_30d
FROM days JOIN scores ON risk_ts::DATE BETWEEN risk_day - 29 AND risk_day GROUP BY ALL
"""

SORTED_SCORES_PER_COHORT = f"""{_CTES}
SELECT birth_year // 10 * 10 AS birth_decade, date_trunc('month', risk_ts)::DATE AS risk_month,
    list(score ORDER BY score) AS ascending
FROM scores JOIN years ON customer = email GROUP BY ALL
"""
