"""What the ridership jobs return, stated again in plain DuckDB SQL. Tests compare the two."""

from signalbox.plans.network.sql import STATION_CTES
from signalbox.plans.trains.sql import EVENT_CTES


def _round_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN round_even({column}, 0)::BIGINT END"


def _day_type_sql(ts: str) -> str:
    return f"CASE isodow({ts}) WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday' ELSE 'weekday' END"


_CTES = f"""WITH {STATION_CTES}, {EVENT_CTES},
riders AS (
    SELECT *, date_trunc('hour', ts) AS hour_start FROM entries WHERE station_id IS NOT NULL),
readings AS (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM weather_readings),
profile AS (
    SELECT station_id, row_no, {_round_sql("avg_weekday_rides")} AS weekday_rides,
        {_round_sql("avg_saturday_rides")} AS saturday_rides,
        {_round_sql("avg_sunday_holiday_rides")} AS sunday_rides
    FROM stops LEFT JOIN ridership_months USING (station_id)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY row_no) = 1),
typical AS (
    SELECT station_id, unnest(['weekday', 'saturday', 'sunday']) AS day_type,
        unnest([weekday_rides, saturday_rides, sunday_rides]) AS daily_rides
    FROM profile),
demand AS (
    SELECT t.*, c.hour_of_day IS NOT NULL AS filed,
        CASE WHEN isfinite(ridership_ratio) THEN daily_rides * ridership_ratio END AS expected
    FROM (SELECT *, unnest(range(24)) AS hour_of_day FROM typical) t
    LEFT JOIN ridership_curve c ON c.hour_of_day = t.hour_of_day)
"""

TURNSTILE_SUMMARY_STREAM = f"""{_CTES}
SELECT station_id, count(*) AS entries FROM riders GROUP BY ALL
"""

HOURLY_ENTRIES_STREAM = f"""{_CTES}
SELECT station_id, hour_start, count(*) AS entries,
    count(*) FILTER (received_at > ts + INTERVAL 10 MINUTE) AS late_entries
FROM riders GROUP BY ALL
"""

LINE_LOAD_SLIDING_STREAM = f"""{_CTES}
SELECT line, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS entries
FROM (
    SELECT line, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM entries WHERE line IN ('red', 'blue', 'green'))
GROUP BY ALL
"""

TURNSTILE_SESSIONS_STREAM = f"""{_CTES},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY station_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM riders)
SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS entries
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY ts) AS spell
    FROM marked)
GROUP BY station_id, spell
"""

STATION_CROWDING_STREAM = f"""{_CTES}
SELECT line, station_id, hour_start, coalesce(e.n, 0) AS entries, coalesce(t.n, 0) AS trains,
    coalesce(e.n, 0) / t.n AS riders_per_train
FROM (SELECT line, station_id, hour_start, count(*) AS n FROM riders GROUP BY ALL) e
FULL JOIN (
    SELECT line, station_id, date_trunc('hour', ts) AS hour_start,
        count(DISTINCT (train_id, ts)) AS n
    FROM arrivals WHERE train_status = 'in_service' GROUP BY ALL) t
    USING (line, station_id, hour_start)
WHERE line IN ('red', 'blue', 'green')
"""

COUNT_LATEST_ENTRIES_STREAM = f"""{_CTES}
SELECT station_id, count(DISTINCT seq) FILTER (stands) AS entries,
    count(DISTINCT seq) FILTER (NOT stands) AS overwritten
FROM (SELECT *, seq = max(seq) OVER (PARTITION BY ts) AS stands FROM entries)
WHERE station_id IS NOT NULL GROUP BY ALL
"""

DAILY_ENTRIES_MERGE = f"""{_CTES}
SELECT ts::DATE AS service_day, station_id, count(*) AS entries,
    count(*) FILTER (received_at::DATE > ts::DATE) AS late_entries,
    max(received_at)::DATE AS last_load
FROM (SELECT DISTINCT * FROM riders) GROUP BY ALL
"""

RIDERSHIP_ROLLUP = f"""{_CTES}
SELECT CASE grouping(service_day, line, station_id)
        WHEN 0 THEN 'station' WHEN 1 THEN 'line' WHEN 3 THEN 'day' ELSE 'total' END AS grain,
    service_day, line, station_id, count(*) AS entries, count(DISTINCT station_id) AS station_count
FROM (SELECT *, ts::DATE AS service_day FROM riders WHERE line IS NOT NULL)
GROUP BY ROLLUP (service_day, line, station_id)
"""

BUSIEST_STATIONS_PER_DAY = f"""{_CTES}
SELECT service_day, line,
    row_number() OVER (PARTITION BY service_day, line ORDER BY n DESC, station_id)::INT AS place,
    station_id, station_name, n AS entries,
    n / sum(n) OVER (PARTITION BY service_day, line) AS share
FROM (SELECT ts::DATE AS service_day, line, station_id, count(*) AS n FROM riders GROUP BY ALL)
JOIN (SELECT line, station_id, arg_max(station_name, stop_id) AS station_name
    FROM served GROUP BY ALL) USING (line, station_id)
QUALIFY place <= 10
"""

STATION_PEAK_HOUR = f"""{_CTES}
SELECT * FROM (
    SELECT station_id, ts AS peak_start,
        count(*) OVER (PARTITION BY station_id ORDER BY epoch_us(ts)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS peak_entries,
        count(*) OVER (PARTITION BY station_id) AS total_entries
    FROM riders)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY peak_entries DESC, peak_start) = 1
"""

ENTRY_SURGES = f"""{_CTES}
SELECT station_id, hour_start, n AS entries,
    (sum(n) OVER (PARTITION BY station_id, hour(hour_start)) - n)
        / (SELECT nullif(count(DISTINCT ts::DATE) - 1, 0) FROM entries) AS usual
FROM (SELECT station_id, hour_start, count(DISTINCT seq) AS n FROM riders GROUP BY ALL)
QUALIFY n >= 20 AND n >= 4 * usual
"""

ENTRIES_BY_WEATHER = f"""{_CTES},
skies AS (
    SELECT ts, arg_max(status, seq) AS sky FROM readings WHERE status IS NOT NULL GROUP BY ts),
warmth AS (
    SELECT ts, arg_max(temperature, seq)::DOUBLE AS degrees FROM readings
    WHERE isfinite(temperature) GROUP BY ts)
SELECT station_id, coalesce(sky, 'sunny') AS status,
    (floor(coalesce(degrees, 70) / 10) * 10)::INT AS band, count(*) AS entries
FROM riders e ASOF LEFT JOIN skies s ON e.ts >= s.ts ASOF LEFT JOIN warmth w ON e.ts >= w.ts
GROUP BY ALL
"""

RIDERSHIP_PROFILE = f"{_CTES} SELECT * FROM profile"

EXPECTED_ENTRIES = f"""{_CTES}
SELECT station_id, day_type, hour_of_day::INT AS hour_of_day, daily_rides,
    if(expected < 0, 0, floor(expected))::BIGINT AS hour_entries,
    if(expected < 0, 0, floor(expected / 12))::BIGINT AS step_entries
FROM demand WHERE filed
"""

EXPECTED_GATE_COUNTS = f"""{_CTES}
SELECT *, riders - expected AS excess FROM (
    SELECT DISTINCT seq, ts, g.station_id, g.riders,
        if(d.expected < 0, 0, floor(d.expected / 12))::BIGINT AS expected
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM gate_counts) g
    LEFT JOIN demand d ON d.station_id = g.station_id AND hour_of_day = hour(ts)
        AND day_type = {_day_type_sql("ts")}
    WHERE g.station_id IS NOT NULL)
"""

ACTUAL_VS_EXPECTED_ENTRIES = f"""{_CTES},
hours AS (
    SELECT station_id, service_day + to_hours(hour_of_day) AS hour_start, expected
    FROM (SELECT DISTINCT ts::DATE AS service_day FROM entries)
    JOIN demand ON day_type = {_day_type_sql("service_day")})
SELECT station_id, hour_start, count(seq) AS actual, expected, count(seq) - expected AS excess
FROM hours LEFT JOIN riders USING (station_id, hour_start) GROUP BY station_id, hour_start, expected
"""

REFIT_DEMAND_CURVE = f"""{_CTES},
counts AS (
    SELECT line, {_day_type_sql("ts")} AS day_type, hour(ts) AS hour_of_day, count(*) AS n
    FROM entries WHERE line IN ('red', 'blue', 'green') GROUP BY ALL),
totals AS (SELECT line, day_type, sum(n) AS total FROM counts GROUP BY ALL)
SELECT line, day_type, hour_of_day::INT AS hour_of_day, coalesce(n, 0) AS entries,
    coalesce(n, 0) / total AS fitted_ratio, ridership_ratio AS filed_ratio
FROM (SELECT *, unnest(range(24)) AS hour_of_day FROM totals)
LEFT JOIN counts USING (line, day_type, hour_of_day) LEFT JOIN ridership_curve USING (hour_of_day)
"""

# The exact figures behind the estimating jobs and the models.
SORTED_DELIVERY_LAGS = """
SELECT feed, date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
    list_sort(list(floor((epoch_us(received_at) - epoch_us(ts)) / 1000)::BIGINT)) AS ascending
FROM (SELECT 'turnstile_entries' AS feed, ts, received_at FROM turnstile_entries
    UNION ALL SELECT 'train_arrivals', ts, received_at FROM train_arrivals)
GROUP BY ALL
"""

HELD_OUT_HOURS = f"""{_CTES},
training AS (SELECT * FROM riders WHERE ts::DATE < (SELECT max(ts)::DATE FROM riders)),
levels AS (
    SELECT station_id, count(*) / 24 / (SELECT count(DISTINCT ts::DATE) FROM training) AS baseline
    FROM training GROUP BY station_id),
hours AS (
    SELECT *, (SELECT max(ts)::DATE FROM riders) + to_hours(unnest(range(24))) AS hour_start
    FROM levels)
SELECT station_id, hour_start, count(seq) AS actual, baseline
FROM hours LEFT JOIN riders USING (station_id, hour_start) GROUP BY ALL
"""

WEEKDAY_HOUR_COUNTS = f"""{_CTES}
SELECT station_id, hour(ts) AS hour_of_day, count(*) AS riders FROM riders
WHERE isodow(ts) <= 5 GROUP BY ALL
"""
