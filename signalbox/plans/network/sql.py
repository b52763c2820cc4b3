"""What the network jobs return, stated again in plain DuckDB SQL. Tests compare the two."""

STATION_CTES = """
classified AS (
    SELECT *, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' ELSE '' END
        AS first_line
    FROM stops),
served AS (
    SELECT 'red' AS line, * FROM classified WHERE red
    UNION ALL SELECT 'blue', * FROM classified WHERE blue
    UNION ALL SELECT 'green', * FROM classified WHERE green),
roster AS (
    SELECT first_line AS line, station_id, station_name, stop_order FROM classified
    WHERE first_line != ''
    QUALIFY row_number() OVER (PARTITION BY first_line, station_id ORDER BY stop_id DESC) = 1),
routes AS (
    SELECT line, station_id, station_name, stop_order, row_number() OVER w - 1 AS route_position,
        lag(station_id) OVER w AS neighbour_a, lead(station_id) OVER w AS neighbour_b
    FROM (SELECT * FROM served QUALIFY 1 = row_number()
        OVER (PARTITION BY line, station_id ORDER BY stop_order NULLS LAST, stop_id))
    WINDOW w AS (PARTITION BY line ORDER BY stop_order NULLS LAST, station_id))
"""

_STOP_FILE_CTES = """
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM stop_file_lines WHERE line_no > 1),
delivered AS (
    SELECT line_id, file_name, line_no, f,
        if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS stop_id,
        f[2] AS direction_id, f[3] AS stop_name, f[4] AS station_name,
        f[5] AS station_descriptive_name, try_cast(f[6] AS BIGINT) AS station_id,
        try_cast(f[7] AS INT) AS stop_order, lower(f[8]) = 'true' AS red,
        lower(f[9]) = 'true' AS blue, lower(f[10]) = 'true' AS green
    FROM split WHERE len(f) = 10),
fields AS (
    SELECT line_id, unnest(f) AS content,
        unnest(['stop_id', 'direction_id', 'stop_name', 'station_name', 'station_descriptive_name',
            'station_id', 'stop_order', 'red', 'blue', 'green']) AS column_name,
        unnest([NULL, 1, 70, 70, 200]) AS most
    FROM delivered),
violations AS (
    SELECT * FROM (
        SELECT line_id, column_name, CASE
            WHEN content IS NULL THEN if(column_name = 'stop_order', NULL, 'required')
            WHEN most IS NOT NULL THEN if(length(content) > most, 'too_long', NULL)
            WHEN column_name IN ('red', 'blue', 'green')
                THEN if(lower(content) IN ('true', 'false'), NULL, 'type')
            WHEN NOT regexp_full_match(content, '[+-]?[0-9]+')
                OR try_cast(content AS BIGINT) IS NULL
                OR column_name = 'stop_order' AND try_cast(content AS INT) IS NULL THEN 'type'
            END AS rule
        FROM fields)
    WHERE rule IS NOT NULL
    UNION ALL SELECT line_id, '*', 'field_count' FROM split WHERE len(f) != 10
    UNION ALL SELECT line_id, 'stop_id', 'duplicate_key' FROM delivered
        WHERE stop_id IN (SELECT stop_id FROM delivered GROUP BY stop_id HAVING count(*) > 1))
"""

STATION_TABLE_STREAM = f"""WITH {STATION_CTES}
SELECT station_id, station_name, stop_order, first_line AS line FROM classified
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY stop_id DESC) = 1
"""

LINE_ROSTER_STREAM = f"WITH {STATION_CTES} SELECT * FROM roster"

PUBLISH_LINE_ROSTER = LINE_ROSTER_STREAM

STOPS_BY_LINE = f"""WITH {STATION_CTES}
SELECT line, stop_id, station_id, station_name, stop_order, first_line FROM served
"""

LINE_TOPOLOGY = f"WITH {STATION_CTES} SELECT * FROM routes"

LINE_STATIONS_BY_NAME = f"""WITH {STATION_CTES}
SELECT line, station_name, station_id, stop_order,
    row_number() OVER (PARTITION BY line ORDER BY stop_order NULLS LAST, stop_id) - 1
        AS route_position,
    stop_count, id_count
FROM (
    SELECT *, count(*) OVER w AS stop_count, count(DISTINCT station_id) OVER w AS id_count
    FROM served WINDOW w AS (PARTITION BY line, station_name)
    QUALIFY 1 = row_number()
        OVER (PARTITION BY line, station_name ORDER BY stop_order NULLS LAST, stop_id))
"""

OFF_ROUTE_HOPS = f"""WITH {STATION_CTES},
hops AS (
    SELECT line, prev_station_id, station_id, count(DISTINCT seq) AS hops FROM train_arrivals
    WHERE prev_station_id NOT IN (0, station_id) GROUP BY ALL)
SELECT h.*, if(a.line IS NULL OR b.line IS NULL, 'off_line', 'skip') AS reason,
    abs(a.route_position - b.route_position) - 1 AS skipped
FROM hops h
LEFT JOIN routes a ON a.line = h.line AND a.station_id = h.prev_station_id
LEFT JOIN routes b ON b.line = h.line AND b.station_id = h.station_id
WHERE skipped IS DISTINCT FROM 0
"""

NETWORK_COMPONENTS = """WITH RECURSIVE
links AS (
    SELECT prev_station_id AS a, station_id AS b FROM train_arrivals WHERE prev_station_id != 0
    UNION SELECT station_id, prev_station_id FROM train_arrivals WHERE prev_station_id != 0),
stations AS (
    SELECT station_id FROM stops UNION SELECT station_id FROM train_arrivals
    UNION SELECT a FROM links),
reach AS (
    SELECT station_id, station_id AS other FROM stations
    UNION SELECT station_id, b FROM reach JOIN links ON other = a)
SELECT station_id, min(other) AS component_id, count(*) AS component_size FROM reach GROUP BY ALL
"""

STATION_REFERENCE_AUDIT = """
SELECT id AS station_id,
    (SELECT count(*) FROM stops WHERE station_id = id) AS stop_rows,
    (SELECT count(*) FROM turnstile_entries WHERE station_id = id) AS entry_rows,
    (SELECT count(*) FROM train_arrivals WHERE station_id = id) AS arrival_rows,
    (SELECT count(*) FROM ridership_months WHERE station_id = id) AS ridership_rows,
    (SELECT count(DISTINCT station_name) FROM stops WHERE station_id = id) AS spellings,
    EXISTS (SELECT 1 FROM stops a JOIN stops b USING (station_name)
        WHERE a.station_id = id AND b.station_id != a.station_id) AS has_namesake,
    (SELECT count(e.station_name)
        FROM turnstile_entries e ANTI JOIN stops USING (station_id, station_name)
        WHERE e.station_id = id) AS misnamed_entries
FROM (SELECT station_id AS id FROM stops UNION SELECT station_id FROM turnstile_entries
    UNION SELECT station_id FROM train_arrivals UNION SELECT station_id FROM ridership_months)
WHERE id IS NOT NULL
"""

STOP_FILE_VIOLATIONS = f"""WITH {_STOP_FILE_CTES}
SELECT line_id, column_name, rule, file_name, line_no FROM violations JOIN split USING (line_id)
"""

LOAD_STOP_FILES = f"""WITH {_STOP_FILE_CTES}
SELECT * EXCLUDE (line_id, file_name, line_no, f) FROM delivered
WHERE file_name NOT IN (SELECT file_name FROM violations JOIN split USING (line_id))
"""

MERGE_STOP_FILES = f"""WITH {_STOP_FILE_CTES},
winners AS (
    SELECT * EXCLUDE (line_id, file_name, line_no, f) FROM delivered
    WHERE line_id NOT IN (SELECT line_id FROM violations WHERE rule != 'duplicate_key')
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY line_id DESC) = 1),
changed AS (SELECT * FROM winners EXCEPT SELECT * FROM stops)
SELECT *, if(stop_id IN (SELECT stop_id FROM stops), 'updated', 'inserted') AS change FROM changed
UNION ALL SELECT *, 'unchanged' FROM stops WHERE stop_id NOT IN (SELECT stop_id FROM changed)
"""
