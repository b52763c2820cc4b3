"""What the board jobs return, stated again in plain DuckDB SQL. Tests compare the two."""

from signalbox.plans.network.sql import STATION_CTES
from signalbox.plans.trains.sql import EVENT_CTES

_BOARD_CTES = """
changes AS (
    SELECT seq, 1 AS phase, line, station_id, side, train_id, train_status, ts, train_id AS mover
    FROM arrivals
    UNION
    SELECT seq, 0, line, prev_station_id, if(prev_direction = 'a', 'a', 'b'), NULL, NULL, ts,
        train_id
    FROM arrivals WHERE prev_station_id != 0 AND prev_direction != ''),
occupancy AS (
    SELECT line, station_id, side, train_id, replace(train_status, '_', ' ') AS status,
        seq AS last_seq
    FROM changes
    QUALIFY 1 = row_number()
        OVER (PARTITION BY line, station_id, side ORDER BY seq DESC, phase DESC)),
board AS (
    SELECT r.*, a.train_id AS train_a, a.status AS status_a, b.train_id AS train_b,
        b.status AS status_b,
        (SELECT count(*) FROM entries e WHERE e.station_id = r.station_id) AS entries
    FROM roster r
    LEFT JOIN occupancy a ON a.line = r.line AND a.station_id = r.station_id AND a.side = 'a'
    LEFT JOIN occupancy b ON b.line = r.line AND b.station_id = r.station_id AND b.side = 'b')
"""

_WITH_CLAUSE = f"WITH {STATION_CTES}, {EVENT_CTES}, {_BOARD_CTES}"

KNOWN_PLATFORM_CHANGES = f"""{_WITH_CLAUSE}
SELECT * EXCLUDE (ts, mover) FROM changes SEMI JOIN roster USING (line, station_id)
"""

PLATFORM_OCCUPANCY_STREAM = f"{_WITH_CLAUSE} SELECT * FROM occupancy"

PLATFORM_OCCUPANCY_HISTORY = f"""{_WITH_CLAUSE}
SELECT seq, line, station_id, side, train_id, ts AS from_ts, lead(ts) OVER w AS to_ts,
    CASE lead(phase) OVER w WHEN 1 THEN 'replaced'
        WHEN 0 THEN if(lead(mover) OVER w = mover, 'departure', 'other_departure') END AS ended_by
FROM changes SEMI JOIN calls USING (seq)
WINDOW w AS (PARTITION BY line, station_id, side ORDER BY ts, seq, phase)
QUALIFY phase = 1
"""

GHOST_TRAINS = f"""{_WITH_CLAUSE},
shown AS (SELECT line, train_id, station_id, side FROM occupancy WHERE train_id IS NOT NULL),
truly AS (
    SELECT line, train_id, station_id, side FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY line, train_id ORDER BY ts DESC, seq DESC) = 1)
SELECT *, 'ghost' AS kind FROM (FROM shown EXCEPT FROM truly)
UNION ALL SELECT *, 'hidden' FROM (FROM truly EXCEPT FROM shown)
"""

CURRENT_WEATHER_STREAM = """
SELECT coalesce(arg_max(temperature, seq), 70)::FLOAT AS temperature,
    coalesce(arg_max(status, seq), 'sunny') AS status
FROM weather_readings
"""

STATUS_BOARD_END_TO_END = f"{_WITH_CLAUSE} SELECT * FROM board"

STATUS_BOARD_FROM_SENSORS = f"""WITH {STATION_CTES},
arrivals AS (
    SELECT * REPLACE ((date_trunc('ms', ts), seq) AS seq), if(direction = 'a', 'a', 'b') AS side,
        NULL::BIGINT AS prev_station_id, NULL::TEXT AS prev_direction
    FROM (
        FROM train_positions WHERE COLUMNS(*) IS NOT NULL
        QUALIFY 1 = row_number()
            OVER (PARTITION BY line, train_id ORDER BY date_trunc('ms', ts) DESC, seq DESC))),
entries AS (
    SELECT station_id, unnest(range(riders)) AS rider
    FROM (SELECT DISTINCT * FROM gate_counts WHERE COLUMNS(*) IS NOT NULL)),
{_BOARD_CTES}
SELECT * FROM board
"""

BOARD_REPORT = f"""{_WITH_CLAUSE}
SELECT line, station_id,
    row_number() OVER (ORDER BY line, stop_order NULLS LAST, station_id) AS row_no,
    CASE line WHEN 'blue' THEN '#1E90FF' WHEN 'green' THEN '#32CD32' ELSE '#DC143C' END AS colour,
    station_name, coalesce(train_a, '---') AS train_a, coalesce(train_b, '---') AS train_b, entries,
    (SELECT trunc(coalesce(arg_max(temperature, seq), 70))::INT FROM weather_readings
        WHERE isfinite(temperature)) AS temperature,
    (SELECT array_to_string(list_transform(
            string_split(replace(coalesce(arg_max(status, seq), 'sunny'), '_', ' '), ' '),
            lambda word: upper(word[1]) || lower(word[2:])), ' ')
        FROM weather_readings) AS weather
FROM board
"""

BOARD_HOURLY_SNAPSHOTS = f"""{_WITH_CLAUSE},
snapshots AS (
    SELECT line, station_id,
        unnest((SELECT list(DISTINCT date_trunc('hour', ts) + INTERVAL 1 HOUR) FROM entries))
            AS as_of
    FROM roster),
instants AS (
    SELECT * FROM changes QUALIFY 1 = row_number()
        OVER (PARTITION BY line, station_id, side, ts ORDER BY seq DESC, phase DESC)),
totals AS (
    SELECT DISTINCT station_id, ts, count(*) OVER (PARTITION BY station_id ORDER BY ts) AS total
    FROM entries)
SELECT s.*, a.train_id AS train_a, b.train_id AS train_b, coalesce(total, 0) AS entries
FROM snapshots s
ASOF LEFT JOIN (FROM instants WHERE side = 'a') a
    ON a.line = s.line AND a.station_id = s.station_id AND as_of > a.ts
ASOF LEFT JOIN (FROM instants WHERE side = 'b') b
    ON b.line = s.line AND b.station_id = s.station_id AND as_of > b.ts
ASOF LEFT JOIN totals t ON t.station_id = s.station_id AND as_of > t.ts
"""
