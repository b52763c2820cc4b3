"""DuckDB SQL reference queries that tests compare with the output of the train jobs."""

EVENT_CTES = """
entries AS (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts,
    make_timestamp(epoch_us(received_at)) AS received_at) FROM turnstile_entries),
arrivals AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts), if(direction = 'a', 'a', 'b') AS side
    FROM train_arrivals),
calls AS (
    SELECT * FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY line, train_id, ts ORDER BY seq) = 1)
"""

_CTES = f"""WITH RECURSIVE {EVENT_CTES},
steps AS (
    SELECT *, lag(station_id) OVER w AS seen_station_id, lag(direction) OVER w AS seen_direction,
        lag(side) OVER w AS seen_side, lag(train_status) OVER w AS seen_status,
        lag(ts) OVER w AS seen_ts, (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS seconds,
        lead(train_status) OVER w AS next_status
    FROM calls WINDOW w AS (PARTITION BY line, train_id ORDER BY ts)),
runs AS (
    SELECT * FROM steps
    WHERE train_status = 'in_service' AND seen_status = 'in_service'
        AND prev_station_id = seen_station_id)
"""

PLATFORM_HEADWAYS = f"""{_CTES}
SELECT line, station_id, side, count(*) AS headways, avg(gap) AS mean_s, max(gap) AS max_s,
    count(*) FILTER (gap > 600) AS over_plan, count(*) FILTER (gap < 120) AS bunched
FROM (
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS gap FROM calls
    WHERE train_status = 'in_service'
    WINDOW w AS (PARTITION BY line, station_id, side, ts::DATE ORDER BY ts))
WHERE gap IS NOT NULL GROUP BY ALL
"""

SEGMENT_RUN_TIMES = f"""{_CTES}
SELECT line, seen_station_id AS from_station_id, station_id AS to_station_id, count(*) AS runs,
    avg(seconds) AS mean_s, list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS p50_s,
    list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_s
FROM runs GROUP BY ALL
"""

RIDER_WAIT_TIMES = f"""{_CTES}
SELECT line, station_id, count(*) AS riders, count(*) FILTER (wait <= 3600) AS served,
    avg(wait) FILTER (wait <= 3600) AS mean_wait_s, max(wait) FILTER (wait <= 3600) AS max_wait_s
FROM (
    SELECT e.line, e.station_id, (epoch_us(a.ts) - epoch_us(e.ts)) / 1e6 AS wait
    FROM entries e ASOF LEFT JOIN (SELECT * FROM arrivals WHERE train_status = 'in_service') a
        ON a.line = e.line AND a.station_id = e.station_id AND e.ts <= a.ts)
WHERE line IS NOT NULL AND station_id IS NOT NULL GROUP BY ALL
"""

TRAVEL_TIMES_FROM_HUB = f"""{_CTES},
links AS (
    SELECT seen_station_id AS a, station_id AS b, floor(min(seconds))::BIGINT AS cost
    FROM runs GROUP BY ALL),
hub AS (
    SELECT station_id FROM entries WHERE station_id IS NOT NULL
    GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1),
walks AS (
    SELECT station_id, 0::BIGINT AS travel_s, 0 AS hops FROM hub
    UNION ALL
    SELECT b, min(travel_s + cost), hops + 1 FROM walks JOIN links ON station_id = a
    WHERE hops < (SELECT count(DISTINCT b) FROM links) GROUP BY b, hops)
SELECT station_id, (SELECT station_id FROM hub) AS origin_id, travel_s, hops FROM walks
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY travel_s, hops) = 1
"""

ARRIVAL_CHAIN_BREAKS = f"""{_CTES}
SELECT seq, line, train_id, prev_station_id, prev_direction, seen_station_id, seen_direction, CASE
    WHEN coalesce(prev_station_id, 0) = 0 OR coalesce(prev_direction, '') = '' THEN 'not_reported'
    WHEN prev_station_id != seen_station_id THEN 'other_station'
    WHEN prev_direction != seen_direction THEN 'other_direction' END AS reason
FROM steps WHERE seen_ts IS NOT NULL AND reason IS NOT NULL
"""

TRAIN_TRIPS = f"""{_CTES}
SELECT line, train_id, trip_no, side, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS calls,
    string_agg(station_id, '>' ORDER BY ts) AS route
FROM (
    SELECT *, count(*) FILTER (side IS DISTINCT FROM seen_side OR seconds > 1800)
        OVER (PARTITION BY line, train_id ORDER BY ts) AS trip_no
    FROM steps)
GROUP BY ALL
"""

BREAKDOWN_EPISODES = f"""{_CTES},
episodes AS (
    SELECT line, train_id, min(ts) AS start_ts, arg_min(station_id, ts) AS station_id,
        count(*) AS calls
    FROM (
        SELECT *, count(*) FILTER (train_status IS DISTINCT FROM seen_status)
            OVER (PARTITION BY line, train_id ORDER BY ts) AS spell
        FROM steps)
    WHERE train_status = 'broken_down' GROUP BY line, train_id, spell)
SELECT p.*,
    (SELECT min(ts) FROM calls c WHERE c.line = p.line AND c.train_id = p.train_id
        AND ts > start_ts AND train_status = 'in_service') AS recovered_ts,
    (SELECT count(*) FROM entries e WHERE e.line = p.line AND e.station_id = p.station_id
        AND ts >= start_ts AND ts < start_ts + INTERVAL 30 MINUTE) AS riders_affected
FROM episodes p
"""

TRAIN_LAST_SEEN_STREAM = f"""{_CTES}
SELECT line, train_id, ts AS last_ts, station_id, direction, train_status,
    train_status != 'out_of_service' AND ts < max(ts) OVER () - INTERVAL 10 MINUTE AS silent
FROM arrivals WHERE line IN ('red', 'blue', 'green')
QUALIFY row_number() OVER (PARTITION BY line, train_id ORDER BY ts DESC, seq DESC) = 1
"""

DEDUPE_ARRIVALS_STREAM = f"""{_CTES}
SELECT min(seq) AS seq, ts, station_id, train_id, direction, line, train_status, prev_station_id,
    prev_direction
FROM arrivals GROUP BY ALL
"""

# Holdout rows and actual values for the two models, without the predictions.
HELD_OUT_RUNS = f"""{_CTES}
SELECT seq, seconds AS actual_s FROM runs WHERE seen_ts::DATE = (SELECT max(ts)::DATE FROM arrivals)
"""

MEAN_TRAINING_RUN = f"""{_CTES}
SELECT avg(seconds) AS mean FROM runs WHERE ts::DATE < (SELECT max(ts)::DATE FROM arrivals)
"""

HELD_OUT_BREAKDOWNS = f"""{_CTES}
SELECT seq, next_status = 'broken_down' AS breaks_next FROM steps
WHERE train_status = 'in_service' AND next_status IS NOT NULL
    AND ts::DATE = (SELECT max(ts)::DATE FROM arrivals)
"""
