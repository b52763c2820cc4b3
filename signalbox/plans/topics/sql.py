"""DuckDB reference queries for the jobs on undecoded topics. Tests compare them with the job output."""

CHANGELOG_SNAPSHOTS = """
SELECT topic, lower(hex(msg_key)) AS key_hex, max(seq) AS seq,
    lower(hex(arg_max(msg_value, seq))) AS value_hex, count(DISTINCT seq) AS versions
FROM broker_log
WHERE topic IN ('transit.stations.table.v1', 'TURNSTILE_SUMMARY')
    AND msg_key IS NOT NULL AND msg_value IS NOT NULL
GROUP BY topic, msg_key
"""

READ_TOPIC_FROM_LATEST = """
WITH turnstile AS (SELECT * FROM broker_log WHERE topic = 'transit.station.turnstile.v1')
SELECT DISTINCT seq, partition_id, msg_offset, lower(hex(msg_key)) AS key_hex,
    lower(hex(msg_value)) AS value_hex
FROM turnstile m
WHERE NOT EXISTS (
    SELECT 1 FROM turnstile past
    WHERE past.partition_id = m.partition_id AND past.msg_offset >= m.msg_offset
        AND past.received_at < TIMESTAMPTZ '2024-02-26 07:30:00+00')
"""

TOPIC_OFFSET_GAPS = """
SELECT topic, partition_id, lag(msg_offset) OVER w + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER w - 1 AS missing, noticed_at
FROM (
    SELECT topic, partition_id, msg_offset, make_timestamp(epoch_us(min(received_at))) AS noticed_at
    FROM broker_log GROUP BY ALL)
WINDOW w AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
"""
