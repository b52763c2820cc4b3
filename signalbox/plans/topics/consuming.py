"""Jobs that consume raw topics: decoding, quarantine, snapshots, SQL and message loss detection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.keyed import latest_by_key, union_feeds, stack
from signalbox.operators.ordered import SlicedWindow
from signalbox.operators.payloads import filter_well_formed
from signalbox.plans.topics.feeds import (
    ARRIVALS,
    COUNTS,
    EVENT_KEY_SCHEMA,
    FEEDS,
    STATIONS,
    TURNSTILE,
    WEATHER,
)
from signalbox.plans.topics.publishing import add_hex_columns
from signalbox.run import Run
from signalbox.sources import kafka
from signalbox.sources.feeds import Feed, parse_feed_declarations, query_feeds
from signalbox.sources.quarantine import quarantine_invalid_messages
from signalbox.sources.stored import BatchTable
from signalbox.sources.tables import DataSource, Sources, get_column_names, read_table
from signalbox.sources.topics import MESSAGE_ID_COLUMNS, read_topic, subscribe
from signalbox.streaming.sinks import (
    append_deduplicated,
    await_streams,
    write_changelog,
)

MORNING_SHIFT_START = "2024-02-26T07:30:00Z"
OFFSETS_PER_SLICE = 2**18

TRANSIT_VIEWS = {
    "arrivals": ARRIVALS,
    "turnstile": TURNSTILE,
    "weather": WEATHER,
    "stations": STATIONS,
    "summaries": COUNTS,
}

RIDERS_PER_STATION = """
WITH riders AS (
    SELECT station_id, count(*) AS entries, count(DISTINCT line) AS line_count
    FROM turnstile GROUP BY station_id),
announced AS (
    SELECT station_id, max_by(station_name, seq) AS station_name FROM stations GROUP BY station_id)
SELECT station_id, station_name, entries, line_count
FROM riders LEFT JOIN announced USING (station_id)
"""

TURNSTILE_SUMMARY = (
    "SELECT station_id, count(*) AS count FROM turnstile GROUP BY station_id"
)


def _decode_to_table(
    feed: Feed, data: DataSource, run: Run, table_name: str, *extra_cols: str
) -> DataFrame:
    """Decode a feed into a table. Malformed values are dropped; malformed keys give a null ``key_ms``."""
    decoded = filter_well_formed(
        feed.decode(subscribe(run.spark, data, feed.topic), EVENT_KEY_SCHEMA)
    )
    typed = decoded.select("seq", *extra_cols, "key_ms", *feed.schema.names)
    return run.table(table_name).add(typed.dropDuplicates(["seq"]))


def decode_arrival_topics(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Decode the arrival topics of all stations, matched by one pattern, into a typed table."""
    return _decode_to_table(
        ARRIVALS, data, run or Run.fresh(spark), "arrivals", "topic"
    )


def decode_turnstile_topic(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Decode the turnstile topic into a typed table of riders."""
    return _decode_to_table(TURNSTILE, data, run or Run.fresh(spark), "riders")


def decode_weather_topic(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Decode the weather topic into a typed table of readings."""
    return _decode_to_table(WEATHER, data, run or Run.fresh(spark), "weather")


def collect_validated_messages(decoded_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw messages of decoded feeds, each with its ``feed`` and, if malformed, a ``reason``."""
    raw_feeds = {
        name: df.select(*get_column_names("broker_log"), "reason")
        for name, df in decoded_feeds.items()
    }
    return union_feeds(**raw_feeds).withColumnRenamed("kind", "feed")


def quarantine_transit_messages(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Quarantine the malformed messages of all five feeds, with their bytes, log position and reason."""
    run = run or Run.fresh(spark)
    validated = collect_validated_messages(
        {name: feed.read_all(spark, data) for name, feed in FEEDS.items()}
    )
    quarantined = quarantine_invalid_messages(validated, run.table("transit_messages"))
    return (
        add_hex_columns(quarantined)
        .select("seq", "feed", "reason", "value_hex")
        .distinct()
    )


def changelog_snapshots(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Build a snapshot table from each changelog topic, keeping the latest raw value per key."""
    run = run or Run.fresh(spark)
    snapshots = []
    for feed in (STATIONS, COUNTS):
        updates = read_topic(spark, data, feed.topic).dropna(
            subset=["msg_key", "msg_value"]
        )
        latest = updates.groupBy("msg_key", "topic").agg(
            F.max("seq").alias("seq"),
            F.max_by("msg_value", "seq").alias("msg_value"),
            F.count_distinct("seq").alias("versions"),
        )
        snapshots.append(run.table(feed.topic).add(latest))
    return add_hex_columns(stack(*snapshots)).select(
        "topic", "key_hex", "seq", "value_hex", "versions"
    )


def sql_over_topics(
    spark: SparkSession,
    data: DataSource,
    views: Mapping[str, Feed] = TRANSIT_VIEWS,
    *,
    sql: str = RIDERS_PER_STATION,
) -> DataFrame:
    """Run a Spark SQL query over typed views of the raw topics; by default, riders per station.

    Each view is a `Feed`: a topic with an Avro or JSON schema. The default views
    are ``arrivals``, ``turnstile``, ``weather``, ``stations`` and ``summaries``.
    """
    return query_feeds(spark, data, sql, views)


def sql_changelog(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    sql: str,
    keys: str,
    topic: str,
    views: str | Mapping[str, Feed] | None = None,
) -> DataFrame:
    """Run a streaming SQL query over raw topics and publish its updated rows as a changelog.

    ``views`` is a mapping of feeds or a string for `parse_feed_declarations`, and defaults to the
    views of `sql_over_topics`. The result must be unique on ``keys``, a comma-separated list of
    column names. A single key is serialized as text and a composite key as a JSON object. Field
    names are published in upper case. Rows are upserted but never deleted. Returns ``msg_key`` and
    the result columns as a consumer would reconstruct them from the changelog.
    """
    views = (
        parse_feed_declarations(views)
        if isinstance(views, str)
        else views or TRANSIT_VIEWS
    )
    result = query_feeds(spark, data, sql, views, streaming=True)
    output_df = result.toDF(*map(str.upper, result.columns))
    fields = {name: F.col(f"`{name}`") for name in output_df.columns}
    first_key, *other_keys = (F.col(name.strip().upper()) for name in keys.split(","))
    key = F.to_json(F.struct(first_key, *other_keys)) if other_keys else first_key
    changelog = await_streams(
        write_changelog(output_df, run or Run.fresh(spark), topic, key, fields)
    )
    latest = latest_by_key(
        changelog.select("msg_key", "seq", "msg_value"), ["msg_key"], ["seq"]
    )
    parsed_value = F.from_json(
        F.col("msg_value").cast("string"), output_df.schema
    ).alias("row")
    snapshot = latest.select(F.col("msg_key").cast("string"), parsed_value).select(
        "msg_key", "row.*"
    )
    return snapshot.toDF("msg_key", *result.columns)


def continuous_sql_changelog(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    sql: str = TURNSTILE_SUMMARY,
    keys: str = "station_id",
    topic: str = COUNTS.topic,
    views: str | Mapping[str, Feed] | None = None,
) -> DataFrame:
    """Publish the board's summary topic from the Avro turnstile topic with a streaming SQL query.

    Takes the same options as `sql_changelog`. The published ``COUNT`` is returned as ``entries``.
    """
    snapshot = sql_changelog(
        spark, data, run, sql=sql, keys=keys, topic=topic, views=views
    )
    return snapshot.withColumnRenamed("count", "entries")


def follow_topic(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    topic: str = TURNSTILE.topic,
    starting: str = "earliest",
    at: str | None = None,
) -> DataFrame:
    """Copy a topic's deduplicated messages, starting from its ``earliest`` or ``latest`` offsets.

    The latest offsets are resolved as of now, or as of the timestamp ``at``. They are checkpointed
    on the first start, so a restarted job resumes where it stopped instead of skipping ahead again.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    run = run or Run.fresh(spark)
    sources = Sources.of(data)
    if starting == "earliest":
        stream = read_topic(spark, sources, topic, streaming=True)
    elif kafka.is_kafka_url(sources.locate("broker_log")):
        stream = read_topic(
            spark, _with_starting_timestamp(spark, sources, at), topic, streaming=True
        )
    else:
        stream = _stream_from_latest_offsets(sources, run, topic, at)
    output_table = run.period_table("messages", stream.schema, at="received_at")
    return await_streams(
        append_deduplicated(stream, run, output_table, MESSAGE_ID_COLUMNS)
    )


def _with_starting_timestamp(
    spark: SparkSession, sources: Sources, at: str | None
) -> Sources:
    """Add Kafka options so the broker resolves the starting offsets without reading earlier messages."""
    start_options = {"startingOffsets": "latest"}
    if at is not None:
        millis = (
            spark.range(1).select(F.unix_millis(F.lit(at).cast("timestamp"))).first()[0]
        )
        start_options = {
            "startingTimestamp": str(millis),
            "startingOffsetsByTimestampStrategy": "latest",
        }
    return replace(sources, options={**start_options, **sources.options})


def _stream_from_latest_offsets(
    sources: Sources, run: Run, topic: str, at: str | None
) -> DataFrame:
    """Stream a file-backed topic from after the per-partition offsets recorded on the first start."""
    offset = F.coalesce("msg_offset", "seq")
    history = read_topic(run.spark, sources, topic)
    if at is not None:
        history = history.filter(F.col("received_at") < F.lit(at).cast("timestamp"))
    skipped_offsets = BatchTable(run.spark, f"{run.checkpoint}/skipped_offsets")
    skipped_offsets.commit(
        history.groupBy("partition_id").agg(F.max(offset).alias("skip")), batch=0
    )
    stream = read_topic(run.spark, sources, topic, streaming=True)
    joined = stream.join(skipped_offsets.current(), "partition_id", "left")
    return joined.filter(F.isnull("skip") | (offset > F.col("skip"))).select(
        *stream.columns
    )


def read_topic_from_latest(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    topic: str = TURNSTILE.topic,
    starting: str = "latest",
    at: str = MORNING_SHIFT_START,
) -> DataFrame:
    """Return the hex-encoded messages received by a consumer that subscribed at timestamp ``at``."""
    messages = follow_topic(spark, data, run, topic=topic, starting=starting, at=at)
    return add_hex_columns(messages).select(
        "seq", "partition_id", "msg_offset", "key_hex", "value_hex"
    )


def topic_offset_gaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect lost messages by listing the offset ranges missing from each partition.

    Raises ``ValueError`` for a log that has not passed through a broker, since it has no offsets.
    """
    log = read_table(spark, data, "broker_log")
    is_file_source = not kafka.is_kafka_url(Sources.of(data).locate("broker_log"))
    if is_file_source and not log.filter("msg_offset IS NULL").isEmpty():
        raise ValueError("The log has messages without a broker's offset")
    offsets = log.groupBy("topic", "partition_id", "msg_offset").agg(
        F.min("received_at").alias("noticed_at")
    )
    slice_id = F.floor(F.col("msg_offset") / OFFSETS_PER_SLICE)
    partition_window = SlicedWindow(["topic", "partition_id"], ["msg_offset"], slice_id)
    return (
        partition_window.neighbours(offsets, previous=["msg_offset"])
        .filter("msg_offset > previous.msg_offset + 1")
        .selectExpr(
            "topic",
            "partition_id",
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous.msg_offset - 1 AS missing",
            "noticed_at",
        )
    )
