"""Jobs that publish sensor readings as Avro messages keyed by event time.

Each job streams its source, quarantines readings that do not conform to its schema, and appends
the rest to its output topic log. Published readings are tracked so that redelivered ones are
deduplicated, and a rerun reads only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.clock import DAY, HOUR
from signalbox.functions.values import to_lower_hex
from signalbox.operators.keyed import union_feeds
from signalbox.operators.ordered import SlicedWindow
from signalbox.operators.payloads import any_null, encode_avro, split_malformed
from signalbox.plans.topics.feeds import (
    ARRIVALS,
    EVENT_KEY_SCHEMA,
    TURNSTILE,
    TURNSTILE_PARTITIONS,
    WEATHER,
)
from signalbox.run import Run
from signalbox.session import repartition_for_explode
from signalbox.sources import kafka
from signalbox.sources.feeds import Feed
from signalbox.sources.stored import BatchTable
from signalbox.sources.tables import SCHEMAS, DataSource, stream_table
from signalbox.sources.topics import (
    TOPIC_LOG,
    assign_seq,
    write_routed_topics,
    write_topic,
)
from signalbox.streaming.sinks import await_streams, start, write_batches
from signalbox.streaming.state import KeyedHistory, store_new_rows

RIDERS_PER_CHUNK = 10_000


def add_previous_platform(positions: DataFrame) -> DataFrame:
    """Add the train's previous platform, if any, to each distinct position record."""
    train_window = SlicedWindow(["train_id", "line"], ["ts", "seq"])
    return train_window.neighbours(
        positions, previous=["station_id", "direction"]
    ).selectExpr(
        *positions.columns,
        "previous.station_id AS prev_station_id",
        "previous.direction AS prev_direction",
    )


def expand_entries(readings: DataFrame, count_col: str = "riders") -> DataFrame:
    """Explode each reading into one row per rider, numbered by ``rider_no``.

    Counts below one produce no rows. Readings are first split into chunks and repartitioned, so a
    large count cannot overload a single task.
    """
    chunk_size = RIDERS_PER_CHUNK
    chunks = readings.filter(F.col(count_col) > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count_col, F.lit(chunk_size)))
    )
    chunks = repartition_for_explode(chunks, *chunks.columns)
    chunk_end = F.col("_first") + F.least(
        F.col(count_col) - F.col("_first"), F.lit(chunk_size - 1)
    )
    riders = chunks.withColumn("rider_no", F.explode(F.sequence("_first", chunk_end)))
    return riders.drop("_first", count_col)


def add_hex_columns(messages: DataFrame) -> DataFrame:
    """Add each message's hex-encoded key and value as ``key_hex`` and ``value_hex``."""
    return messages.withColumns(
        {"key_hex": to_lower_hex("msg_key"), "value_hex": to_lower_hex("msg_value")}
    )


def _publish(
    readings: DataFrame,
    run: Run,
    log: BatchTable,
    publish_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Quarantine readings with null fields, pass the rest to ``publish_batch``, and return the log."""
    validated = readings.withColumn(
        "reason", F.when(any_null(readings.columns), "missing_field")
    )
    quarantine = run.table("quarantine", validated.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = split_malformed(batch_df)
        quarantine.commit(invalid_df, batch_id)
        publish_batch(valid_df, batch_id)

    return await_streams(write_batches(validated, run, log, process_batch))


def _encode_readings(readings: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    keyed = readings.withColumn("key_ms", F.unix_millis("ts"))
    return encode_avro(keyed, EVENT_KEY_SCHEMA, feed.schema).select(
        *extra_cols, "msg_key", "msg_value"
    )


def publish_arrivals(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    template: str = ARRIVALS.topic,
) -> DataFrame:
    """Publish train positions as arrivals with their previous platform, to one topic per station.

    Subscribers match the topics with the same ``template``. The previous platform is derived from
    all positions received so far. Published messages are immutable, so a late position does not
    correct the previous platform of a successor published in an earlier batch. Returns the contents
    of all topics.
    """
    run = run or Run.fresh(spark)
    positions = stream_table(spark, data, "train_positions")
    log = run.table(TOPIC_LOG, SCHEMAS["broker_log"])
    position_history = KeyedHistory(
        run, "sightings", positions.schema, ["train_id", "line"], "ts", HOUR
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, adjacent_df = position_history.extend(batch_df, batch_id)
        arrivals = add_previous_platform(
            union_feeds(fresh=new_df, stored=adjacent_df)
        ).filter("kind = 'fresh'")
        messages = _encode_readings(arrivals, ARRIVALS, "seq", "station_name")
        write_routed_topics(messages, log, batch_id, template, "station_name")

    return add_hex_columns(
        ARRIVALS.decode(_publish(positions, run, log, publish_batch))
    ).select(
        "seq", "topic", "prev_station_id", "prev_direction", "key_hex", "value_hex"
    )


def publish_turnstile_entries(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Publish one message per rider in each counter reading. Returns the topic's contents."""
    run = run or Run.fresh(spark)
    readings = stream_table(spark, data, "gate_counts")
    log = run.table(
        TOPIC_LOG, f"{SCHEMAS['broker_log']}, reading_seq bigint, rider_no int"
    )
    sent_table = run.period_table("sent", readings.schema)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = store_new_rows(
            batch_df, sent_table, ["seq"], batch_id
        ).withColumnRenamed("seq", "reading_seq")
        riders = expand_entries(
            _encode_readings(new_df, TURNSTILE, "reading_seq", "riders")
        )
        write_topic(
            assign_seq(riders, batch_id),
            log,
            batch_id,
            TURNSTILE.topic,
            TURNSTILE_PARTITIONS,
        )

    return add_hex_columns(_publish(readings, run, log, publish_batch)).selectExpr(
        "reading_seq AS seq",
        "rider_no",
        "topic",
        "partition_id",
        "key_hex",
        "value_hex",
    )


def publish_weather(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Publish each weather reading that has no null fields. Returns the topic's contents."""
    run = run or Run.fresh(spark)
    readings = stream_table(spark, data, "weather_readings")
    log = run.table(TOPIC_LOG, SCHEMAS["broker_log"])
    sent_table = run.period_table("sent", readings.schema, length=30 * DAY)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = store_new_rows(batch_df, sent_table, ["seq"], batch_id)
        write_topic(
            _encode_readings(new_df, WEATHER, "seq"), log, batch_id, WEATHER.topic
        )

    published = _publish(readings, run, log, publish_batch)
    return add_hex_columns(published).select("seq", "topic", "key_hex", "value_hex")


def forward_to_kafka(
    spark: SparkSession, data: DataSource, run: Run, *, address: str
) -> None:
    """Forward the topic log given as ``broker_log`` to the brokers at a ``kafka://`` address.

    Message order is preserved per key. The Kafka sink is at-least-once: after a failure,
    consumers may see a batch twice.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer = (
            kafka.to_kafka_records(batch_df).write.format(kafka.FORMAT).mode("append")
        )
        writer.options(**kafka.writer_options(address)).save()

    writer = stream_table(spark, data, "broker_log").writeStream.foreachBatch(
        publish_batch
    )
    start(writer, run, f"{run.checkpoint}/kafka").awaitTermination()
