"""Incremental polling of a table by an increasing key. Updates and deletes are not captured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.payloads import decode_json, encode_json, filter_well_formed
from signalbox.run import Run
from signalbox.sources import jdbc
from signalbox.sources.stored import BatchTable
from signalbox.sources.tables import (
    SCHEMAS,
    DataSource,
    Sources,
    get_column_names,
    read_table,
)
from signalbox.sources.topics import TOPIC_LOG, to_log_rows
from signalbox.streaming.sinks import run_periodically

TOPIC_PREFIX = "transit.source."

# Maps table columns to message field names. They differ where the field name is a SQL keyword.
WIRE_FIELD_NAMES = {"stop_order": "order"}


def _high_watermark_table(run: Run) -> BatchTable:
    return BatchTable(run.spark, f"{run.checkpoint}/high_marks", "high_mark bigint")


def _topic_log_table(run: Run) -> BatchTable:
    return run.table(TOPIC_LOG, f"{SCHEMAS['broker_log']}, poll_no int")


def high_mark(run: Run) -> int | None:
    """Return the high watermark (highest key known to be published), or None before any poll."""
    watermark_table = _high_watermark_table(run)
    return (
        watermark_table.current().first().high_mark
        if watermark_table.batches()
        else None
    )


def publish_new_rows(source: DataFrame, run: Run, column: str, topic: str) -> None:
    """Publish the rows above the stored high watermark as plain JSON.

    The watermark is derived from the messages and committed after them. If a run fails between the
    two commits, the next run finds the poll committed and stores its watermark without republishing.
    """
    watermark_table = _high_watermark_table(run)
    watermark = high_mark(run)
    topic_log = _topic_log_table(run)
    poll_no = max(watermark_table.batches(), default=0) + 1
    new_rows = source if watermark is None else source.filter(F.col(column) > watermark)
    if topic_log.has(poll_no) or not new_rows.isEmpty():
        fields = {
            WIRE_FIELD_NAMES.get(name, name): f"row.`{name}`" for name in source.columns
        }
        keyed = new_rows.select(
            F.col(column).cast("bigint").alias("seq"), F.struct("*").alias("row")
        )
        messages = to_log_rows(encode_json(keyed, None, fields), topic)
        topic_log.commit(messages.withColumn("poll_no", F.lit(poll_no)), poll_no)
        watermark_table.commit(
            topic_log.read([poll_no]).agg(F.max("seq").alias("high_mark")), poll_no
        )


def poll_table(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    table: str = "stops",
    column: str = "stop_id",
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Poll a Parquet or JDBC table and publish its new rows to the topic ``topic_prefix + table``.

    Polls once, or repeatedly if the run has an interval.
    """
    run = run or Run.fresh(spark)
    location = Sources.of(data).locate(table)

    def poll() -> None:
        if jdbc.is_jdbc_url(location):
            source = jdbc.read_incremental(
                spark, location, table, column, after=high_mark(run)
            )
            source = source.toDF(*map(str.lower, source.columns))
        else:
            source = read_table(spark, data, table)
        publish_new_rows(source, run, column, topic_prefix + table)

    run_periodically(run, poll)
    return read_published_messages(run)


def read_published_messages(run: Run) -> DataFrame:
    """Read all messages published so far, each with its ``poll_no``."""
    return _topic_log_table(run).read()


def decode_stops(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode stops from `poll_table` messages, passing through the message's ``extra_cols``."""
    column_names = get_column_names("stops")
    schema = SCHEMAS["stops"].replace(
        "stop_order", f"`{WIRE_FIELD_NAMES['stop_order']}`"
    )
    required = [name for name in column_names if name != "stop_order"]
    stops = filter_well_formed(decode_json(messages, schema, required))
    return stops.select(
        *(F.col(WIRE_FIELD_NAMES.get(name, name)).alias(name) for name in column_names),
        *extra_cols,
    )
