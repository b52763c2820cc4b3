"""A date-partitioned archive of raw messages, from which any topic job can be replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.functions.clock import DAY, to_utc_date
from signalbox.plans.topics.publishing import add_hex_columns
from signalbox.run import Run
from signalbox.sources.stored import PeriodTable
from signalbox.sources.tables import DataSource, Sources
from signalbox.sources.topics import MESSAGE_ID_COLUMNS, read_topic_pattern
from signalbox.streaming.sinks import append_deduplicated, await_streams


def _open_archive_table(run: Run, schema: StructType | None = None) -> PeriodTable:
    return run.period_table(
        "archive", schema, at="received_at", length=DAY, label="archive_day"
    )


def archive_topics(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    pattern: str = ".*",
    compact: bool = True,
) -> DataFrame:
    """Archive deduplicated raw messages from topics matching ``pattern``, partitioned by UTC day.

    A partition's small files are compacted as they accumulate and, with ``compact``, once the job
    has caught up. Partitions with no new data are not rewritten. Returns the archive's contents.
    """
    run = run or Run.fresh(spark)
    messages = read_topic_pattern(spark, data, pattern, streaming=True)
    messages = messages.withColumn("archive_day", to_utc_date("received_at"))
    archive = _open_archive_table(run, messages.schema)
    await_streams(append_deduplicated(messages, run, archive, MESSAGE_ID_COLUMNS))
    if compact:
        archive.compact()
    return add_hex_columns(archive.read()).select(
        *messages.drop("msg_key", "msg_value", "archive_day").columns,
        "key_hex",
        "value_hex",
        "archive_day",
        F.input_file_name().alias("data_file"),
    )


def replay(run: Run, first_day: str = "0000", last_day: str = "9999") -> Sources:
    """Expose archived days ``first_day`` through ``last_day`` as another job's ``broker_log``."""
    archive = _open_archive_table(run)
    days = [day for day in archive.parts() if first_day <= day <= last_day]
    compacted_paths, uncompacted_paths = archive.locations(days)
    if not compacted_paths and not uncompacted_paths:
        raise FileNotFoundError(f"{archive.path} holds none of those days")
    return Sources(
        locations={"broker_log": ";".join(compacted_paths + uncompacted_paths)}
    )
