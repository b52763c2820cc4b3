"""Streaming aggregations of turnstile entries.

Rows can arrive a day late and must not be dropped, so no job sets a watermark. All counts use
partial aggregation before the shuffle, so busy stations do not cause skew.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.functions.clock import MINUTE, elapsed_micros, hour_start, period
from signalbox.operators.keyed import stack
from signalbox.plans.network.stations import LINES
from signalbox.plans.topics.feeds import COUNTS
from signalbox.plans.trains.calls import IN_SERVICE
from signalbox.run import Run
from signalbox.session import materialize
from signalbox.sources.stored import TOMBSTONE_COLUMN
from signalbox.sources.tables import DataSource, stream_table
from signalbox.sources.topics import TOPIC_LOG
from signalbox.streaming.sinks import (
    CheckpointMismatch,
    RunningStream,
    append_to_table,
    await_streams,
    upsert_to_table,
    write_batches,
    write_changelog,
)
from signalbox.streaming.state import apply_deltas, store_new_rows

CROWDING_SCHEMA = """
    line string, station_id bigint, hour_start timestamp, entries bigint, trains bigint,
    riders_per_train double"""
SESSIONS_SCHEMA = f"""
    station_id bigint, first_ts timestamp, last_ts timestamp, entries bigint, {TOMBSTONE_COLUMN} boolean"""

logger = logging.getLogger(__name__)


def count_entries_by_station(entries: DataFrame) -> DataFrame:
    """Count all-time ``entries`` per station. Accepts a batch or streaming DataFrame."""
    valid_entries = entries.filter("station_id IS NOT NULL")
    return valid_entries.groupBy("station_id").agg(F.count("*").alias("entries"))


def count_hourly_entries(entries: DataFrame) -> DataFrame:
    """Count ``entries`` per ``station_id`` (including null) and UTC ``hour_start``."""
    by_hour = entries.groupBy("station_id", hour_start("ts").alias("hour_start"))
    return by_hour.agg(F.count("*").alias("entries"))


def start_turnstile_summary(entries: DataFrame, run: Run) -> RunningStream:
    """Count a stream of entries per station and publish each changed total to the summary topic."""
    fields = {"STATION_ID": "station_id", "COUNT": "entries"}
    return write_changelog(
        count_entries_by_station(entries), run, COUNTS.topic, "station_id", fields
    )


def turnstile_summary_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Maintain a running count of entries per station and publish it as a JSON changelog.

    An existing summary is never rebuilt: it resumes from its checkpoint, or is left unchanged if
    the checkpoint is missing. Returns the totals obtained by replaying the changelog.
    """
    run = run or Run.fresh(spark)
    try:
        changelog = await_streams(
            start_turnstile_summary(stream_table(spark, data, "turnstile_entries"), run)
        )
    except CheckpointMismatch:
        existing = run.table(TOPIC_LOG)
        if not existing.batches():
            raise
        logger.warning("%s exists already and is left as it is", existing.path)
        changelog = existing.read()
    return COUNTS.replay(changelog).selectExpr(
        "STATION_ID AS station_id", "`COUNT` AS entries"
    )


def hourly_entries_stream(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    late_minutes: int = 10,
) -> DataFrame:
    """Count entries per station and event-time hour, and copy late rows to a side table."""
    run = run or Run.fresh(spark)
    entries = stream_table(spark, data, "turnstile_entries").filter(
        "station_id IS NOT NULL"
    )
    is_late = elapsed_micros("ts", "received_at") > late_minutes * MINUTE
    hourly = entries.groupBy("station_id", hour_start("ts").alias("hour_start")).agg(
        F.count("*").alias("entries"), F.count_if(is_late).alias("late_entries")
    )
    return await_streams(
        upsert_to_table(hourly, run, "hourly_entries", ["station_id", "hour_start"]),
        append_to_table(entries.filter(is_late), run, "late_entries"),
    )


def line_load_sliding_stream(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    length: str = "15 minutes",
    slide: str = "5 minutes",
) -> DataFrame:
    """Count entries per line in sliding windows of ``length`` that advance by ``slide``."""
    entries = stream_table(spark, data, "turnstile_entries").filter(
        F.col("line").isin(*LINES)
    )
    line_load = (
        entries.groupBy("line", F.window("ts", length, slide))
        .agg(F.count("*").alias("entries"))
        .selectExpr(
            "line",
            "window.start AS window_start",
            "window.end AS window_end",
            "entries",
        )
    )
    run = run or Run.fresh(spark)
    return await_streams(
        upsert_to_table(line_load, run, "line_load", ["line", "window_start"])
    )


def merge_sessions(
    existing: DataFrame, entries: DataFrame, gap_micros: int
) -> DataFrame:
    """Return the sessions that ``entries`` create or update, plus tombstones for superseded ones.

    A time bucket of length ``gap_micros`` cannot contain a longer gap, so entries are first
    aggregated to one partial session per bucket. This keeps the window input small even for busy
    stations.
    """
    session_aggs = [F.min("first_ts"), F.max("last_ts"), F.sum("entries")]
    session_aggs = [
        agg.alias(name) for agg, name in zip(session_aggs, existing.columns[1:])
    ]
    entry_sessions = entries.selectExpr(
        "station_id", "ts AS first_ts", "ts AS last_ts", "1 AS entries"
    )
    partial_sessions = entry_sessions.groupBy(
        "station_id", period("first_ts", gap_micros).alias("cell")
    ).agg(*session_aggs)

    station_window = Window.partitionBy("station_id").orderBy("first_ts", "cell")
    previous_end = F.max("last_ts").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    existing_starts = F.collect_list(F.when(F.isnull("cell"), F.col("first_ts"))).alias(
        "held_starts"
    )
    changed_sessions = (
        stack(existing, partial_sessions)
        .withColumn("after_gap", elapsed_micros(previous_end, "first_ts") > gap_micros)
        .withColumn("session", F.count_if("after_gap").over(station_window))
        .groupBy("station_id", "session")
        .agg(*session_aggs, existing_starts, F.count("cell").alias("cells"))
        .filter("cells > 0")
    )
    start = F.explode(F.array_union("held_starts", F.array("first_ts")))
    return changed_sessions.withColumn("start", start).selectExpr(
        "station_id",
        "start AS first_ts",
        "last_ts",
        "entries",
        f"start != first_ts AS {TOMBSTONE_COLUMN}",
    )


def turnstile_sessions_stream(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each station's entries, splitting on gaps longer than ``gap_minutes``.

    Each micro-batch upserts into the ``sessions`` table. A late row may extend a session or merge
    two sessions.
    """
    run = run or Run.fresh(spark)
    entries = (
        stream_table(spark, data, "turnstile_entries")
        .select("station_id", "ts")
        .dropna()
    )
    sessions = run.keyed_table("sessions", ["station_id", "first_ts"], SESSIONS_SCHEMA)

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        existing = sessions.read(before=batch_id)
        sessions.commit(merge_sessions(existing, batch, gap_minutes * MINUTE), batch_id)

    return await_streams(write_batches(entries, run, sessions, upsert_sessions))


def station_crowding_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Combine the entry and arrival streams into riders per train for each station and hour.

    A train call (a stop at a station) may be delivered more than once, so calls are deduplicated
    against a state table. Each micro-batch adds its entries and new calls to the hourly totals.
    """
    run = run or Run.fresh(spark)
    keys = ["line", "station_id", "hour_start"]
    entries, arrivals = (
        stream_table(spark, data, name)
        .filter(F.col("line").isin(*LINES) & F.isnotnull("station_id"))
        .withColumn("hour_start", hour_start("ts"))
        for name in ("turnstile_entries", "train_arrivals")
    )
    in_service = arrivals.filter(F.col("train_status") == IN_SERVICE).select(
        *keys, "train_id", "ts"
    )
    seen_calls = run.period_table("calls", in_service.schema)
    crowding = run.period_table("crowding", CROWDING_SCHEMA, at="hour_start", keys=keys)

    def update_crowding(batch: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            batch.groupBy(*batch.columns).agg(F.count("*").alias("entries"))
        )
        calls = batch_counts.filter("train_id IS NOT NULL").drop("entries")
        new_calls = store_new_rows(
            calls, seen_calls, calls.columns, batch_id
        ).withColumn("trains", F.lit(1))
        existing = crowding.around(batch_counts, before=batch_id).drop(
            "riders_per_train"
        )
        updated = apply_deltas(
            existing, stack(batch_counts.filter("train_id IS NULL"), new_calls), keys
        )
        ratio = F.try_divide("entries", "trains")
        crowding.commit(updated.withColumn("riders_per_train", ratio), batch_id)

    return await_streams(
        write_batches(
            stack(entries.select(*keys), in_service), run, crowding, update_crowding
        )
    )
