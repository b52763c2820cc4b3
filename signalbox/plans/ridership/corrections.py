"""Entry counts corrected by later data, through upserts or by merging late rows into past days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.clock import timestamp_at_hour, to_utc_date
from signalbox.operators.keyed import stack
from signalbox.run import Run
from signalbox.session import materialize
from signalbox.sources.stored import DailyTable
from signalbox.sources.tables import DataSource, read_table, stream_table
from signalbox.streaming.sinks import await_streams, write_batches
from signalbox.streaming.state import apply_deltas, store_new_rows

STATION_COUNTS_SCHEMA = "station_id bigint, entries bigint, overwritten bigint"
DAILY_ENTRIES_SCHEMA = "service_day date, station_id bigint, entries bigint, late_entries bigint, last_load date"
LOAD_COUNTS_SCHEMA = (
    "load_day date, service_day date, station_id bigint, entries bigint"
)


def select_upserts(new_rows: DataFrame, current_rows: DataFrame) -> DataFrame:
    """Return the latest new row per ``ts``, unless the stored row has an equal or higher ``seq``.

    ``replaced_station_id`` is the station of the stored row being overwritten, if any.
    """
    latest = new_rows.groupBy("ts").agg(
        F.max("seq").alias("seq"), F.max_by("station_id", "seq").alias("station_id")
    )
    existing = current_rows.selectExpr(
        "ts", "seq AS held_seq", "station_id AS replaced_station_id"
    )
    return (
        latest.join(existing, "ts", "left")
        .filter("(seq <= held_seq) IS NOT TRUE")
        .drop("held_seq")
    )


def update_station_counts(
    counts: DataFrame, new_rows: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Return updated ``counts`` for the stations affected by a batch, retracting replaced rows."""
    deltas = stack(
        new_rows.selectExpr("station_id", "1 AS overwritten"),
        upserts.selectExpr("station_id", "1 AS entries", "-1 AS overwritten"),
        upserts.selectExpr(
            "replaced_station_id station_id", "-1 AS entries", "1 AS overwritten"
        ),
    )
    return apply_deltas(counts, deltas.filter("station_id IS NOT NULL"), ["station_id"])


def count_latest_entries_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Count the entries per station that are kept and overwritten when upserting by timestamp.

    Spark aggregations do not support retractions, so each micro-batch upserts into a state table
    and adjusts the counts for the rows it inserted and replaced. A batch reads only the stored
    keys for the hours it covers.
    """
    run = run or Run.fresh(spark)
    entries = stream_table(spark, data, "turnstile_entries").select(
        "ts", "seq", "station_id"
    )
    seen = run.period_table("seen", entries.schema)
    current = run.period_table("standing", entries.schema, keys=["ts"])
    counts = run.keyed_table("counts", ["station_id"], STATION_COUNTS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = store_new_rows(batch, seen, ["seq"], batch_id)
        upserts = materialize(
            select_upserts(new_rows, current.around(new_rows, before=batch_id))
        )
        current.commit(upserts.drop("replaced_station_id"), batch_id)
        counts.commit(
            update_station_counts(counts.read(before=batch_id), new_rows, upserts),
            batch_id,
        )

    return await_streams(write_batches(entries, run, counts, process_batch))


def count_entries_by_load(entries: DataFrame, load_days: list[date]) -> DataFrame:
    """Count distinct ``entries`` per load day, service day and station for ``load_days``."""
    start = timestamp_at_hour(F.lit(min(load_days)), F.lit(0))
    end = timestamp_at_hour(F.lit(max(load_days)), F.lit(24))
    load_day = to_utc_date("received_at")
    return (
        entries.filter(
            F.col("received_at").between(start, end) & load_day.isin(load_days)
        )
        .filter("station_id IS NOT NULL")
        .groupBy(
            load_day.alias("load_day"),
            to_utc_date("ts").alias("service_day"),
            "station_id",
        )
        .agg(F.count_distinct("seq").alias("entries"))
    )


def daily_entries(load_counts: DataFrame) -> DataFrame:
    """Aggregate per-load counts into one row per service day and station."""
    return load_counts.groupBy("service_day", "station_id").agg(
        F.sum("entries").alias("entries"),
        F.expr("sum(IF(service_day < load_day, entries, 0)) AS late_entries"),
        F.max("load_day").alias("last_load"),
    )


def daily_entries_merge(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Merge daily loads into the daily entries table, so late-arriving rows correct earlier days.

    A load is all rows received on one UTC date. The checkpoint tracks which files were merged. When
    a load gets a new file, however late, it is recounted from the source and replaces its previous
    contribution to the affected days. Nothing is written if there are no new files.
    """
    run = run or Run.fresh(spark)
    target = DailyTable(
        spark, f"{run.output}/daily_entries", DAILY_ENTRIES_SCHEMA, "service_day"
    )
    load_counts = DailyTable(
        spark, f"{run.output}/load_counts", LOAD_COUNTS_SCHEMA, "load_day"
    )
    merged_loads = run.table("merged_loads", "load_day date")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch_loads = materialize(batch.distinct())
        if changed_days := [row.load_day for row in batch_loads.collect()]:
            load_counts.replace_days(
                count_entries_by_load(
                    read_table(spark, data, "turnstile_entries"), changed_days
                )
            )
            counts = materialize(load_counts.read_days())
            days_by_load = (
                load_counts.read_days(changed_days)
                .groupBy("load_day")
                .agg(F.collect_set("service_day"))
            )
            for load_day, service_days in sorted(days_by_load.collect()):
                is_pending = F.col("load_day").isin(
                    [day for day in changed_days if day > load_day]
                )
                counts_to_merge = counts.filter(
                    F.col("service_day").isin(service_days) & ~is_pending
                )
                target.replace_days(daily_entries(counts_to_merge))
        merged_loads.commit(batch_loads, batch_id)

    received_dates = stream_table(spark, data, "turnstile_entries").select(
        to_utc_date("received_at")
    )
    await_streams(
        write_batches(received_dates.toDF("load_day"), run, merged_loads, merge_batch)
    )
    return target.read_days()
