"""Jobs that track each train's movements across consecutive calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.functions.clock import HOUR, MINUTE, elapsed_micros, period
from signalbox.operators.joins import lookup_join, with_lookahead_sum
from signalbox.operators.keyed import latest_by_key, union_feeds, stack
from signalbox.operators.ordered import time_slice
from signalbox.plans.network.stations import LINES
from signalbox.plans.trains.calls import (
    TRAIN_WINDOW,
    BROKEN_DOWN,
    IN_SERVICE,
    OUT_OF_SERVICE,
    TRAIN_KEYS,
    has_previous_platform,
    platform_side,
    get_train_calls,
)
from signalbox.run import Run
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table, stream_table
from signalbox.streaming.sinks import append_deduplicated, await_streams, write_batches


def arrival_chain_breaks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect lost or faulty messages: calls whose previous platform does not match the prior call."""
    arrivals = read_table(spark, data, "train_arrivals")
    calls = get_train_calls(
        arrivals, "station_id", "direction", "prev_station_id", "prev_direction"
    )
    reason = (
        F.when(~has_previous_platform(), "not_reported")
        .when(F.expr("prev_station_id != previous.station_id"), "other_station")
        .when(F.expr("prev_direction != previous.direction"), "other_direction")
    )
    return (
        TRAIN_WINDOW.neighbours(calls, previous=["station_id", "direction"])
        .withColumn("reason", reason)
        .filter("previous IS NOT NULL AND reason IS NOT NULL")
        .selectExpr(
            "seq",
            "line",
            "train_id",
            "prev_station_id",
            "prev_direction",
            "previous.station_id AS seen_station_id",
            "previous.direction AS seen_direction",
            "reason",
        )
    )


def train_trips(
    spark: SparkSession, data: DataSource, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each train's calls into one-way trips, splitting on direction changes and long gaps."""
    calls = get_train_calls(
        read_table(spark, data, "train_arrivals"), "station_id", "direction"
    )
    calls = calls.select(
        "ts", *TRAIN_KEYS, "station_id", platform_side("direction").alias("side")
    )
    calls = calls.selectExpr("*", "ts AS end_ts", "1 AS calls", "station_id AS route")

    def flag_trip_start(previous: Column) -> Column:
        within_gap = elapsed_micros(previous["end_ts"], "ts") <= gap_minutes * MINUTE
        return F.when(within_gap & (previous["side"] == F.col("side")), 0).otherwise(1)

    # Merge calls into legs within each time slice first, then merge the legs into trips.
    slice_window = Window.partitionBy(*TRAIN_KEYS, "slice").orderBy("ts")
    calls = (
        calls.withColumn("slice", time_slice(spark, "ts"))
        .withColumn(
            "opens",
            flag_trip_start(F.lag(F.struct("end_ts", "side")).over(slice_window)),
        )
        .withColumn("leg_no", F.sum("opens").over(slice_window))
    )
    legs = TRAIN_WINDOW.neighbours(
        _merge_trip_fragments(calls, "slice", "leg_no"), previous=["end_ts", "side"]
    )
    legs = materialize(
        legs.withColumn("opens", flag_trip_start(F.col("previous"))).drop("previous")
    )
    trips = _merge_trip_fragments(
        TRAIN_WINDOW.running_sum(legs, "opens", "trip_no"), "trip_no"
    )
    return trips.withColumnRenamed("ts", "start_ts")


def _merge_trip_fragments(fragments: DataFrame, *group_cols: str) -> DataFrame:
    """Merge a train's consecutive trip fragments that have the same values in ``group_cols``."""
    routes = F.sort_array(F.collect_list(F.struct("ts", "route")))["route"]
    return fragments.groupBy("line", "train_id", *group_cols, "side").agg(
        F.min("ts").alias("ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("calls").alias("calls"),
        F.array_join(routes.cast("array<string>"), ">").alias("route"),
    )


def _select_breakdown_context_calls(arrivals: DataFrame) -> DataFrame:
    """Keep all of a train's calls in hours with a breakdown, otherwise the first per hour and status."""
    hour = period("ts", HOUR).alias("hour")
    breakdowns = arrivals.filter(F.col("train_status") == BROKEN_DOWN)
    breakdown_hours = breakdowns.select(
        *TRAIN_KEYS, hour, F.lit(True).alias("troubled")
    ).distinct()
    calls = get_train_calls(arrivals, "station_id", "train_status").select("*", hour)
    return (
        lookup_join(calls, breakdown_hours, [*TRAIN_KEYS, "hour"], "left")
        .groupBy(
            *TRAIN_KEYS,
            "hour",
            "train_status",
            F.expr("IF(troubled, ts, NULL) AS own_ts"),
        )
        .agg(F.min("ts").alias("ts"), F.min_by("station_id", "ts").alias("station_id"))
        .drop("hour", "own_ts")
    )


def breakdown_episodes(
    spark: SparkSession, data: DataSource, *, impact_minutes: int = 30
) -> DataFrame:
    """Group consecutive broken-down calls into episodes and count the riders affected by each.

    Affected riders are those who enter the station within ``impact_minutes`` of the episode's start.
    """
    calls = materialize(
        _select_breakdown_context_calls(read_table(spark, data, "train_arrivals"))
    )
    status, ts = F.col("train_status"), F.col("ts")
    # Calls belong to the same episode if they share the next call with a different status.
    backfilled = TRAIN_WINDOW.next_known(
        calls,
        over_ts=F.when(status != BROKEN_DOWN, ts),
        recovered_ts=F.when(status == IN_SERVICE, ts),
    )
    episodes = materialize(
        backfilled.filter(status == BROKEN_DOWN)
        .groupBy(*TRAIN_KEYS, "over_ts", "recovered_ts")
        .agg(
            F.min(ts).alias("ts"),
            F.min_by("station_id", ts).alias("station_id"),
            F.count("*").alias("calls"),
        )
    )

    impact_micros = impact_minutes * MINUTE
    station_keys = ["station_id", "line"]
    period_id = period(ts, impact_micros)
    affected_periods = episodes.select(
        *station_keys, F.explode(F.array(period_id, period_id + 1)).alias("period")
    )
    entries = read_table(spark, data, "turnstile_entries").withColumn(
        "period", period_id
    )
    riders = (
        lookup_join(entries, affected_periods.distinct(), [*station_keys, "period"])
        .groupBy(*station_keys, "ts")
        .agg(F.count("*").alias("riders"))
    )
    impact = with_lookahead_sum(
        stack(episodes, riders),
        station_keys,
        "ts",
        "riders",
        impact_micros,
        "riders_affected",
    )
    return impact.filter("calls IS NOT NULL").selectExpr(
        "line",
        "train_id",
        "ts AS start_ts",
        "station_id",
        "calls",
        "recovered_ts",
        "riders_affected",
    )


def train_last_seen_stream(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    silence_minutes: int = 10,
) -> DataFrame:
    """Track each train's last position by event time, and flag active trains that stop reporting.

    Out-of-service trains are never flagged. Silence is measured against the latest call of any
    train. Each batch upserts the trains that moved or went silent into the ``last_seen`` table.
    """
    run = run or Run.fresh(spark)
    select_exprs = [
        "line",
        "train_id",
        "ts AS last_ts",
        "station_id",
        "direction",
        "train_status",
        "seq",
    ]
    arrivals = stream_table(spark, data, "train_arrivals").filter(
        F.col("line").isin(*LINES)
    )
    latest = latest_by_key(
        arrivals.selectExpr(*select_exprs), TRAIN_KEYS, ["last_ts", "seq"]
    ).drop("seq")
    last_seen = run.keyed_table(
        "last_seen", TRAIN_KEYS, latest.withColumn("silent", F.lit(False)).schema
    )

    def upsert_last_seen(batch_df: DataFrame, batch_id: int) -> None:
        combined = union_feeds(held=last_seen.read(before=batch_id), moved=batch_df)
        current = materialize(latest_by_key(combined, TRAIN_KEYS, ["kind"]))
        is_stale = (
            elapsed_micros("last_ts", current.agg(F.max("last_ts")).scalar())
            > silence_minutes * MINUTE
        )
        is_silent = is_stale & (F.col("train_status") != OUT_OF_SERVICE)
        flagged = current.withColumns(
            {"was_silent": F.col("silent"), "silent": is_silent}
        )
        changed = flagged.filter("kind = 'moved' OR silent != was_silent")
        last_seen.commit(changed.drop("kind", "was_silent"), batch_id)

    return await_streams(
        write_batches(latest, run, last_seen, upsert_last_seen, mode="update")
    )


def dedupe_arrivals_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Store deduplicated arrivals, dropping redelivered or resent copies however late they arrive."""
    run = run or Run.fresh(spark)
    arrivals = stream_table(spark, data, "train_arrivals").drop("received_at")
    table = run.period_table("arrivals", arrivals.schema)
    return await_streams(
        append_deduplicated(arrivals, run, table, arrivals.drop("seq").columns)
    )
