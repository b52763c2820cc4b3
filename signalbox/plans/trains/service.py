"""Service quality reports: headways, run times, wait times and travel times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.clock import SECOND, elapsed_micros, floor_div, to_utc_date
from signalbox.operators.graph import shortest_paths
from signalbox.operators.joins import with_next_match_time
from signalbox.operators.keyed import union_feeds
from signalbox.operators.ordered import (
    SlicedWindow,
    rank_distinct_values,
    value_at_rank,
)
from signalbox.plans.trains.calls import (
    IN_SERVICE,
    platform_side,
    get_train_calls,
    build_train_runs,
)
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table


def platform_headways(
    spark: SparkSession, data: DataSource, *, planned_s: int = 600, bunched_s: int = 120
) -> DataFrame:
    """Compare same-day headways of in-service trains at each platform with the planned headway."""
    arrivals = read_table(spark, data, "train_arrivals")
    calls = get_train_calls(arrivals, "station_id", "direction", "train_status")
    calls = calls.filter(F.col("train_status") == IN_SERVICE).select(
        "seq", "ts", "line", "station_id", platform_side("direction").alias("side")
    )
    platform_window = SlicedWindow(["station_id", "line", "side"], ["ts", "seq"])
    headway = elapsed_micros("previous.ts", "ts") / SECOND
    return (
        platform_window.neighbours(calls, previous=["ts"])
        .filter(to_utc_date("previous.ts") == to_utc_date("ts"))
        .groupBy("line", "station_id", "side")
        .agg(
            F.count("*").alias("headways"),
            F.avg(headway).alias("mean_s"),
            F.max(headway).alias("max_s"),
            F.count_if(headway > planned_s).alias("over_plan"),
            F.count_if(headway < bunched_s).alias("bunched"),
        )
    )


def segment_run_times(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the mean, exact median and exact 95th percentile of each segment's run time."""
    segment_keys = ["from_station_id", "to_station_id", "line"]
    runs = build_train_runs(read_table(spark, data, "train_arrivals"))

    def percentile(percent: int) -> Column:
        return value_at_rank("seconds", floor_div(F.col("total") * percent + 99, 100))

    return (
        rank_distinct_values(runs, segment_keys, "seconds", step=30)
        .groupBy("line", "from_station_id", "to_station_id")
        .agg(
            F.sum("copies").alias("runs"),
            F.expr("sum(seconds * copies) / sum(copies) AS mean_s"),
            percentile(50).alias("p50_s"),
            percentile(95).alias("p95_s"),
        )
    )


def rider_wait_times(
    spark: SparkSession, data: DataSource, *, patience_s: int = 3600
) -> DataFrame:
    """Estimate rider wait times for the next in-service train on their line, in either direction.

    A rider counts as served if that train arrives within ``patience_s`` seconds. The wait time
    statistics include only served riders.
    """
    event_keys = ["station_id", "line", "ts"]
    arrivals = read_table(spark, data, "train_arrivals")
    timeline = union_feeds(
        rider=read_table(spark, data, "turnstile_entries").select(*event_keys).dropna(),
        train=arrivals.filter(F.col("train_status") == IN_SERVICE).select(*event_keys),
    )
    timeline = timeline.groupBy(*event_keys).agg(
        F.expr("count_if(kind = 'rider') AS riders"),
        F.expr("bool_or(kind = 'train') AS train"),
    )
    max_wait_us = patience_s * SECOND
    return (
        with_next_match_time(
            timeline,
            ["station_id", "line"],
            "ts",
            F.col("train"),
            max_wait_us,
            "train_ts",
        )
        .filter("riders > 0")
        .withColumn("wait", elapsed_micros("ts", "train_ts") / SECOND)
        .withColumn("served", F.expr("IF(wait IS NULL, 0, riders)"))
        .groupBy("line", "station_id")
        .agg(
            F.sum("riders").alias("riders"),
            F.sum("served").alias("served"),
            F.expr("try_divide(sum(wait * riders), sum(served)) AS mean_wait_s"),
            F.max("wait").alias("max_wait_s"),
        )
    )


def travel_times_from_hub(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute shortest travel times from the busiest station, using minimum observed run times."""
    entries = read_table(spark, data, "turnstile_entries").filter(
        "station_id IS NOT NULL"
    )
    ranked_stations = (
        entries.groupBy("station_id").count().orderBy(F.desc("count"), "station_id")
    )
    hub = materialize(ranked_stations.limit(1).selectExpr("station_id AS node"))
    edges = (
        build_train_runs(read_table(spark, data, "train_arrivals"))
        .groupBy(
            F.col("from_station_id").alias("source"),
            F.col("to_station_id").alias("target"),
        )
        .agg(
            F.floor(F.min("seconds")).alias("cost"),
            # One train's edges, ordered by start time, form a path.
            F.min(F.struct("line", "train_id", "start_ts")).alias("locality"),
        )
    )
    return shortest_paths(hub, edges).select(
        F.col("node").alias("station_id"),
        hub.scalar().alias("origin_id"),
        F.col("cost").alias("travel_s"),
        "hops",
    )
