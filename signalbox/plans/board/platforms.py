"""Platform occupancy derived from train arrivals.

An arrival first clears its reported previous platform, regardless of which train occupies it, and
then fills its current platform. Each platform's state therefore depends only on its latest change,
so it can be computed as an aggregate that tolerates out-of-order delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.joins import lookup_join
from signalbox.operators.keyed import latest_by_key, union_feeds
from signalbox.operators.ordered import SlicedWindow
from signalbox.plans.network.stations import classify_stops, line_roster
from signalbox.plans.trains.calls import (
    TRAIN_KEYS,
    has_previous_platform,
    platform_side,
    get_train_calls,
)
from signalbox.run import Run
from signalbox.sources.tables import DataSource, read_table, stream_table
from signalbox.streaming.sinks import await_streams, upsert_to_table

PLATFORM_KEY = ("station_id", "line", "side")
CLEAR, FILL = 0, 1


def to_platform_changes(arrivals: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode arrivals into clear and fill events, marked by ``phase``. Clears have a null train."""
    null_string = F.lit(None).cast("string")

    def build_change(
        phase: int,
        station_col: str,
        direction_col: str,
        train_id: Column,
        status: Column,
    ) -> Column:
        return F.struct(
            F.lit(phase).alias("phase"),
            F.col("line"),
            F.col(station_col).alias("station_id"),
            platform_side(direction_col).alias("side"),
            train_id.alias("train_id"),
            status.alias("train_status"),
        )

    clear = build_change(
        CLEAR, "prev_station_id", "prev_direction", null_string, null_string
    )
    fill = build_change(
        FILL, "station_id", "direction", F.col("train_id"), F.col("train_status")
    )
    changes = F.when(has_previous_platform(), F.array(clear, fill)).otherwise(
        F.array(fill)
    )
    return arrivals.select("seq", F.inline(changes), *extra_cols)


def filter_known_station_events(changes: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep only the changes whose line and station appear in the `line_roster`."""
    join_keys = ["line", "station_id"]
    return lookup_join(changes, roster.select(*join_keys), join_keys)


def compute_platform_occupancy(changes: DataFrame) -> DataFrame:
    """Return the latest train and status per platform from batch or streaming ``changes``."""
    return latest_by_key(changes, PLATFORM_KEY, ["seq", "phase"]).selectExpr(
        "line",
        "station_id",
        "side",
        "train_id",
        "replace(train_status, '_', ' ') AS status",
        "seq AS last_seq",
    )


def known_platform_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Convert arrivals to clear and fill events, keeping those at stations on the arrival's line."""
    arrivals = (
        read_table(spark, data, "train_arrivals").drop("ts", "received_at").distinct()
    )
    roster = line_roster(classify_stops(read_table(spark, data, "stops")))
    return filter_known_station_events(to_platform_changes(arrivals), roster)


def platform_occupancy_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Track the current train at each platform, including unknown lines and stations."""
    occupancy = compute_platform_occupancy(
        to_platform_changes(stream_table(spark, data, "train_arrivals"))
    )
    return await_streams(
        upsert_to_table(occupancy, run or Run.fresh(spark), "occupancy", PLATFORM_KEY)
    )


def platform_occupancy_history(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Write each platform's occupancy intervals with the train and the reason the interval ended."""
    run = run or Run.fresh(spark)
    arrival_cols = [
        "station_id",
        "direction",
        "train_status",
        "prev_station_id",
        "prev_direction",
    ]
    calls = get_train_calls(read_table(spark, data, "train_arrivals"), *arrival_cols)
    changes = to_platform_changes(
        calls.withColumn("mover", F.col("train_id")), "ts", "mover"
    )
    platform_window = SlicedWindow(PLATFORM_KEY, ["ts", "seq", "phase"])
    ended_by = (
        F.when(F.col("following.phase") == FILL, "replaced")
        .when(F.col("following.mover") == F.col("mover"), "departure")
        .when(F.isnotnull("following"), "other_departure")
    )
    intervals = (
        platform_window.neighbours(changes, following=["ts", "phase", "mover"])
        .filter(F.col("phase") == FILL)
        .withColumn("ended_by", ended_by)
        .selectExpr(
            "seq",
            "line",
            "station_id",
            "side",
            "mover AS train_id",
            "ts AS from_ts",
            "following.ts AS to_ts",
            "ended_by",
        )
    )
    return run.table("occupancy_history").add(intervals)


def ghost_trains(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find trains displayed at the wrong platform (ghost) or missing from the right one (hidden).

    The board uses delivery order, while a train's actual position is its latest by event time.
    """
    arrivals = read_table(spark, data, "train_arrivals")
    position_cols = ["line", "train_id", "station_id", "side"]
    displayed = compute_platform_occupancy(to_platform_changes(arrivals)).filter(
        "train_id IS NOT NULL"
    )
    position_events = arrivals.withColumn("side", platform_side("direction")).select(
        *position_cols, "ts", "seq"
    )
    actual = latest_by_key(position_events, TRAIN_KEYS, ["ts", "seq"])
    return (
        union_feeds(
            ghost=displayed.select(*position_cols), hidden=actual.select(*position_cols)
        )
        .groupBy(*position_cols)
        .agg(F.count("*").alias("views"), F.min("kind").alias("kind"))
        .filter("views = 1")
        .drop("views")
    )
