"""Run time and breakdown prediction models.

Each model trains on the days before the last day with an arrival, holds that day out, and returns
its predictions alongside the actual values. A model is a few tables of group statistics, so
training is an aggregation and inference is a join, and both scale with the size of the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.clock import (
    elapsed_micros,
    hour_of_day,
    is_weekend,
    to_utc_date,
)
from signalbox.operators.joins import lookup_join
from signalbox.plans.trains.calls import (
    TRAIN_WINDOW,
    BROKEN_DOWN,
    IN_SERVICE,
    get_train_calls,
    build_train_runs,
)
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table

# The slowdown ratio is the observed time divided by the median time. Its buckets are 5% wide near
# a ratio of 1, and widen on a log scale with no upper bound.
BUCKETS_PER_LOG_UNIT = 40

# Pseudo-count of examples at the overall rate added to each bucket, to smooth sparse buckets.
PRIOR_EXAMPLES = 20


def _approx_median(value: Column | str) -> Column:
    """Return the median of positive values, accurate to within 1%.

    Rounding their logarithms leaves at most a few thousand distinct values for Spark to count per
    group. Unlike a sketch, this is independent of row order, so retraining is deterministic.
    """
    return F.exp(F.median(F.rint(F.log(value) * 100)) / 100)


def _get_holdout_day(arrivals: DataFrame) -> Column:
    return F.lit(arrivals.agg(to_utc_date(F.max("ts"))).first()[0]).cast("date")


def predict_run_times(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict the duration of each run on the holdout day.

    The prediction is the segment's median time, scaled by a network-wide factor for that hour of a
    weekday or weekend. Unseen segments fall back to the median across all segments.
    """
    arrivals = read_table(spark, data, "train_arrivals")
    test_day = _get_holdout_day(arrivals)
    start_day = to_utc_date("start_ts")
    segment_keys = ["line", "from_station_id", "to_station_id"]
    hour_keys = ["weekend", "hour"]
    runs = materialize(
        build_train_runs(arrivals).select(
            "seq",
            "seconds",
            *segment_keys,
            is_weekend(start_day).alias("weekend"),
            hour_of_day("start_ts").alias("hour"),
            (to_utc_date("end_ts") < test_day).alias("for_training"),
            (start_day == test_day).alias("for_testing"),
        )
    )
    training_df = runs.filter("for_training")
    medians = materialize(
        training_df.groupBy(*segment_keys).agg(_approx_median("seconds").alias("usual"))
    )
    median_ratio = _approx_median(F.col("seconds") / F.col("usual")).alias("pace")
    hourly_factors = (
        training_df.join(medians, segment_keys).groupBy(*hour_keys).agg(median_ratio)
    )
    baseline = F.coalesce(
        "usual", medians.agg(_approx_median("usual")).scalar(), F.lit(0.0)
    )
    test_df = runs.filter("for_testing").join(medians, segment_keys, "left")
    return lookup_join(test_df, hourly_factors, hour_keys, "left").select(
        "seq",
        F.col("seconds").alias("actual_s"),
        (baseline * F.coalesce("pace", F.lit(1.0))).alias("predicted_s"),
    )


def _build_breakdown_examples(arrivals: DataFrame) -> DataFrame:
    """Label in-service calls and add the origin and duration of their last one and three legs."""
    test_day = _get_holdout_day(arrivals)
    calls = get_train_calls(arrivals, "station_id", "train_status")
    windowed = TRAIN_WINDOW.neighbours(
        calls, previous=["ts", "station_id"], following=["ts", "train_status"], reach=3
    )
    return windowed.filter(
        (F.col("train_status") == IN_SERVICE) & F.isnotnull("following")
    ).select(
        "seq",
        "line",
        "station_id",
        F.col("previous.station_id").alias("from_1"),
        F.col("previous_3.station_id").alias("from_3"),
        elapsed_micros("previous.ts", "ts").alias("time_1"),
        elapsed_micros("previous_3.ts", "ts").alias("time_3"),
        (F.col("following.train_status") == BROKEN_DOWN).alias("breaks_next"),
        (to_utc_date("following.ts") < test_day).alias("for_training"),
        (to_utc_date("ts") == test_day).alias("for_testing"),
    )


def predict_breakdowns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict the probability of a breakdown right after each in-service call on the holdout day.

    Trains slow down before they fail. Each call is bucketed by the slowdown over its last leg and
    last three legs, and is assigned that bucket's smoothed breakdown rate in the training data.
    """
    examples = materialize(
        _build_breakdown_examples(read_table(spark, data, "train_arrivals"))
    )
    training_df = examples.filter("for_training")
    for num_legs, origin_cols in ((1, ["from_1"]), (3, ["from_1", "from_3"])):
        route_keys = ["line", "station_id", *origin_cols]
        median_time = _approx_median(f"time_{num_legs}").alias(f"usual_{num_legs}")
        examples = lookup_join(
            examples,
            training_df.groupBy(*route_keys).agg(median_time),
            route_keys,
            "left",
        )
    slowdown = F.expr("coalesce(least(time_1 / usual_1, time_3 / usual_3), 1)")
    examples = examples.withColumn(
        "grade", F.floor(F.log1p(slowdown) * BUCKETS_PER_LOG_UNIT)
    )

    bucket_stats = materialize(
        examples.filter("for_training")
        .groupBy("grade")
        .agg(
            F.count("*").alias("examples"),
            F.count_if("breaks_next").alias("breakdowns"),
        )
    )
    prior_rate = bucket_stats.agg(
        F.expr("coalesce(sum(breakdowns) / sum(examples), 0)")
    ).scalar()
    rate = (F.col("breakdowns") + prior_rate * PRIOR_EXAMPLES) / (
        F.col("examples") + PRIOR_EXAMPLES
    )
    return (
        examples.filter("for_testing")
        .join(bucket_stats, "grade", "left")
        .fillna(0, ["examples", "breakdowns"])
        .select("seq", "breaks_next", rate.alias("probability"))
    )
