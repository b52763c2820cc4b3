"""Step test parsing and the risk scores derived from step tests.

A test is complete at 30 steps, and a customer is scored after completing four tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.clock import DAY, MILLISECOND, period
from signalbox.operators.joins import as_of_join, skew_join
from signalbox.operators.keyed import latest_by_key, top_n_by_key
from signalbox.operators.ordered import SlicedWindow
from signalbox.plans.risk.messages import decode_zset_changes, read_scores
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table

STEP_TEST_SCHEMA = "customer string, startTime bigint, stepMillis array<double>"
ASSESSMENT_KEY = "Assessment"
STEPS_PER_TEST = 30
TESTS_PER_SCORE = 4

# Default calibration, obtained by fitting published scores to the captured test durations.
NEUTRAL_SECONDS = 27.0
POINTS_PER_SECOND = 2.0
# Minimum number of matched scores a week needs to be used in calibrating the following weeks.
SCORES_PER_FIT = 30
CALIBRATION_WEEKS = 8


def parse_step_tests(changes: DataFrame) -> DataFrame:
    """Parse step tests and deduplicate them by ``customer`` and ``start_ms``.

    A test is ``complete`` if any of its duplicates is. ``seconds`` is 30 times the mean step
    duration, or null unless every step duration is a positive number.
    """
    raw_tests = decode_zset_changes(
        changes, STEP_TEST_SCHEMA, ["customer", "startTime"], ASSESSMENT_KEY
    )
    is_complete = F.coalesce(F.array_size("stepMillis") >= STEPS_PER_TEST, F.lit(False))
    total_ms = F.aggregate(
        "stepMillis", F.lit(0.0), lambda acc, ms: acc + F.when(ms > 0, ms)
    )
    duration_ms = F.try_divide(total_ms * STEPS_PER_TEST, F.array_size("stepMillis"))
    tests = raw_tests.groupBy("customer", F.col("startTime").alias("start_ms")).agg(
        F.bool_or(is_complete).alias("complete"),
        F.min(F.when(is_complete, duration_ms / 1000)).alias("seconds"),
    )
    start_ts = F.timestamp_micros(F.try_multiply("start_ms", F.lit(MILLISECOND)))
    return tests.withColumn("test_ts", start_ts)


def recalculate_scores(
    tests: DataFrame, neutral_seconds: float, points_per_second: float
) -> DataFrame:
    """Compute a rolling ``score`` at each timed test, starting from a customer's fourth.

    The score is ``neutral_seconds`` minus the mean duration of the last four tests, converted to
    points and rounded to the nearest 0.5. ``gain_s`` is the mean duration of the earlier two tests
    minus that of the later two.
    """
    timed_tests = tests.filter("seconds IS NOT NULL AND test_ts IS NOT NULL")
    customer_window = SlicedWindow(["customer"], ["test_ts"])
    with_lags = customer_window.neighbours(
        timed_tests.select("customer", "test_ts", "seconds"),
        ["seconds"],
        reach=TESTS_PER_SCORE - 1,
    )
    later_mean = F.expr("(seconds + previous.seconds) / 2")
    earlier_mean = F.expr("(previous_2.seconds + previous_3.seconds) / 2")
    mean_seconds = (later_mean + earlier_mean) / 2
    return with_lags.filter(earlier_mean.isNotNull()).select(
        "customer",
        F.col("test_ts").alias("risk_ts"),
        _round_to_half_point(
            (neutral_seconds - mean_seconds) * points_per_second
        ).alias("score"),
        mean_seconds.alias("mean_test_s"),
        (earlier_mean - later_mean).alias("gain_s"),
    )


def _round_to_half_point(score: Column) -> Column:
    return F.round(score * 2) / 2


def fit_prior_week_calibrations(matched_scores: DataFrame) -> DataFrame:
    """For each ``week``, fit a linear regression of ``score`` on ``mean_test_s`` from prior weeks.

    Each prior week is fitted separately and the median coefficients are used, so that a single
    faulty week does not bias the next week's calibration.
    """
    regression_cols = "score", "mean_test_s"
    weekly_fits = matched_scores.groupBy("week").agg(
        F.regr_slope(*regression_cols).alias("slope"),
        F.regr_intercept(*regression_cols).alias("intercept"),
        F.regr_count(*regression_cols).alias("scores"),
    )
    following_weeks = F.sequence(F.col("week") + 1, F.col("week") + CALIBRATION_WEEKS)
    return (
        weekly_fits.filter(F.col("scores") >= SCORES_PER_FIT)
        .dropna()
        .withColumn("week", F.explode(following_weeks))
        .groupBy("week")
        .agg(F.median("slope").alias("slope"), F.median("intercept").alias("intercept"))
    )


def risk_score_calculation(
    spark: SparkSession,
    data: DataSource,
    *,
    neutral_seconds: float = NEUTRAL_SECONDS,
    points_per_second: float = POINTS_PER_SECOND,
) -> DataFrame:
    """Calculate the current score of each customer who has completed four step tests."""
    tests = parse_step_tests(read_table(spark, data, "store_changes"))
    scores = recalculate_scores(tests, neutral_seconds, points_per_second)
    return latest_by_key(scores, ["customer"], ["risk_ts"])


def risk_score_quality(
    spark: SparkSession,
    data: DataSource,
    *,
    tolerance: float = 7.5,
    neutral_seconds: float = NEUTRAL_SECONDS,
    points_per_second: float = POINTS_PER_SECOND,
) -> DataFrame:
    """Validate each published score against one recalculated from the tests as of that time.

    The ``verdict`` is ``confirmed`` within ``tolerance`` points, otherwise ``too_high`` or
    ``too_low``, and ``unverifiable`` if fewer than four complete tests were captured by then.

    Seconds are converted to points using `fit_prior_week_calibrations`, so a score never leaks into
    its own calibration. Weeks without a fitted calibration fall back to ``neutral_seconds`` and
    ``points_per_second``, and have ``calibrated`` set to false.
    """
    tests = parse_step_tests(read_table(spark, data, "store_changes"))
    test_scores = recalculate_scores(tests, neutral_seconds, points_per_second)
    test_scores = test_scores.drop("gain_s").selectExpr(
        "*", "NULL AS seq", "risk_ts AS tested_ts"
    )
    published = read_scores(spark, data)
    matched_scores = materialize(
        as_of_join(published, test_scores, ["customer"], "risk_ts", "own").select(
            *published.columns,
            "own.tested_ts",
            "own.mean_test_s",
            F.col("own.score").alias("on_given_scale"),
            period("risk_ts", 7 * DAY).alias("week"),
        )
    )
    fitted_score = _round_to_half_point(
        F.col("intercept") + F.col("slope") * F.col("mean_test_s")
    )
    recalculated_score = F.coalesce(fitted_score, "on_given_scale")
    difference = F.col("score") - recalculated_score
    verdict = (
        F.when(difference.isNull(), "unverifiable")
        .when(difference > tolerance, "too_high")
        .when(difference < -tolerance, "too_low")
        .otherwise("confirmed")
    )
    return matched_scores.join(
        materialize(fit_prior_week_calibrations(matched_scores)), "week", "left"
    ).select(
        *published.columns,
        "tested_ts",
        recalculated_score.alias("recalculated_score"),
        difference.alias("difference"),
        verdict.alias("verdict"),
        fitted_score.isNotNull().alias("calibrated"),
    )


def assessment_eligibility(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count each customer's scores that came before their fourth completed test."""
    tests = materialize(
        parse_step_tests(read_table(spark, data, "store_changes")).drop("seconds")
    )
    earliest_tests = top_n_by_key(
        tests.filter("complete"), ["customer"], ["start_ms"], TESTS_PER_SCORE
    )
    qualifying_tests = earliest_tests.filter(F.col("place") == TESTS_PER_SCORE)
    test_summary = materialize(
        tests.groupBy("customer")
        .agg(F.count("*").alias("tests"), F.count_if("complete").alias("completed"))
        .join(
            qualifying_tests.selectExpr("customer", "test_ts AS eligible_ts"),
            "customer",
            "left",
        )
    )
    score_counts = (
        skew_join(read_scores(spark, data), test_summary.dropna(), "customer", "left")
        .groupBy("customer")
        .agg(
            F.count("*").alias("scores"),
            F.expr(
                "count_if((risk_ts >= eligible_ts) IS NOT TRUE) AS unsupported_scores"
            ),
        )
    )
    return test_summary.join(score_counts, "customer", "full").fillna(0)
