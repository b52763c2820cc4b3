"""Risk score aggregations by birth year, birth decade and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.clock import floor_div, to_utc_date
from signalbox.operators.joins import lookup_join
from signalbox.operators.keyed import latest_by_key
from signalbox.operators.ordered import rank_distinct_values, value_at_rank
from signalbox.plans.risk.customers import get_latest_birth_years
from signalbox.plans.risk.messages import parse_dated_scores, read_scores
from signalbox.run import Run
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table

SCORE_STEP = 0.5
ACTIVITY_WINDOW_DAYS = (1, 7, 30)

# 2**15 registers: a sketch of 16 KB at most, with a standard error of about 0.6%.
SKETCH_BITS = 15


def read_cohorts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the birth year and decade of customers whose latest record has a four-digit year."""
    birth_years = get_latest_birth_years(read_table(spark, data, "store_changes"))
    year = F.col("birth_year").try_cast("int")
    return birth_years.filter(F.col("birth_year").rlike(r"\A[0-9]{4}\z")).select(
        F.col("email").alias("customer"),
        year.alias("birth_year"),
        (year - year % 10).alias("birth_decade"),
    )


def risk_by_birth_year(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute score statistics per birth year, including an exact median, for the risk graph."""
    counts = read_scores(spark, data).groupBy("customer", "score").count()
    counts = materialize(lookup_join(counts, read_cohorts(spark, data), "customer"))
    summary = counts.groupBy("birth_year").agg(
        F.count_distinct("customer").alias("customers"),
        F.sum("count").alias("scores"),
        F.expr("sum(score * count) / sum(count) AS mean_score"),
    )
    sum_of_squares = F.expr("sum(copies * pow(score - mean_score, 2))")
    median_low, median_high = (
        value_at_rank("score", floor_div(F.col("total") + offset, 2))
        for offset in (1, 2)
    )
    return (
        rank_distinct_values(
            counts, ["birth_year"], "score", SCORE_STEP, weight="count"
        )
        .join(summary, "birth_year")
        .groupBy(*summary.columns)
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, F.col("scores") - 1)).alias("sd_score"),
            F.min("score").alias("min_score"),
            ((median_low + median_high) / 2).alias("median_score"),
            F.max("score").alias("max_score"),
        )
    )


def risk_rank_in_cohort(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the percentile rank of each customer's latest score within their birth decade."""
    scores = parse_dated_scores(read_table(spark, data, "risk_events"))
    latest_scores = latest_by_key(scores, ["customer"], ["risk_ts", "seq"])
    cohort_scores = latest_scores.join(read_cohorts(spark, data), "customer")
    cohort_scores = materialize(
        cohort_scores.select("customer", "birth_decade", "score")
    )
    ranks = rank_distinct_values(cohort_scores, ["birth_decade"], "score", SCORE_STEP)
    return lookup_join(cohort_scores, ranks, ["birth_decade", "score"]).selectExpr(
        "customer AS email",
        "birth_decade",
        "score AS last_score",
        "total AS cohort_size",
        "below / greatest(total - 1, 1) AS percentile",
    )


def risk_age_regression(spark: SparkSession, data: DataSource) -> DataFrame:
    """Regress mean score on birth year and return each customer's fitted score."""
    mean_scores = (
        read_scores(spark, data)
        .groupBy("customer")
        .agg(F.avg("score").alias("mean_score"))
    )
    observations = materialize(mean_scores.join(read_cohorts(spark, data), "customer"))
    regression = F.struct(
        F.coalesce(F.regr_slope("mean_score", "birth_year"), F.lit(0.0)).alias("slope"),
        F.avg("birth_year").alias("year"),
        F.avg("mean_score").alias("score"),
    )
    return observations.withColumn(
        "line", observations.agg(regression).scalar()
    ).selectExpr(
        "customer AS email",
        "birth_year",
        "mean_score",
        "line.score + line.slope * (birth_year - line.year) AS fitted_score",
        "line.slope",
    )


def approx_score_quantiles(
    spark: SparkSession, data: DataSource, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per birth decade and month.

    Each estimate is an observed score with a relative rank error of at most 1 / ``accuracy``.
    """
    scores = lookup_join(
        read_scores(spark, data), read_cohorts(spark, data), "customer"
    )
    month = F.trunc(to_utc_date("risk_ts"), "month").alias("risk_month")
    quantiles = scores.groupBy("birth_decade", month).agg(
        F.count("*").alias("scores"),
        F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy).alias("at"),
    )
    return quantiles.selectExpr(
        "* EXCEPT (at)", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
    )


def approx_active_customers(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Estimate distinct scored customers over trailing 1, 7 and 30 days, for each day with a score.

    One HyperLogLog sketch is stored per day, and longer windows are unions of the daily sketches.
    Each run overwrites the ``active_customers`` table with its estimates.
    """
    run = run or Run.fresh(spark)
    scores_by_day = read_scores(spark, data).groupBy(
        to_utc_date("risk_ts").alias("risk_day")
    )
    # Hash the customer first because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer"), SKETCH_BITS)
    daily_sketches = run.table("daily_customers").add(
        scores_by_day.agg(F.count("*").alias("scores"), sketch.alias("sketch"))
    )
    age_days = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < window_days, F.col("sketch")))
        ).alias(f"customers_{window_days}d")
        for window_days in ACTIVITY_WINDOW_DAYS
    ]
    return run.table("active_customers").add(
        daily_sketches.withColumn(
            "age", F.explode(F.lit(list(range(max(ACTIVITY_WINDOW_DAYS)))))
        )
        .groupBy(F.date_add("risk_day", age_days).alias("risk_day"))
        .agg(F.sum(F.when(age_days == 0, F.col("scores"))).alias("scores"), *estimates)
        .filter("scores IS NOT NULL")
    )
