"""Per-customer risk score trends. Scores are ordered by event time, then by ``seq``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.clock import DAY, elapsed_micros
from signalbox.operators.joins import lookup_join
from signalbox.operators.keyed import latest_by_key, union_feeds, top_n_by_key
from signalbox.operators.ordered import SlicedWindow
from signalbox.plans.risk.messages import parse_dated_scores, read_scores
from signalbox.run import Run
from signalbox.session import materialize
from signalbox.sources.stored import TOMBSTONE_COLUMN
from signalbox.sources.tables import DataSource, stream_table
from signalbox.streaming.sinks import await_streams, write_batches
from signalbox.streaming.state import KeyedHistory

SCORE_ORDER = ("risk_ts", "seq")
RECENT_SCORE_COUNT = 4


def risk_trend_per_customer(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each customer's latest score, the mean of the last four and the slope per day."""
    scores = materialize(read_scores(spark, data))
    latest = top_n_by_key(
        scores, ["customer"], [F.desc(name) for name in SCORE_ORDER], RECENT_SCORE_COUNT
    )
    recent_stats = latest.groupBy("customer").agg(
        F.max("risk_ts").alias("last_ts"),
        F.min_by("score", "place").alias("last_score"),
        F.when(F.count("*") == RECENT_SCORE_COUNT, F.avg("score")).alias("recent_mean"),
    )
    # Measure days from the customer's last score to preserve precision when timestamps are close.
    slope = F.regr_slope("score", elapsed_micros("last_ts", "risk_ts") / DAY)
    return (
        lookup_join(scores, recent_stats, "customer")
        .groupBy(*recent_stats.columns)
        .agg(
            F.count("*").alias("scores"),
            F.when(F.count("*") >= RECENT_SCORE_COUNT, slope).alias("slope_per_day"),
        )
        .select(
            "customer",
            "scores",
            "last_ts",
            "last_score",
            "recent_mean",
            "slope_per_day",
        )
    )


def revise_alerts(
    new_scores: DataFrame, adjacent_scores: DataFrame, jump: float
) -> DataFrame:
    """Return the alert upserts and deletes for ``new_scores``, given the stored ``adjacent_scores``.

    Only a new score, or the one immediately after it, has a new predecessor. An alert that may
    have been stored and no longer applies is emitted as a tombstone.
    """
    all_scores = union_feeds(fresh=new_scores, stored=adjacent_scores)
    customer_window = SlicedWindow(["customer"], SCORE_ORDER)
    return (
        customer_window.neighbours(all_scores, previous=["score", "kind"])
        .withColumn(
            TOMBSTONE_COLUMN, F.abs(F.col("score") - F.col("previous.score")) < jump
        )
        .filter(f"IF(kind = 'fresh', NOT {TOMBSTONE_COLUMN}, previous.kind = 'fresh')")
        .selectExpr(
            "seq",
            "customer",
            "risk_ts",
            "score",
            "previous.score AS previous_score",
            TOMBSTONE_COLUMN,
        )
    )


def risk_change_alerts_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None, *, jump: float = 10.0
) -> DataFrame:
    """Maintain a table of scores that differ by ``jump`` or more from the customer's previous one.

    Late scores are inserted in event-time order, so they can add and retract alerts. Scores are
    stored in a `KeyedHistory` because per-customer state would grow too large for a shared account.
    """
    run = run or Run.fresh(spark)
    scores = parse_dated_scores(stream_table(spark, data, "risk_events"))
    score_history = KeyedHistory(
        run, "score_history", scores.schema, ["customer"], "risk_ts", DAY
    )
    empty_df = score_history.history.read([])
    alerts = run.keyed_table(
        "alerts", ["seq"], revise_alerts(empty_df, empty_df, jump).schema
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts.commit(
            revise_alerts(*score_history.extend(batch_df, batch_id), jump), batch_id
        )

    return await_streams(write_batches(scores, run, alerts, update_alerts))


def predict_next_risk_score(
    spark: SparkSession, data: DataSource, *, least_scores: int = 5
) -> DataFrame:
    """Predict each customer's last score from their earlier ones and return it with the actual score.

    The model is a per-customer linear regression with a ridge penalty on the slope. The penalty is
    estimated across all customers as the ratio of the residual variance to the variance of the
    true slopes, so predictions for short histories shrink towards the customer's mean.
    """
    scores = materialize(read_scores(spark, data))
    held_out = latest_by_key(scores, ["customer"], SCORE_ORDER).selectExpr(
        "customer", "seq AS held_seq", "risk_ts AS held_ts", "score AS actual"
    )
    training = lookup_join(scores, held_out, "customer").filter("seq != held_seq")
    day_offset = elapsed_micros("held_ts", "risk_ts") / DAY
    moments = training.groupBy("customer", "held_seq", "actual").agg(
        F.count("*").alias("n"),
        F.avg(day_offset).alias("mean_day"),
        F.avg("score").alias("mean_score"),
        F.regr_sxx("score", day_offset).alias("sxx"),
        F.regr_sxy("score", day_offset).alias("sxy"),
        F.regr_syy("score", day_offset).alias("syy"),
    )
    moments = materialize(moments)
    explained_ss = F.sum(F.expr("sxy * sxy / sxx"))
    residual_var = F.greatest(
        (F.sum("syy") - explained_ss) / F.sum(F.col("n") - 2), F.lit(0.0)
    )
    slope_var = (explained_ss - F.count("*") * residual_var) / F.sum("sxx")
    penalty = moments.filter("n > 2 AND sxx > 0").agg(
        F.when(slope_var > 0, residual_var / slope_var)
    )
    slope = F.coalesce(F.try_divide("sxy", F.col("sxx") + penalty.scalar()), F.lit(0.0))
    return moments.filter(F.col("n") + 1 >= least_scores).select(
        "customer",
        F.col("held_seq").alias("seq"),
        "actual",
        (F.col("mean_score") - slope * F.col("mean_day")).alias("predicted"),
    )
