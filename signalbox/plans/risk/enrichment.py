"""Joins of risk scores to customers. The email join key is case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.clock import DAY, elapsed_micros, period
from signalbox.functions.values import normalize_text
from signalbox.operators.joins import as_of_join, lookup_join, salted_join
from signalbox.operators.keyed import union_feeds, stack
from signalbox.operators.payloads import decode_json, encode_json
from signalbox.plans.risk.customers import get_latest_birth_years
from signalbox.plans.risk.messages import (
    parse_customer_birth_years,
    parse_customer_records,
    parse_dated_scores,
    read_scores,
    parse_risk_scores,
)
from signalbox.run import Run
from signalbox.session import materialize
from signalbox.sources.stored import TOMBSTONE_COLUMN
from signalbox.sources.tables import DataSource, read_table, stream_table
from signalbox.streaming.sinks import append_to_topic, await_streams, write_batches
from signalbox.streaming.state import compute_salt_counts, store_new_rows

ENRICHED_TOPIC = "risk.scores.enriched.v1"
ENRICHED_SCORE_SCHEMA = "customer string, score float, email string, birthYear string"
SCORES_AFTER_WRITES_SCHEMA = f"""
    record_seq {{seq}}, score_seq {{seq}}, email string, risk_ts timestamp, score double,
    written_at timestamp, {TOMBSTONE_COLUMN} boolean"""

# Fraction of the score backlog sampled to detect hot customer keys. Does not affect results.
SALT_SAMPLE_FRACTION = 0.01


def join_scores_with_birth_years(
    scores: DataFrame, birth_years: DataFrame, salts: Column | int = 1
) -> DataFrame:
    """Join each score to every record of its customer, as a batch or stream-stream join."""
    records = birth_years.selectExpr("email AS customer", "birth_year")
    joined = salted_join(scores, records, ["customer"], spread_by="seq", salts=salts)
    return joined.selectExpr(
        "seq", "customer", "score", "customer AS email", "birth_year"
    )


def _encode_enriched_scores(enriched: DataFrame) -> DataFrame:
    fields = {
        "customer": "customer",
        "score": "score",
        "email": "email",
        "birthYear": "birth_year",
    }
    return encode_json(enriched, "customer", fields)


def risk_join_stream(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    topic: str = ENRICHED_TOPIC,
    salts: int | None = None,
) -> DataFrame:
    """Join the score and customer streams and publish each match as JSON keyed by customer.

    The join has no time bound: both sides stay in state indefinitely, and a customer who is written
    twice has their scores duplicated. Each customer key is salted across ``salts`` tasks (by
    default the square root of the partition count, and at least four). Keys that are hot on the
    first start get more salts. Returns the contents of the output topic.
    """
    run = run or Run.fresh(spark)
    sample = parse_risk_scores(
        read_table(spark, data, "risk_events").sample(SALT_SAMPLE_FRACTION, seed=0)
    )
    enriched = join_scores_with_birth_years(
        parse_risk_scores(stream_table(spark, data, "risk_events")),
        parse_customer_birth_years(stream_table(spark, data, "store_changes")),
        compute_salt_counts(run, sample, "customer", least=salts),
    )
    published = await_streams(
        append_to_topic(_encode_enriched_scores(enriched), run, topic)
    )
    return decode_json(published, ENRICHED_SCORE_SCHEMA).selectExpr(
        "string(msg_key) AS msg_key",
        "customer",
        "score",
        "email",
        "birthYear AS birth_year",
    )


def risk_with_current_customer_stream(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    topic: str = ENRICHED_TOPIC,
) -> DataFrame:
    """Publish every score once, enriched with the birth year from a customer snapshot.

    The snapshot is taken on the first start and reused, so a replayed batch produces the same
    messages. The stream-static join is stateless. Returns the contents of the output topic.
    """
    run = run or Run.fresh(spark)
    snapshot = run.table("customer_snapshot")
    snapshot.commit(
        get_latest_birth_years(read_table(spark, data, "store_changes")), batch=0
    )
    scores = parse_risk_scores(stream_table(spark, data, "risk_events"))
    enriched = scores.filter("customer IS NOT NULL AND score IS NOT NULL").join(
        snapshot.current(), F.col("customer") == F.col("email"), "left"
    )
    messages = _encode_enriched_scores(enriched).withColumnRenamed("seq", "score_seq")
    return decode_json(
        await_streams(append_to_topic(messages, run, topic)), ENRICHED_SCORE_SCHEMA
    ).selectExpr("score_seq AS seq", "customer", "score", "birthYear AS birth_year")


def risk_with_customer_as_of(spark: SparkSession, data: DataSource) -> DataFrame:
    """Join each score to the customer record that was current as of the score's timestamp."""
    records = parse_customer_birth_years(
        read_table(spark, data, "store_changes")
    ).selectExpr("email AS customer", "received_at AS risk_ts", "seq", "birth_year")
    scores = read_scores(spark, data)
    return as_of_join(
        scores, records.distinct(), ["customer"], "risk_ts", "record"
    ).selectExpr(*scores.columns, "record.seq AS record_seq", "record.birth_year")


def join_scores_after_writes(
    writes: DataFrame, scores: DataFrame, window_micros: int
) -> DataFrame:
    """Range join each write to its customer's scores in ``[at, at + window_micros)``.

    Time is bucketed by the window length. A window overlaps at most two buckets, so each write is
    compared only with the scores in those two.
    """
    time_bucket = period("at", window_micros)
    writes = writes.withColumn(
        "period", F.explode(F.array(time_bucket, time_bucket + 1))
    )
    writes = writes.selectExpr(
        "customer", "period", "seq AS record_seq", "at AS written_at"
    )
    return (
        scores.withColumn("period", time_bucket)
        .join(writes, ["customer", "period"])
        .filter(elapsed_micros("written_at", "at").between(0, window_micros - 1))
        .withColumnsRenamed({"seq": "score_seq", "customer": "email", "at": "risk_ts"})
        .select("record_seq", "score_seq", "email", "risk_ts", "score", "written_at")
    )


def new_customer_scores_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None, *, days: int = 7
) -> DataFrame:
    """Left join each customer write to that customer's scores in the following ``days`` days.

    A streaming outer join requires a watermark, which would drop late scores. Instead, both feeds
    are stored partitioned by day, and each micro-batch is joined to the stored rows within ``days``
    of its own. In the ``scores_after_writes`` table, an unmatched write has a null-padded row that
    is deleted when its first score arrives.
    """
    run = run or Run.fresh(spark)
    window_micros = days * DAY
    writes = parse_customer_records(stream_table(spark, data, "store_changes"))
    scores = parse_dated_scores(stream_table(spark, data, "risk_events"))
    events = union_feeds(
        write=writes.selectExpr("seq", "email AS customer", "received_at AS at"),
        score=scores.withColumnRenamed("risk_ts", "at"),
    )
    events_table = run.period_table(
        "writes_and_scores", events.schema, at="at", length=DAY
    )
    output_table = run.period_table(
        "scores_after_writes",
        SCORES_AFTER_WRITES_SCHEMA.format(
            seq=events.schema["seq"].dataType.simpleString()
        ),
        at="written_at",
        length=window_micros,
        keys=["record_seq", "score_seq"],
    )
    is_write, is_score = (F.col("kind") == kind for kind in ("write", "score"))
    record_cols = ["record_seq", "email", "written_at"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = store_new_rows(batch, events_table, ["kind", "seq"], batch_id)
        new_writes = new_events.filter(is_write)
        new_scores = new_events.filter(is_score)
        old_writes = events_table.around(
            new_scores, before=batch_id, back=window_micros
        ).filter(is_write)
        old_scores = events_table.around(
            new_writes, before=batch_id, ahead=window_micros
        ).filter(is_score)
        old_write_matches = join_scores_after_writes(
            old_writes, new_scores, window_micros
        )
        new_write_matches = join_scores_after_writes(
            new_writes, stack(new_scores, old_scores), window_micros
        )
        unmatched = new_writes.select("seq", "customer", "at").toDF(*record_cols)
        unmatched = unmatched.join(
            new_write_matches.select("record_seq").distinct(), "record_seq", "left_anti"
        )
        tombstones = (
            old_write_matches.select(*record_cols)
            .distinct()
            .withColumn(TOMBSTONE_COLUMN, F.lit(True))
        )
        output_table.commit(
            stack(old_write_matches, new_write_matches, unmatched, tombstones), batch_id
        )

    return await_streams(write_batches(events, run, output_table, process_batch)).drop(
        "written_at"
    )


def risk_join_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report, per email address, whether `risk_join_stream` matches, drops or duplicates scores."""
    events = parse_risk_scores(read_table(spark, data, "risk_events")).filter(
        "customer IS NOT NULL"
    )
    records = parse_customer_records(read_table(spark, data, "store_changes"))
    addresses = union_feeds(
        event=events.selectExpr("customer AS address"),
        record=records.selectExpr("email AS address"),
    )
    counts = addresses.groupBy("address").agg(
        F.expr("count_if(kind = 'event') AS event_count"),
        F.expr("count_if(kind = 'record') AS record_count"),
    )
    counts = materialize(counts.withColumn("spelling", normalize_text("address")))
    known_emails = (
        counts.filter("record_count > 0")
        .selectExpr("spelling", "true AS on_file")
        .distinct()
    )
    verdict = (
        F.when(F.col("event_count") == 0, "no_scores")
        .when(F.col("record_count") == 1, "matched")
        .when(F.col("record_count") > 1, "multiplied")
        .when(F.col("on_file"), "near_miss")
        .otherwise("unknown")
    )
    return lookup_join(counts, known_emails, "spelling", "left").select(
        "address",
        "event_count",
        "record_count",
        F.expr("event_count * record_count AS joined_rows"),
        verdict.alias("verdict"),
    )
