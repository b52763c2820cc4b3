"""Customer tables built from the store's change stream, keyed by exact email address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.values import normalize_text
from signalbox.operators.graph import connected_components
from signalbox.operators.joins import lookup_join
from signalbox.operators.keyed import latest_by_key
from signalbox.operators.ordered import slice_by_range
from signalbox.plans.risk.messages import (
    parse_customer_birth_years,
    parse_customer_records,
)
from signalbox.run import Run
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table, stream_table
from signalbox.streaming.sinks import await_streams, upsert_to_table

CUSTOMER_DETAIL_COLUMNS = ("customer_name", "phone", "birth_day")


def get_latest_birth_years(changes: DataFrame) -> DataFrame:
    """Return the ``birth_year`` string from the latest record for each ``email``."""
    birth_years = parse_customer_birth_years(changes).drop("received_at")
    return latest_by_key(birth_years, ["email"], ["seq"]).drop("seq")


def customer_table_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Upsert each customer's latest record as a whole row, regardless of arrival order."""
    records = parse_customer_records(stream_table(spark, data, "store_changes"))
    records = records.selectExpr("email", *CUSTOMER_DETAIL_COLUMNS, "seq AS last_seq")
    latest_records = latest_by_key(records, ["email"], ["last_seq"])
    return await_streams(
        upsert_to_table(latest_records, run or Run.fresh(spark), "customers", ["email"])
    )


def customer_history(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each customer's name, phone and birthday.

    A record starts a new version if it differs from the previous record. The current version has a
    null ``valid_to``.
    """
    run = run or Run.fresh(spark)
    records = parse_customer_records(
        read_table(spark, data, "store_changes")
    ).distinct()
    records, email_window = slice_by_range(records, ["email"], ["seq"])
    with_previous = email_window.neighbours(records, previous=CUSTOMER_DETAIL_COLUMNS)
    changed = with_previous.filter(
        ~F.struct(*CUSTOMER_DETAIL_COLUMNS).eqNullSafe(F.col("previous"))
    ).drop("previous")
    numbered = email_window.row_number(materialize(changed), "version_no")
    versions = email_window.neighbours(numbered, following=["received_at"]).selectExpr(
        "email",
        "int(version_no) AS version_no",
        *CUSTOMER_DETAIL_COLUMNS,
        "received_at AS valid_from",
        "following.received_at AS valid_to",
    )
    return run.table("customer_history").add(versions)


def customer_identity_clusters(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cluster the emails of one person or household by shared phone number or normalized email.

    Emails that share a match key are each linked to the group's minimum email rather than pairwise,
    so a widely shared phone number adds only one edge per customer.
    """
    records = parse_customer_records(read_table(spark, data, "store_changes"))
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    match_key_map = F.create_map(
        F.lit("email"), normalize_text("email"), F.lit("phone"), phone_digits
    )
    match_keys = records.select(
        "email", F.explode(match_key_map).alias("kind", "trait")
    )
    match_keys = materialize(
        match_keys.filter("kind = 'email' OR trait != ''").distinct()
    )
    match_groups = match_keys.groupBy("kind", "trait").agg(
        F.min("email").alias("target"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        match_keys, match_groups.filter("holders > 1"), ["kind", "trait"]
    )
    clusters = connected_components(
        match_keys.filter("kind = 'email'").selectExpr("email AS node"),
        edges.selectExpr("email AS source", "target"),
    )
    return clusters.toDF("email", "cluster_email", "cluster_size")
