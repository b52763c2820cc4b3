"""Schemas, parsers and decode-only jobs for the risk application's two feeds.

``risk_events`` has one JSON message per score. ``store_changes`` has one JSON event per write to a
key-value store; a write to a sorted set contains its members as base64-encoded JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.clock import parse_instant
from signalbox.functions.values import base64_text
from signalbox.operators.keyed import union_feeds
from signalbox.operators.payloads import decode_json, evaluate_once, filter_well_formed
from signalbox.run import Run
from signalbox.sources.quarantine import quarantine_invalid_messages
from signalbox.sources.tables import DataSource, read_table, stream_table
from signalbox.streaming.sinks import await_streams, write_console

RISK_EVENT_SCHEMA = "customer string, score double, riskDate string"
CHANGE_EVENT_SCHEMA = """
    key string, existType string, ch boolean, incr boolean,
    zSetEntries array<struct<element: string>>"""
CUSTOMER_SCHEMA = "customerName string, email string, phone string, birthDay string"
CUSTOMER_KEY = "Customer"
CUSTOMER_COLUMNS = (
    "customerName AS customer_name",
    "email",
    "phone",
    "birthDay AS birth_day",
)


def decode_zset_changes(
    changes: DataFrame,
    member_schema: str,
    required: Sequence[str] = (),
    store_key: str | None = None,
    all_entries: bool = False,
) -> DataFrame:
    """Decode sorted-set members into typed rows, keeping JSON objects with the ``required`` fields.

    By default, decodes only the first member of each write and does not filter by ``store_key``.
    With ``all_entries``, decodes every member and adds ``member_no``, its index within the write.
    """
    events = decode_json(changes, CHANGE_EVENT_SCHEMA)
    if store_key is not None:
        events = events.filter(base64_text("key") == store_key)
    if all_entries:
        element = F.posexplode("zSetEntries.element").alias("member_no", "element")
    else:
        element = _first_element().alias("element")
    members = events.select("seq", "received_at", element)
    members = members.withColumn("element", base64_text("element"))
    return filter_well_formed(
        decode_json(members, member_schema, required, "element")
    ).drop("element")


def _first_element() -> Column:
    return F.get("zSetEntries", 0)["element"]


def parse_customer_records(changes: DataFrame) -> DataFrame:
    """Return one customer record per write whose first member has an email and a birthday."""
    members = decode_zset_changes(
        changes, CUSTOMER_SCHEMA, required=["email", "birthDay"]
    )
    return members.selectExpr("seq", "received_at", *CUSTOMER_COLUMNS)


def parse_customer_birth_years(changes: DataFrame) -> DataFrame:
    """Extract each record's ``birth_year``: the birthday up to its first dash, not validated."""
    birth_year = F.substring_index("birth_day", "-", 1).alias("birth_year")
    return parse_customer_records(changes).select(
        "seq", "received_at", "email", birth_year
    )


def parse_risk_scores(events: DataFrame) -> DataFrame:
    """Parse the ``customer`` and ``score`` of every message, with nulls for missing fields."""
    return decode_json(events, RISK_EVENT_SCHEMA).selectExpr(
        "seq", "customer", "float(score) AS score"
    )


def parse_dated_scores(events: DataFrame) -> DataFrame:
    """Parse messages, keeping those with a customer, a numeric score and a valid ``risk_ts``."""
    scores = filter_well_formed(
        decode_json(events, RISK_EVENT_SCHEMA, required=["customer", "score"])
    )
    dated_scores = evaluate_once(scores, "risk_ts", parse_instant("riskDate"))
    return dated_scores.filter("risk_ts IS NOT NULL").select(
        "seq", "customer", "score", "risk_ts"
    )


def read_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read all scores with `parse_dated_scores` and deduplicate redelivered messages."""
    return parse_dated_scores(read_table(spark, data, "risk_events")).distinct()


def customer_birth_year_stream(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    printed_rows: int = 20,
) -> DataFrame:
    """Print the email and birth year of every customer record in the store's change stream."""
    birth_years = parse_customer_birth_years(stream_table(spark, data, "store_changes"))
    output = birth_years.select("email", "birth_year")
    return await_streams(
        write_console(output, run or Run.fresh(spark), "birth_years", printed_rows)
    )


def risk_score_stream(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    printed_rows: int = 20,
) -> DataFrame:
    """Print the customer and score of every risk message; both are null if it is malformed."""
    scores = parse_risk_scores(stream_table(spark, data, "risk_events")).select(
        "customer", "score"
    )
    return await_streams(
        write_console(scores, run or Run.fresh(spark), "scores", printed_rows)
    )


def decode_store_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse every store change event into typed columns, regardless of its key."""
    events = decode_json(read_table(spark, data, "store_changes"), CHANGE_EVENT_SCHEMA)
    return events.select(
        "seq",
        base64_text("key").alias("store_key"),
        F.col("existType").alias("exist_type"),
        "ch",
        "incr",
        F.array_size("zSetEntries").alias("member_count"),
        base64_text(_first_element()).alias("first_member"),
    ).distinct()


def customer_members_all_entries(spark: SparkSession, data: DataSource) -> DataFrame:
    """List every member written under the customer key, including all members of bulk writes."""
    changes = read_table(spark, data, "store_changes")
    members = decode_zset_changes(
        changes, CUSTOMER_SCHEMA, store_key=CUSTOMER_KEY, all_entries=True
    )
    return members.selectExpr("seq", "member_no", *CUSTOMER_COLUMNS).distinct()


def quarantine_risk_messages(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Quarantine invalid risk and customer messages with their raw payload and rejection reason."""
    run = run or Run.fresh(spark)
    validated = union_feeds(
        risk_events=_validate_risk_events(read_table(spark, data, "risk_events")),
        store_changes=_validate_change_events(read_table(spark, data, "store_changes")),
    ).withColumnRenamed("kind", "source")
    rejected = quarantine_invalid_messages(validated, run.table("risk_messages"))
    return rejected.select("source", "seq", "reason", "msg_value").distinct()


def _validate_risk_events(events: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("customer").isNull(), "no_customer")
        .when(F.col("score").isNull(), "bad_score")
        .when(parse_instant("riskDate").isNull(), "bad_date")
    )
    return decode_json(events, RISK_EVENT_SCHEMA).select(
        *events.columns, reason.alias("reason")
    )


def _validate_change_events(changes: DataFrame) -> DataFrame:
    """Check that every event is JSON and that customer-key writes contain a customer record."""
    events = decode_json(changes, CHANGE_EVENT_SCHEMA).select(
        *changes.columns,
        F.col("reason").alias("event_reason"),
        base64_text("key").eqNullSafe(CUSTOMER_KEY).alias("is_customer"),
        _first_element().alias("element"),
    )
    events = events.withColumn(
        "member", F.when(F.col("is_customer"), base64_text("element"))
    )
    reason = (
        F.when(~F.col("is_customer"), F.col("event_reason"))
        .when(F.col("element").isNull(), "no_member")
        .when(F.col("reason").isin("no_value", "not_json"), "bad_member")
        .otherwise(F.col("reason"))
    )
    members = decode_json(events, CUSTOMER_SCHEMA, ["email", "birthDay"], "member")
    return members.select(*changes.columns, reason.alias("reason"))
