"""Data quality audits of topic contents: reconciliation and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.json_shape import json_shape
from signalbox.functions.values import base64_text, try_decode_utf8
from signalbox.operators.keyed import union_feeds, stack
from signalbox.operators.ordered import slice_by_range
from signalbox.operators.payloads import decode_json
from signalbox.plans.risk.messages import CHANGE_EVENT_SCHEMA
from signalbox.plans.topics.feeds import COUNTS, STATIONS, TURNSTILE
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table


def turnstile_summary_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reconcile each station's published totals with the riders on the raw turnstile topic.

    Two consecutive totals define an interval. ``resets`` counts the intervals in which the total
    decreased. Over the others, ``published`` sums the increases, ``observed`` sums the rider
    messages delivered, and ``mismatches`` counts the intervals where the two differ. ``pending``
    counts the riders delivered after the last total.
    """
    totals = COUNTS.read(spark, data).selectExpr(
        "seq", "STATION_ID station_id", "`COUNT` total"
    )
    riders = TURNSTILE.read(spark, data).select("seq", "station_id")
    messages = materialize(stack(totals.dropna(), riders).distinct())
    messages, station_window = slice_by_range(messages, ["station_id"], ["seq"])
    running_counts = station_window.running_sum(
        messages, F.isnull("total").cast("int"), "so_far"
    )
    intervals = station_window.neighbours(
        running_counts.dropna(), previous=["total", "so_far"]
    ).selectExpr(
        "station_id",
        "so_far",
        "CAST(total AS DECIMAL(20)) - previous.total AS rise",
        "so_far - previous.so_far AS passed",
    )
    agg_exprs = {
        "totals": "count(so_far)",
        "riders": "count_if(so_far IS NULL)",
        "resets": "count_if(rise < 0)",
        "published": "try_cast(sum(IF(rise >= 0, rise, 0)) AS BIGINT)",
        "observed": "sum(IF(rise >= 0, passed, 0))",
        "mismatches": "count_if(rise >= 0 AND rise != passed)",
        "pending": "count_if(so_far IS NULL) - nvl(max(so_far), 0)",
    }
    combined = stack(intervals, messages.filter("total IS NULL").select("station_id"))
    return combined.groupBy("station_id").agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )


def json_schema_drift(spark: SparkSession, data: DataSource) -> DataFrame:
    """List the fields and types observed in the JSON feeds, with first and last seen times.

    This shows what the declared schemas drop or read as null. Distinct messages are counted per
    ``source``, ``path`` and ``json_type``. Sorted set members nested in store changes are reported
    as a separate source, and values that are not a single JSON object are skipped.
    """
    changes = read_table(spark, data, "store_changes")
    elements = decode_json(changes, CHANGE_EVENT_SCHEMA).select(
        "seq", "received_at", F.explode("zSetEntries.element").alias("msg_value")
    )
    topic_messages = read_table(spark, data, "broker_log").filter(
        F.col("topic").isin(STATIONS.topic, COUNTS.topic)
    )
    documents = stack(
        union_feeds(
            risk_events=read_table(spark, data, "risk_events"),
            store_changes=changes,
            store_members=elements.withColumn("msg_value", base64_text("msg_value")),
        ),
        topic_messages.withColumns(
            {"kind": F.col("topic"), "msg_value": try_decode_utf8("msg_value")}
        ),
    )
    agg_exprs = [
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    path_type_pairs = F.transform(
        "shapes", lambda shape: F.from_json(shape, "array<array<string>>")
    )
    return (
        documents.withColumn("shape", json_shape(F.col("msg_value")))
        .groupBy("kind", "seq", "received_at")
        .agg(F.sort_array(F.collect_set("shape")).alias("shapes"))
        .selectExpr(
            "*",
            "1 AS messages",
            "received_at AS first_seen",
            "received_at AS last_seen",
        )
        .groupBy("kind", "shapes")
        .agg(*agg_exprs)
        .withColumn("pair", F.explode(F.array_distinct(F.flatten(path_type_pairs))))
        .selectExpr("*", "kind AS source", "pair[0] AS path", "pair[1] AS json_type")
        .groupBy("source", "path", "json_type")
        .agg(*agg_exprs)
    )
