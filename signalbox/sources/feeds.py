"""Topics with a declared format and schema, and SQL queries over them."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.avro import Field, Record
from signalbox.operators.keyed import latest_by_key
from signalbox.operators.payloads import decode_avro, decode_json, filter_well_formed
from signalbox.sources.tables import DataSource
from signalbox.sources.topics import (
    read_topic_pattern,
    subscribe,
    topic_matches,
    build_topic_pattern,
)


@dataclass(frozen=True)
class Feed:
    """A topic or topic template, and the schema of its message values.

    The schema is an Avro record, or a DDL string for JSON with mandatory fields in ``required``.
    """

    topic: str
    schema: Record | str
    required: Sequence[str] = ()

    def decode(
        self, messages: DataFrame, key_schema: Record | None = None
    ) -> DataFrame:
        """Decode message values into columns, setting ``reason`` for malformed messages."""
        if isinstance(self.schema, Record):
            return decode_avro(messages, self.schema, key_schema)
        return decode_json(messages, self.schema, self.required)

    def replay(self, changelog: DataFrame) -> DataFrame:
        """Rebuild a table from this feed's changelog by decoding the latest value per key."""
        updates = changelog.select("msg_key", "seq", "msg_value")
        return filter_well_formed(
            self.decode(latest_by_key(updates, ["msg_key"], ["seq"]))
        )

    def read_all(
        self, spark: SparkSession, data: DataSource, streaming: bool = False
    ) -> DataFrame:
        """Read all messages of the feed, decoding them where possible."""
        return self.decode(subscribe(spark, data, self.topic, streaming))

    def read(
        self, spark: SparkSession, data: DataSource, streaming: bool = False
    ) -> DataFrame:
        """Read the well-formed messages of the feed, including duplicate deliveries."""
        return filter_well_formed(self.read_all(spark, data, streaming))


def parse_feed_declarations(declarations: str) -> dict[str, Feed]:
    """Parse a JSON object that maps each feed name to its ``topic``, ``format`` and ``schema``.

    A schema lists fields as ``name type``. The ``json`` format uses SQL types and may list
    ``required`` fields. ``avro`` requires a ``schema_id``, and ``type?`` is a union with null.
    """
    feeds = {}
    for name, spec in json.loads(declarations).items():
        schema = spec["schema"]
        if spec["format"] == "avro":
            field_defs = (field.split() for field in schema.split(","))
            fields = (
                Field(field, dtype.rstrip("?"), dtype.endswith("?"))
                for field, dtype in field_defs
            )
            schema = Record(spec["schema_id"], tuple(fields))
        elif spec["format"] != "json":
            raise ValueError(
                f"The format of {name} must be avro or json, not {spec['format']!r}"
            )
        feeds[name] = Feed(spec["topic"], schema, tuple(spec.get("required", ())))
    return feeds


def read_feeds(
    spark: SparkSession,
    data: DataSource,
    feeds: Mapping[str, Feed],
    streaming: bool = False,
) -> DataFrame:
    """Read multiple feeds through one subscription, reading and decoding each message once.

    Each message gets its feed name in ``feed``, and either a ``reason`` if it is malformed or its
    decoded fields in the struct column ``<feed>_fields``.
    """
    patterns = {name: build_topic_pattern(feed.topic) for name, feed in feeds.items()}
    messages = read_topic_pattern(spark, data, "|".join(patterns.values()), streaming)
    feed_name = F.coalesce(
        *(F.when(topic_matches(pattern), name) for name, pattern in patterns.items())
    )
    null_string = F.lit(None).cast("string")
    df = messages.withColumns(
        {"feed": feed_name, "_value": F.col("msg_value"), "_reason": null_string}
    )
    for name, feed in feeds.items():
        matches_feed = F.col("feed") == name
        decoded = feed.decode(
            df.withColumn("msg_value", F.when(matches_feed, F.col("_value")))
        )
        fields = [
            column
            for column in decoded.columns
            if column not in (*df.columns, "reason")
        ]
        df = decoded.withColumns(
            {
                f"{name}_fields": F.when(F.isnull("reason"), F.struct(*fields)),
                "_reason": F.when(matches_feed, F.col("reason")).otherwise(
                    F.col("_reason")
                ),
            }
        ).drop("reason", *fields)
    return df.drop("msg_value").withColumnsRenamed(
        {"_value": "msg_value", "_reason": "reason"}
    )


def query_feeds(
    spark: SparkSession,
    data: DataSource,
    sql: str,
    views: Mapping[str, Feed],
    streaming: bool = False,
) -> DataFrame:
    """Run a Spark SQL query with each feed in ``views`` available as a table under its name.

    The names are CTEs scoped to this query, so no session views are replaced or left behind.
    """
    referenced_views = [name for name in views if name.lower() in sql.lower()]
    if not referenced_views:
        return spark.sql(sql)
    view_dfs = {
        name: views[name].read(spark, data, streaming) for name in referenced_views
    }
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in view_dfs)
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_sql}\n)", **view_dfs)
