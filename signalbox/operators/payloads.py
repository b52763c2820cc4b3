"""Serialize and deserialize topic messages, in batch or streaming queries.

Decoders never raise. They add a ``reason`` column, which is null for a well-formed message and
holds an error code otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.functions import avro, strict_json
from signalbox.functions.values import as_column, try_decode_utf8


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown inlines projected expressions into the filter. Spark cannot push the filter
    below a generator, so the expression is wrapped in a single-element ``explode``.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def split_malformed(decoded_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into well-formed rows and malformed rows with their ``reason``."""
    return filter_well_formed(decoded_df), decoded_df.filter("reason IS NOT NULL")


def filter_well_formed(decoded_df: DataFrame) -> DataFrame:
    """Return the rows that decoded successfully, without the ``reason`` column."""
    return decoded_df.filter("reason IS NULL").drop("reason")


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of ``columns`` is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def decode_json(
    messages: DataFrame,
    schema: str,
    required: Sequence[str] = (),
    value_col: str = "msg_value",
) -> DataFrame:
    """Parse the JSON object in ``value_col`` (string or binary) and add its fields as columns.

    Names are case-sensitive, extra fields are ignored, and missing or mistyped fields are null.
    ``reason`` is ``no_value``, ``not_json``, or ``missing_field`` for a null ``required`` field.
    """
    struct_type = StructType.fromDDL(schema)
    parsed_df = evaluate_once(
        messages, "_parsed", strict_json.parse(try_decode_utf8(value_col), struct_type)
    )
    validated_df = evaluate_once(parsed_df, "_body", strict_json.body(F.col("_parsed")))
    body = F.col("_body")
    reason = (
        F.when(F.col(value_col).isNull(), "no_value")
        .when(body.isNull(), "not_json")
        .when(any_null(required), "missing_field")
    )
    return (
        validated_df.withColumns(
            {field.name: strict_json.field(body, field) for field in struct_type}
        )
        .withColumn("reason", reason)
        .drop("_parsed", "_body")
    )


def encode_json(
    df: DataFrame, key: Column | str | None, fields: Mapping[str, Column | str]
) -> DataFrame:
    """Serialize rows as messages with a string key and a JSON object of ``fields`` as the value.

    ``fields`` maps JSON field names to columns. Null fields are written explicitly, and a ``seq``
    column is preserved if present.
    """
    payload = F.struct(
        *(as_column(column).alias(name) for name, column in fields.items())
    )
    return df.select(
        *{"seq"}.intersection(df.columns),
        F.lit(as_column(key)).cast("string").cast("binary").alias("msg_key"),
        F.to_json(payload, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def encode_avro(
    df: DataFrame, key_schema: avro.Record, value_schema: avro.Record
) -> DataFrame:
    """Add Avro-encoded ``msg_key`` and ``msg_value``, built from the columns each schema names."""
    return df.withColumns(
        {
            "msg_key": avro.encode_message(key_schema),
            "msg_value": avro.encode_message(value_schema),
        }
    )


def decode_avro(
    messages: DataFrame,
    value_schema: avro.Record,
    key_schema: avro.Record | None = None,
) -> DataFrame:
    """Decode the Avro record in ``msg_value``, and optionally ``msg_key``, into columns.

    ``reason`` is ``no_value``, ``bad_header``, or ``bad_body`` if the header is not followed by
    exactly one record with valid UTF-8. A malformed key yields null key fields but no ``reason``.
    """
    schemas = (
        {"msg_key": key_schema, "msg_value": value_schema}
        if key_schema
        else {"msg_value": value_schema}
    )
    raw_struct = F.struct(
        *(
            avro.decode_message(column, schemas[column]).alias(column)
            for column in schemas
        )
    )
    typed_struct = F.struct(
        *(
            avro.decode_string_fields(f"_raw.{column}", schemas[column]).alias(column)
            for column in schemas
        )
    )
    decoded_df = evaluate_once(
        evaluate_once(messages, "_raw", raw_struct), "_typed", typed_struct
    )
    reason = (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(
            F.substring("msg_value", 1, len(value_schema.header))
            != F.lit(value_schema.header),
            "bad_header",
        )
        .when(F.col("_typed.msg_value").isNull(), "bad_body")
    )
    fields = [f"_typed.{column}.*" for column in schemas]
    return decoded_df.select("*", *fields, reason.alias("reason")).drop(
        "_raw", "_typed"
    )
