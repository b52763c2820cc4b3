"""Validate a DataFrame against SQL table constraints before loading it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.functions.values import strict_cast
from signalbox.operators.joins import lookup_join


@dataclass(frozen=True)
class Constraints:
    """A table's schema, primary key, nullable columns and maximum lengths in characters."""

    schema: str
    key: str
    optional: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)


def make_violation(column: str, rule: str) -> Column:
    """Build one struct element of a ``violations`` array."""
    return F.expr(_violation_sql(column, rule))


def _violation_sql(column: str, rule: str) -> str:
    return f"named_struct('column_name', '{column}', 'rule', '{rule}')"


def validate_fields(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Cast string columns to their declared types and add a ``violations`` array to each row.

    The rules are ``required``, ``type`` and ``too_long``. Values that fail the cast become null.
    """
    types = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(constraints.schema)
    }
    typed_df = df.withColumn("_text", F.struct(*types)).withColumns(
        {
            name: strict_cast(name, dtype)
            for name, dtype in types.items()
            if dtype != "string"
        }
    )
    checks = {}
    for name, dtype in types.items():
        if name not in constraints.optional:
            checks[name, "required"] = f"_text.`{name}` IS NULL"
        if dtype != "string":
            checks[name, "type"] = f"_text.`{name}` IS NOT NULL AND `{name}` IS NULL"
        if name in constraints.max_lengths:
            checks[name, "too_long"] = (
                f"char_length(`{name}`) > {constraints.max_lengths[name]}"
            )
    violations_sql = ", ".join(
        f"IF({condition}, array({_violation_sql(*rule)}), array())"
        for rule, condition in checks.items()
    )
    return typed_df.withColumn("violations", F.expr(f"concat({violations_sql})")).drop(
        "_text"
    )


def validate_unique_key(
    validated_df: DataFrame, key: str, taken: DataFrame | None = None
) -> DataFrame:
    """Append a ``duplicate_key`` violation to rows whose key is duplicated or in ``taken``."""
    duplicate_keys = validated_df.groupBy(key).count().filter("count > 1").select(key)
    if taken is not None:
        duplicate_keys = duplicate_keys.union(taken.select(key)).distinct()
    flagged_df = lookup_join(
        validated_df, duplicate_keys.withColumn("_shared", F.lit(True)), key, "left"
    )
    appended = F.array_append("violations", make_violation(key, "duplicate_key"))
    violations = F.when(F.col("_shared"), appended).otherwise(F.col("violations"))
    return flagged_df.withColumn("violations", violations).select(*validated_df.columns)
