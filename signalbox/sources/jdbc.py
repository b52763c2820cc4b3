"""Parallel JDBC reads and writes of database tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.constraints import (
    Constraints,
    validate_fields,
    validate_unique_key,
)
from signalbox.session import materialize

FETCH_SIZE = 10_000


class ConstraintError(ValueError):
    """Raised when rows violate a table's constraints."""


def is_jdbc_url(location: str) -> bool:
    """Return whether ``location`` is a JDBC URL."""
    return location.startswith("jdbc:")


def read_incremental(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    after: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read rows whose incrementing integer ``column`` exceeds ``after``, partitioned by key range.

    The bounds are pushed down to the database. The upper bound is fixed first, so a row inserted
    during the read cannot advance the high-water mark past rows that an earlier range missed.
    """
    new_rows_sql = f"SELECT * FROM {table}" + (
        "" if after is None else f" WHERE {column} > {after:d}"
    )
    bounds_sql = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM ({new_rows_sql}) unread) bounds"
    low, high = spark.read.jdbc(url, bounds_sql).first()
    if high is None:
        return spark.read.jdbc(url, table).limit(0)
    options = {"fetchsize": str(FETCH_SIZE)}
    df = spark.read.jdbc(
        url, table, column, low, high, num_partitions, properties=options
    )
    return df.filter(F.col(column).between(low, high))


def load_table(
    df: DataFrame,
    url: str,
    table: str,
    constraints: Constraints,
    num_partitions: int = 8,
) -> None:
    """Append ``df`` to a database table, writing nothing if any row violates a constraint."""
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    validated_df = materialize(validate_fields(string_df, constraints))
    violations = validate_unique_key(validated_df, constraints.key).select(
        F.inline("violations")
    )
    if violation_counts := violations.groupBy("column_name", "rule").count().collect():
        details = ", ".join(
            f"{column} {rule} ({count})"
            for column, rule, count in sorted(violation_counts)
        )
        raise ConstraintError(f"Nothing was loaded into {table}: {details}")
    writer = validated_df.drop("violations").write.option(
        "numPartitions", num_partitions
    )
    writer.jdbc(url, table, mode="append")
