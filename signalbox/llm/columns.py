"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a join key that tolerates null or duplicate ids; null struct fields compare equal."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it inside array functions."""
    return F.transform(F.array(value), body)[0]


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))
