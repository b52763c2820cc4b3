"""Per-key deduplication and union helpers. Map-side reduction keeps hot keys from causing skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the maximum ``order_by`` per key. On a stream, upsert this aggregate."""
    return _select_row_by_key(df, keys, order_by, F.max)


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key."""
    return _select_row_by_key(df, keys, order_by, F.min)


def _select_row_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return aggregated_df.selectExpr(
        *(f"`{c}`" if c in keys else f"_row.`{c}`" for c in df.columns)
    )


def top_n_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``place``.

    Spark pushes the ``row_number`` limit down to each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union named feeds with `stack`, tagging each row with its feed name in ``kind``."""
    return stack(*(df.withColumn("kind", F.lit(name)) for name, df in feeds.items()))
