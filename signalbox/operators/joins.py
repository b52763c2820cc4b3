"""Joins that tolerate key skew on the larger side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.clock import elapsed_micros, period
from signalbox.operators.keyed import stack
from signalbox.operators.ordered import SlicedWindow
from signalbox.session import materialize, get_shuffle_partitions


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a derived dimension with one row per key, using `skew_join`.

    The dimension is materialized first, so Spark broadcasts it only if its actual size allows.
    Otherwise Spark reshuffles it, which is required for splitting skewed partitions.
    """
    return skew_join(fact_df, materialize(dim_df), on, how)


def skew_join(
    fact_df: DataFrame,
    materialized_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join to a materialized table so that AQE can split skewed partitions.

    Spark skips the split if a downstream operator, such as a group-by on the join key, relies on
    the join's output partitioning. Deriving each output key from both sides prevents that.
    """
    keys = [on] if isinstance(on, str) else on
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    joined_df = fact_df.join(
        materialized_df.withColumnsRenamed(right_keys), conditions, how
    )
    merged_keys = {
        key: F.greatest(key, right_key) for key, right_key in right_keys.items()
    }
    return joined_df.withColumns(merged_keys).drop(*right_keys.values())


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    salts: Column | int,
) -> DataFrame:
    """Inner-join with each key salted into ``salts`` buckets, for streams, where AQE cannot help.

    Rows of ``large_df`` are salted by a hash of ``spread_by``; rows of ``small_df`` are replicated
    to every bucket. ``salts`` may be an expression over the join keys.
    """
    salted_df = large_df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(salts)))
    replicated_df = small_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts) - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"]).drop("_salt")


def hot_key_filter(materialized_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys that have more rows than the average shuffle partition.

    There are always fewer such keys than partitions, so collecting them is safe.
    """
    key_hash = F.xxhash64(*keys)
    threshold = materialized_df.agg(F.count("*")).scalar() / get_shuffle_partitions(
        materialized_df.sparkSession
    )
    hot_keys = (
        materialized_df.groupBy(key_hash)
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    )
    return key_hash.isin([row[0] for row in hot_keys]) if hot_keys else F.lit(False)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key as of the event time.

    Both sides have the ``on`` columns, ``time_col`` and a unique ``seq``, which breaks ties between
    versions. The version's other columns are added as the struct ``output_col``, which is null if
    no version exists yet. The sides are unioned and forward-filled in time order, which avoids
    pairing each event with every version. Only keys matching `hot_key_filter` use a sliced window;
    the rest need one shuffle and one sort.
    """
    version_cols = [name for name in versions.columns if name not in (*on, time_col)]
    timeline = stack(
        events.withColumn("_is_event", F.lit(True)),
        versions.select(
            *on,
            time_col,
            "seq",
            F.lit(False).alias("_is_event"),
            F.struct(*version_cols).alias(output_col),
        ),
    )
    timeline = materialize(timeline)
    order_by = [time_col, "_is_event", "seq"]
    is_hot = hot_key_filter(timeline, on)
    window = (
        Window.partitionBy(*on)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = stack(
        timeline.filter(~is_hot).withColumn(
            output_col, F.last(output_col, ignorenulls=True).over(window)
        ),
        SlicedWindow(on, order_by).last_known(
            timeline.filter(is_hot), **{output_col: output_col}
        ),
    )
    return filled_df.filter("_is_event").select(*events.columns, output_col)


def _bucket_with_overlap(
    df: DataFrame, time_col: str, duration: int, should_copy: Column
) -> DataFrame:
    """Bucket rows by time into ``_period``, copying ``should_copy`` rows to the previous bucket.

    Buckets are ``duration`` wide, and ``_own`` is false for the copies. A row's bucket then holds
    every relevant row up to ``duration`` ahead, so a window per key and bucket replaces a range
    join and the work stays linear.
    """
    original_flags = F.when(should_copy, F.lit([True, False])).otherwise(F.lit([True]))
    exploded_df = df.withColumn("_own", F.explode(original_flags))
    return exploded_df.withColumn(
        "_period", period(time_col, duration) - F.expr("IF(_own, 0, 1)")
    )


def with_next_match_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    condition: Column,
    duration: int,
    output_col: str,
) -> DataFrame:
    """Add the key's first time matching ``condition`` in ``[row time, row time + duration]``."""
    desc_window = Window.partitionBy(*keys, "_period").orderBy(F.desc(time_col))
    next_match_time = F.min(F.when(condition, F.col(time_col))).over(desc_window)
    return (
        _bucket_with_overlap(df, time_col, duration, condition)
        .withColumn(output_col, next_match_time)
        .filter("_own")
        .withColumn(
            output_col,
            F.when(elapsed_micros(time_col, output_col) <= duration, F.col(output_col)),
        )
        .drop("_own", "_period")
    )


def with_lookahead_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    duration: int,
    output_col: str,
) -> DataFrame:
    """Add the key's sum of ``value_col`` over ``[row time, row time + duration)``.

    This is the total of the row's bucket, minus the values before the row's offset in that bucket,
    plus the values before the same offset in the next bucket.
    """
    is_original = F.col("_own")
    amount = F.coalesce(value_col, F.lit(0))
    offset_window = Window.partitionBy(*keys, "_period").orderBy("_offset")
    full_frame = offset_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = offset_window.rangeBetween(Window.unboundedPreceding, -1)
    bucket_total = F.sum(F.when(is_original, amount)).over(full_frame)
    adjustment = F.sum(F.when(is_original, -amount).otherwise(amount)).over(
        preceding_frame
    )
    return (
        _bucket_with_overlap(df, time_col, duration, amount != 0)
        .withColumn("_offset", F.pmod(F.unix_micros(time_col), F.lit(duration)))
        .withColumn(output_col, bucket_total + F.coalesce(adjustment, F.lit(0)))
        .filter(is_original)
        .drop("_own", "_period", "_offset")
    )
