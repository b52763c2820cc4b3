"""Window functions for keys that are too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here each key is split into
contiguous slices. The window runs within each slice, and only a few boundary rows or partial
aggregates per slice are combined per key. The results match those of a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from signalbox.functions.clock import DAY, SECOND, period
from signalbox.functions.values import as_column
from signalbox.session import materialize, get_shuffle_partitions

SLICE_COLUMN = "_slice"


def time_slice(spark: SparkSession, time_col: str) -> Column:
    """Bucket ``time_col`` finely enough that one day of one key can use every shuffle partition."""
    return period(time_col, max(DAY // get_shuffle_partitions(spark), SECOND))


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant window partitioned by ``keys`` and ordered by the ``order`` columns.

    ``order`` must be unique within a key, and ``slices`` must be non-decreasing in ``order``.
    ``slices`` defaults to the `time_slice` of the first ``order`` column.
    Slices and keys must not be null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slices: Column | None = None

    def neighbours(
        self,
        rows: DataFrame,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        reach: int = 1,
    ) -> DataFrame:
        """Add ``previous`` (lag) and ``following`` (lead) structs of the given columns.

        They are null on a key's first and last row respectively. If ``reach`` is greater than 1,
        ``previous_2`` and so on hold the rows at larger offsets.
        """
        offset_cols = {
            name if offset == 1 else f"{name}_{offset}": offset_func(
                F.struct(*columns), offset
            )
            for name, offset_func, columns in (
                ("previous", F.lag, previous),
                ("following", F.lead, following),
            )
            for offset in range(1, reach + 1)
            if columns
        }
        slice_window = self._within()
        # The slice ID for interior rows, and null for rows near either slice boundary.
        interior_slice = F.when(
            F.lag(SLICE_COLUMN, reach).over(slice_window).isNotNull(),
            F.lead(SLICE_COLUMN, reach).over(slice_window),
        )
        local_df = self._sliced(rows).withColumns(
            {
                "_inner": interior_slice,
                **{name: expr.over(slice_window) for name, expr in offset_cols.items()},
            }
        )
        # Interior rows stay partitioned by slice; only a key's boundary rows share one partition.
        boundary_window = Window.partitionBy(*self.keys, "_inner").orderBy(*self.order)
        return local_df.withColumns(
            {
                name: F.coalesce(name, expr.over(boundary_window))
                for name, expr in offset_cols.items()
            }
        ).drop(SLICE_COLUMN, "_inner")

    def running_sum(
        self,
        rows: DataFrame,
        value: Column | str,
        output_col: str,
        total: str | None = None,
    ) -> DataFrame:
        """Add the cumulative sum of ``value`` as ``output_col``, and the key's sum as ``total``."""
        sliced_df = self._sliced(rows)
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carry_cols = {"_carry": F.sum("_sum").over(_cumulative_frame(key_window, -1))}
        if total:
            carry_cols[total] = F.sum("_sum").over(
                _cumulative_frame(key_window, Window.unboundedFollowing)
            )
        slice_sums = sliced_df.groupBy(*self.keys, SLICE_COLUMN).agg(
            F.sum(value).alias("_sum")
        )
        local_df = sliced_df.withColumn(
            output_col, F.sum(value).over(_cumulative_frame(self._within(), 0))
        )
        return (
            local_df.join(
                slice_sums.withColumns(carry_cols), [*self.keys, SLICE_COLUMN]
            )
            .withColumn(output_col, F.col(output_col) + F.coalesce("_carry", F.lit(0)))
            .drop(SLICE_COLUMN, "_sum", "_carry")
        )

    def row_number(self, rows: DataFrame, output_col: str, start: int = 1) -> DataFrame:
        """Add the row number within each key, beginning at ``start``."""
        return self.running_sum(rows, F.lit(1), output_col).withColumn(
            output_col, F.col(output_col) + (start - 1)
        )

    def last_known(self, rows: DataFrame, **values: Column | str) -> DataFrame:
        """Forward-fill: add the nearest non-null value at or before the row under each name."""
        return self._fill(rows, values, forward=True)

    def next_known(self, rows: DataFrame, **values: Column | str) -> DataFrame:
        """Backward-fill: add the nearest non-null value at or after the row under each name."""
        return self._fill(rows, values, forward=False)

    def _fill(
        self, rows: DataFrame, values: Mapping[str, Column | str], forward: bool
    ) -> DataFrame:
        direction, boundary_agg = (F.asc, F.max_by) if forward else (F.desc, F.min_by)
        sliced_df = self._sliced(rows).withColumns(
            {k: as_column(v) for k, v in values.items()}
        )
        sort_key = F.struct(*self.order)
        boundary_df = sliced_df.groupBy(*self.keys, SLICE_COLUMN).agg(
            *(
                boundary_agg(v, F.when(F.col(v).isNotNull(), sort_key)).alias(v)
                for v in values
            )
        )
        key_window = _cumulative_frame(
            Window.partitionBy(*self.keys).orderBy(direction(SLICE_COLUMN)), -1
        )
        carry = F.struct(
            *(F.last(v, ignorenulls=True).over(key_window).alias(v) for v in values)
        )
        slice_window = _cumulative_frame(self._within(direction), 0)
        local_df = sliced_df.withColumns(
            {v: F.last(v, ignorenulls=True).over(slice_window) for v in values}
        )
        return (
            local_df.join(
                boundary_df.select(*self.keys, SLICE_COLUMN, carry.alias("_carry")),
                [*self.keys, SLICE_COLUMN],
            )
            .withColumns({name: F.coalesce(name, f"_carry.{name}") for name in values})
            .drop(SLICE_COLUMN, "_carry")
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if self.slices is None:
            return rows.withColumn(
                SLICE_COLUMN, time_slice(rows.sparkSession, self.order[0])
            )
        return rows.withColumn(SLICE_COLUMN, self.slices)

    def _within(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(direction, self.order)
        )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def slice_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, SlicedWindow]:
    """Range-partition rows into similarly sized slices, for orderings with no natural bucket size.

    Returns the rows with an added ``range_no`` column, and a window over them. Spark samples to
    find the range boundaries, so the rows are materialized to keep them stable across reads.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    return materialize(partitioned_df), SlicedWindow(keys, order_by, F.col("range_no"))


def rank_distinct_values(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    step: float,
    weight: str | None = None,
) -> DataFrame:
    """Return the distinct values per key with their frequencies and ascending rank offsets.

    ``copies`` counts the rows with the value, ``below`` the rows with a smaller value, and
    ``total`` all rows of the key. Values that round to the same multiple of ``step`` are ranked in
    one task. If given, ``weight`` names a column of frequency weights.
    """
    value_counts = rows.groupBy(*keys, value_col).agg(
        F.sum(weight or F.lit(1)).alias("copies")
    )
    window = SlicedWindow(keys, [value_col], F.rint(F.col(value_col) / step))
    ranked_df = window.running_sum(value_counts, "copies", "below", total="total")
    return ranked_df.withColumn("below", F.col("below") - F.col("copies"))


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate the output of `rank_distinct_values` to the exact value at the 1-based ``rank``."""
    return F.max(F.when(F.col("below") < rank, F.col(value_col)))
