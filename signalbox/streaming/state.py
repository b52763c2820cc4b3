"""State management across micro-batches, designed to avoid skew from hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from signalbox.functions.clock import period
from signalbox.operators.joins import skew_join
from signalbox.operators.keyed import first_by_key, stack
from signalbox.run import Run
from signalbox.session import materialize, get_shuffle_partitions
from signalbox.sources.stored import BatchTable, KeyedTable, PeriodTable

SPLITS_PER_PARTITION = 4
MIN_SALTS = 4


def deduplicate_batch(
    batch_df: DataFrame, table: PeriodTable, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the first row by ``seq`` for each key not stored in ``table`` before ``batch_id``.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task and keeps every key in
    state indefinitely. Here duplicates are combined map-side, and the table is the only state.
    Duplicates must have the same value in the table's time column. Key comparison is null-safe.
    """
    order_by_seq = "seq" in batch_df.columns and "seq" not in keys
    deduplicated_df = (
        first_by_key(batch_df, keys, ["seq"])
        if order_by_seq
        else batch_df.dropDuplicates(keys)
    )
    if batch_id == 0:
        return deduplicated_df
    deduplicated_df = materialize(deduplicated_df)
    join_key = F.struct(*keys).alias("_key")
    existing_keys_df = table.around(deduplicated_df, before=batch_id).select(join_key)
    duplicate_keys_df = existing_keys_df.join(
        deduplicated_df.select(join_key), "_key", "left_semi"
    )
    return (
        deduplicated_df.select("*", join_key)
        .join(duplicate_keys_df, "_key", "left_anti")
        .drop("_key")
    )


def store_new_rows(
    batch_df: DataFrame, table: PeriodTable, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Deduplicate a batch against ``table``, then commit and return the new rows."""
    table.commit(deduplicate_batch(batch_df, table, keys, batch_id), batch_id)
    return table.read([batch_id])


class KeyedHistory:
    """Per-key row history ordered by ``at`` and ``seq``, for streams that need adjacent rows.

    Alongside the history, a summary table tracks each key's latest row and the periods in which it
    has rows. An in-order row needs only the summary. A late row needs its own history partition and
    the key's nearest non-empty partition on either side, however distant.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        at: str,
        length: int,
    ):
        self.keys, self.order = list(keys), [at, "seq"]
        self.details = [
            *self.order,
            *(c for c in schema.names if c not in (*keys, *self.order)),
        ]
        self.history = run.period_table(name, schema, at=at, length=length)
        summary_schema = StructType([schema[key] for key in keys])
        summary_schema.add("last", StructType([schema[c] for c in self.details]))
        summary_schema.add("periods", ArrayType(LongType()))
        # Every batch reads this table in full, so snapshot it frequently.
        self.ends = KeyedTable(
            run.spark,
            f"{run.output}/{name}_ends",
            keys,
            summary_schema,
            snapshot_every=4,
        )

    def extend(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Commit a batch. Return its new rows and a superset of the stored rows adjacent to them."""
        new_df = store_new_rows(batch_df, self.history, ["seq"], batch_id)
        with_period_df = new_df.withColumn(
            "period", period(self.history.at, self.history.length)
        )
        summary_df = with_period_df.groupBy(*self.keys).agg(
            F.max(F.struct(*self.details)).alias("last"),
            F.collect_set("period").alias("periods"),
        )
        context_df = new_df.limit(0)
        if batch_id > 0:
            prev_summary_df = materialize(
                self.ends.read(before=batch_id).join(summary_df, self.keys, "left_semi")
            )
            last_rows_df = prev_summary_df.select(*self.keys, "last.*")
            context_df = stack(
                self._near_late_rows(with_period_df, prev_summary_df, batch_id),
                last_rows_df,
            ).distinct()
            periods = F.array_distinct(F.flatten(F.collect_list("periods"))).alias(
                "periods"
            )
            summary_df = (
                stack(prev_summary_df, summary_df)
                .groupBy(*self.keys)
                .agg(F.max("last").alias("last"), periods)
            )
        self.ends.commit(summary_df, batch_id)
        return new_df, context_df.select(*new_df.columns)

    def _near_late_rows(
        self, with_period_df: DataFrame, prev_summary_df: DataFrame, batch_id: int
    ) -> DataFrame:
        row_period = F.col("period")
        prev_period = F.array_max(F.filter("periods", lambda p: p < row_period))
        next_period = F.array_min(F.filter("periods", lambda p: p > row_period))
        is_late = F.struct(*self.order) < F.struct(*(f"last.{c}" for c in self.order))
        required_periods_df = materialize(
            skew_join(with_period_df, prev_summary_df, self.keys)
            .filter(is_late)
            .select(
                *self.keys,
                F.explode(F.array(prev_period, row_period, next_period)).alias(
                    "period"
                ),
            )
            .dropna()
            .distinct()
        )
        partition_rows = (
            required_periods_df.select(self.history.name_of(row_period))
            .distinct()
            .collect()
        )
        history_df = self.history.read_parts(
            [partition for (partition,) in partition_rows], before=batch_id
        )
        history_df = history_df.withColumn(
            "period", period(self.history.at, self.history.length)
        )
        return history_df.join(
            required_periods_df, [*self.keys, "period"], "left_semi"
        ).drop("period")


def apply_deltas(
    totals_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add deltas to the running totals, returning only the updated or inserted rows."""
    measure_cols = [c for c in totals_df.columns if c not in keys]
    return (
        stack(totals_df, deltas_df.withColumn("_touched", F.lit(True)))
        .groupBy(*keys)
        .agg(
            F.bool_or("_touched").alias("_touched"),
            *(F.sum(c).alias(c) for c in measure_cols),
        )
        .filter("_touched")
        .select(*totals_df.columns)
        .fillna(0, measure_cols)
    )


def compute_salt_counts(
    run: Run, sample_df: DataFrame, join_key: str, least: int | None = 1
) -> Column:
    """Return the number of salts for each row's ``join_key`` in a stream-stream join.

    Hot keys are salted according to their share of ``sample_df``, keeping each salt bucket under a
    quarter of an average partition; there are fewer than four such keys per partition. All other
    keys get ``least`` salts. ``None`` uses the square root of the shuffle partition count (at least
    `MIN_SALTS`), which also spreads keys that become hot later. The counts determine how join state
    is partitioned, so they are computed on the first start and persisted with the checkpoint.
    """
    if least is not None and least < 1:
        raise ValueError("A join needs at least one salt")
    schema = StructType([sample_df.schema[join_key]]).add("salts", "integer")
    salts_table = BatchTable(run.spark, f"{run.checkpoint}/salts", schema)
    if not salts_table.has(0):
        base_salts = least or max(
            math.isqrt(get_shuffle_partitions(run.spark)), MIN_SALTS
        )
        key_counts_df = (
            sample_df.filter(F.isnotnull(join_key)).groupBy(join_key).count()
        )
        key_share = F.col("count") / key_counts_df.agg(F.sum("count")).scalar()
        required_splits = (
            key_share * SPLITS_PER_PARTITION * get_shuffle_partitions(run.spark)
        )
        salt_count = (
            F.pow(2, F.ceil(F.log2(required_splits))).cast("int").alias("salts")
        )
        hot_keys_df = key_counts_df.filter(required_splits > base_salts).select(
            join_key, salt_count
        )
        salts_table.commit(
            stack(hot_keys_df, run.spark.sql(f"SELECT {base_salts:d} AS salts")), 0
        )
    (default_salts, _), *hot_key_tiers = sorted(
        salts_table.read().groupBy("salts").agg(F.collect_list(join_key)).collect()
    )
    if least not in (None, default_salts):
        raise ValueError(
            f"{run.checkpoint} was built with at least {default_salts} salts, not {least}"
        )
    return F.coalesce(
        *(F.when(F.col(join_key).isin(keys), n) for n, keys in hot_key_tiers),
        F.lit(default_salts),
    )
