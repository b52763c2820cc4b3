"""Output tables: append-only Parquet directories written in atomic, numbered batches.

A batch is written to a hidden staging directory and then renamed to ``batch=<n>``. Readers never
see a partial batch, retries after a failure are idempotent, and nothing is overwritten or deleted.
Like a streaming checkpoint, a table has a single writer and requires an atomic rename.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import islice
from math import ceil, inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from signalbox.functions.clock import DAY, HOUR, floor_div, period
from signalbox.operators.keyed import latest_by_key
from signalbox.sources import folders

BATCH_COLUMN = "batch"
# Optional delete marker for keyed tables. A row where it is true deletes its key.
TOMBSTONE_COLUMN = "removed"
ROWS_PER_COMPACTED_FILE = 2_000_000
# Filtering on more time ranges than this costs more than it saves.
MAX_TIME_RANGES = 64


class BatchTable:
    """A table read either as the union of its batches (`read`) or as its latest batch (`current`).

    The schema is optional if a batch already exists or is committed before the first read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, before: float = inf) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            n
            for n in folders.list_partition_numbers(self.spark, self.path, BATCH_COLUMN)
            if n < before
        ]

    def has(self, batch: int) -> bool:
        """Return whether ``batch`` is committed."""
        return folders.exists(self.spark, self._folder(batch))

    def commit(
        self, rows: DataFrame, batch: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``rows`` as ``batch``, unless that batch is already committed."""
        self.schema = self.schema or rows.schema
        if self.has(batch):
            return
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        rows.write.parquet(staging_path, partitionBy=list(partition_by) or None)
        self._publish(staging_path, batch)

    def add(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Commit ``rows`` as the next batch, which becomes the current one, and read them back."""
        batch = max(self.batches(), default=-1) + 1
        self.commit(rows, batch, partition_by)
        return self.read([batch])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(batch_ids).drop(BATCH_COLUMN)

    def current(self) -> DataFrame:
        """Read the latest batch, for tables that are fully refreshed on each run."""
        return self.read(self.batches()[-1:])

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include each row's batch ID in the ``batch`` column."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        return self._read_folders([self._folder(batch) for batch in selected_ids])

    def _publish(self, staging_path: str, batch: int) -> None:
        folders.rename(self.spark, staging_path, self._folder(batch))

    def _read_folders(self, paths: Sequence[str], base: str | None = None) -> DataFrame:
        reader = self.spark.read.option("basePath", base or self.path)
        if self.schema is None:
            if not paths:
                raise FileNotFoundError(f"{self.path} holds no committed batch")
            return reader.parquet(*paths)
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not paths:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*columns).limit(0)
        return reader.schema(schema).parquet(*paths).select(*schema.names)

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch}"


class _PartitionedTable(BatchTable):
    """A table whose batches are partitioned by the column named by ``label``.

    Empty marker directories under ``<path>-index`` record which batches contain each partition, so
    the cost of locating a partition is independent of how many batches other partitions have.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None,
        label: str,
    ):
        super().__init__(spark, path, schema)
        self.label = label

    def parts(self) -> list[str]:
        """Return all partition values, sorted."""
        return sorted(
            folders.list_partition_values(self.spark, f"{self.path}-index", self.label)
        )

    def _publish(self, staging_path: str, batch: int) -> None:
        for partition in folders.list_partition_values(
            self.spark, staging_path, self.label
        ):
            folders.make_folder(
                self.spark, f"{self._beside('index', partition)}/{BATCH_COLUMN}={batch}"
            )
        super()._publish(staging_path, batch)

    def _pieces(
        self, partition: str, after: int, before: float
    ) -> Iterator[tuple[int, str]]:
        """Yield ``(batch ID, path)`` for each batch containing ``partition``, newest first.

        Both ``after`` and ``before`` are exclusive bounds on the batch ID.
        """
        for batch in reversed(
            folders.list_partition_numbers(
                self.spark, self._beside("index", partition), BATCH_COLUMN
            )
        ):
            partition_path = f"{self._folder(batch)}/{self.label}={partition}"
            if after < batch < before and folders.exists(self.spark, partition_path):
                yield batch, partition_path

    def _beside(self, suffix: str, partition: str) -> str:
        return f"{self.path}-{suffix}/{self.label}={partition}"


class DailyTable(_PartitionedTable):
    """A date-partitioned table. Each batch replaces only the partitions it contains."""

    def replace_days(self, rows: DataFrame) -> None:
        """Replace the date partitions present in ``rows``."""
        self.commit(
            rows, max(self.batches(), default=-1) + 1, partition_by=[self.label]
        )

    def read_days(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the latest version of the given days, or of all days by default."""
        partitions = self.parts() if days is None else map(str, days)
        latest_paths = [
            path
            for day in partitions
            for _, path in islice(self._pieces(day, -1, inf), 1)
        ]
        return self._read_folders(latest_paths).drop(BATCH_COLUMN)


class PeriodTable(_PartitionedTable):
    """An incremental table, partitioned into periods of ``length`` by the timestamp column ``at``.

    A stream reads only the partitions its batch touches, so a late row costs one extra partition
    rather than a scan of everything since. A partition is compacted once it has ``merge_every``
    uncompacted batches. If ``keys`` are given, they must determine ``at``, and writes are upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        at: str = "ts",
        length: int = HOUR,
        keys: Sequence[str] = (),
        label: str = "period",
        merge_every: int = 32,
    ):
        super().__init__(spark, path, schema, label)
        self.at = at
        self.length = length
        self.keys = list(keys)
        self.merge_every = merge_every

    def commit(
        self, rows: DataFrame, batch: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``rows`` as ``batch``, unless that batch is already committed."""
        self.schema = self.schema or rows.schema
        partitioned_df = rows.withColumn(
            self.label, self.name_of(period(self.at, self.length))
        )
        partitioned_df = partitioned_df.hint(
            "rebalance", self.label
        ).sortWithinPartitions(self.label, self.at)
        super().commit(partitioned_df, batch, [self.label, *partition_by])
        if batch + 1 >= self.merge_every:
            affected_partitions = folders.list_partition_values(
                self.spark, self._folder(batch), self.label
            )
            self.compact(affected_partitions, self.merge_every)

    def compact(
        self, partitions: Iterable[str] | None = None, min_batches: int = 1
    ) -> None:
        """Compact each partition with at least ``min_batches`` batches since its last compaction.

        The compacted output is committed atomically. Superseded files are not deleted.
        """
        for partition in self.parts() if partitions is None else partitions:
            compacted_table = BatchTable(self.spark, self._beside("merged", partition))
            uncompacted_batches = dict(
                self._pieces(partition, max(compacted_table.batches(), default=-1), inf)
            )
            if len(uncompacted_batches) >= min_batches:
                df = self._latest(self._versions([partition], inf)).drop(self.label)
                num_files = max(ceil(df.count() / ROWS_PER_COMPACTED_FILE), 1)
                sorted_df = df.repartitionByRange(
                    num_files, self.at
                ).sortWithinPartitions(self.at)
                compacted_table.commit(sorted_df, max(uncompacted_batches))

    def name_of(self, period_index: Column) -> Column:
        """Return the partition value for ``period_index``. Daily partitions use their date."""
        partition_value = (
            F.date_from_unix_date(period_index.cast("int"))
            if self.length == DAY
            else period_index
        )
        return partition_value.cast("string")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the current state of the table, or only the rows written by the given batches."""
        return (
            self.read_parts(self.parts())
            if batch_ids is None
            else super().read(batch_ids)
        )

    def read_parts(self, partitions: Iterable[str], before: float = inf) -> DataFrame:
        """Read the given partitions, optionally as they were just prior to batch ``before``."""
        return self._latest(self._versions(partitions, before)).drop(TOMBSTONE_COLUMN)

    def around(
        self, rows: DataFrame, before: int, back: int = 0, ahead: int = 0
    ) -> DataFrame:
        """Read the stored rows from ``back`` before to ``ahead`` after each timestamp in ``rows``.

        The result may also include rows outside these time ranges.
        """
        if before == 0:
            return self.read_parts([])
        micros = F.unix_micros(self.at)
        low = F.col("low")
        high = F.col("high")
        period_indexes = F.sequence(
            floor_div(low, self.length), floor_div(high, self.length)
        )
        time_ranges = (
            rows.groupBy(period(self.at, self.length))
            .agg(
                (F.min(micros) - back).alias("low"),
                (F.max(micros) + ahead).alias("high"),
            )
            .select(
                low,
                high,
                F.transform(period_indexes, lambda n: self.name_of(n)).alias("parts"),
            )
            .collect()
        )
        versions_df = self._versions(
            {partition for row in time_ranges for partition in row.parts}, before
        )
        if 0 < len(time_ranges) <= MAX_TIME_RANGES:
            range_bounds = [
                [F.timestamp_micros(F.lit(bound)) for bound in row[:2]]
                for row in time_ranges
            ]
            range_filters = (F.col(self.at).between(*bounds) for bounds in range_bounds)
            versions_df = versions_df.filter(reduce(operator.or_, range_filters))
        return self._latest(versions_df).drop(TOMBSTONE_COLUMN)

    def locations(
        self, partitions: Iterable[str], before: float = inf
    ) -> tuple[list[str], list[str]]:
        """Return the partitions' latest compacted paths and the uncompacted paths written since."""
        compacted_paths, uncompacted_paths = [], []
        for partition in partitions:
            compacted_table = BatchTable(self.spark, self._beside("merged", partition))
            last_compaction = compacted_table.batches(before)[-1:]
            compacted_paths += map(compacted_table._folder, last_compaction)
            uncompacted_paths += dict(
                self._pieces(partition, max(last_compaction, default=-1), before)
            ).values()
        return compacted_paths, uncompacted_paths

    def _versions(self, partitions: Iterable[str], before: float) -> DataFrame:
        compacted_paths, uncompacted_paths = self.locations(partitions, before)
        if not compacted_paths:
            return self._read_folders(uncompacted_paths)
        compacted_df = self._read_folders(compacted_paths, base=f"{self.path}-merged")
        return (
            compacted_df.unionByName(self._read_folders(uncompacted_paths))
            if uncompacted_paths
            else compacted_df
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_df = (
            latest_by_key(versions_df, self.keys, [BATCH_COLUMN])
            if self.keys
            else versions_df
        )
        return _drop_tombstones(latest_df).drop(
            BATCH_COLUMN, *([] if self.schema else [self.label])
        )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
        if TOMBSTONE_COLUMN in rows.columns
        else rows
    )


class KeyedTable:
    """A merge-on-read upsert table. Each batch holds the changed rows, at most one per key.

    The cost of an upsert scales with its changes, not the table size. A full snapshot is written
    every ``snapshot_every`` batches, so a read merges one snapshot and a bounded number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        snapshot_every: int = 50,
    ):
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._changes.batches()

    def has(self, batch: int) -> bool:
        """Return whether ``batch`` is committed."""
        return self._changes.has(batch)

    def commit(self, rows: DataFrame, batch: int) -> None:
        """Upsert ``rows`` as ``batch``, unless that batch is already committed."""
        self._changes.commit(rows, batch)
        if batch and batch % self.snapshot_every == 0:
            self._snapshots.commit(
                _drop_tombstones(self._latest(before=batch + 1)), batch
            )

    def changes(self, batch: int) -> DataFrame:
        """Read the rows upserted by ``batch``."""
        return self._changes.read([batch])

    def read(self, before: float = inf) -> DataFrame:
        """Read the latest row per key, optionally as it was just prior to batch ``before``."""
        return _drop_tombstones(self._latest(before)).drop(TOMBSTONE_COLUMN)

    def _latest(self, before: float) -> DataFrame:
        # Streams pass their batch ID, so their reads avoid listing batches older than the snapshot.
        end_id = max(self.batches(), default=-1) + 1 if before == inf else int(before)
        candidate_snapshot_ids = reversed(
            range(self.snapshot_every, end_id, self.snapshot_every)
        )
        snapshot_id = next(filter(self._snapshots.has, candidate_snapshot_ids), -1)
        change_batch_ids = list(
            filter(self._changes.has, range(snapshot_id + 1, end_id))
        )
        if snapshot_id < 0 and len(change_batch_ids) <= 1:
            return self._changes.read(change_batch_ids)
        if not change_batch_ids:
            return self._snapshots.read([snapshot_id])
        versions_df = self._changes.read_numbered(change_batch_ids)
        if snapshot_id >= 0:
            versions_df = versions_df.unionByName(
                self._snapshots.read_numbered([snapshot_id])
            )
        return latest_by_key(versions_df, self.keys, [BATCH_COLUMN]).drop(BATCH_COLUMN)
