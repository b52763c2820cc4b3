"""Job run configuration: output path, checkpoint path and trigger interval."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from signalbox.session import new_scratch_path
from signalbox.sources import folders
from signalbox.sources.stored import BatchTable, KeyedTable, PeriodTable
from signalbox.sources.tables import Sources
from signalbox.sources.topics import TOPIC_LOG


@dataclass(frozen=True)
class Run:
    """The output and checkpoint paths of a job. Reusing both paths resumes the job.

    ``every`` is a trigger interval such as ``"10 seconds"``. If set, a streaming job runs until it
    is stopped. Otherwise the job processes the available data and returns.
    """

    spark: SparkSession
    output: str
    checkpoint: str
    every: str | None = None

    @classmethod
    def under(cls, spark: SparkSession, base_path: str) -> Run:
        """Create a run with its output and checkpoint under ``base_path``."""
        return cls(spark, f"{base_path}/output", f"{base_path}/checkpoint")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Run:
        """Create a run under a new scratch path in the cluster's shared folder."""
        return cls.under(spark, new_scratch_path(spark))

    def step(self, name: str) -> Run:
        """Return a run with separate output and checkpoint subfolders for one pipeline step."""
        return replace(
            self, output=f"{self.output}/{name}", checkpoint=f"{self.checkpoint}/{name}"
        )

    def topics(self) -> Sources:
        """Return the topics that this run publishes as a source for a downstream job."""
        path = self.table(TOPIC_LOG).path
        folders.make_folder(self.spark, path)
        # Recursive lookup disables partition discovery, so readers can start before any batch exists.
        return Sources(
            locations={"broker_log": path}, options={"recursiveFileLookup": "true"}
        )

    def table(self, name: str, schema: StructType | str | None = None) -> BatchTable:
        """Return the output table ``name``."""
        return BatchTable(self.spark, f"{self.output}/{name}", schema)

    def keyed_table(
        self, name: str, keys: Sequence[str], schema: StructType | str | None = None
    ) -> KeyedTable:
        """Return the output table ``name``, with rows upserted by ``keys``."""
        return KeyedTable(self.spark, f"{self.output}/{name}", keys, schema)

    def period_table(
        self, name: str, schema: StructType | str | None = None, **table_options
    ) -> PeriodTable:
        """Return the time-partitioned output table ``name``, configured with ``table_options``."""
        return PeriodTable(self.spark, f"{self.output}/{name}", schema, **table_options)
