"""Quarantine handling for invalid messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.sources.stored import BatchTable


def quarantine_invalid_messages(
    validated_df: DataFrame, table: BatchTable
) -> DataFrame:
    """Write messages to ``verdict=good`` or ``verdict=quarantined`` and return the quarantined rows.

    A message is valid if its ``reason`` is null. Both partitions are written in one pass and one
    commit.
    """
    verdict = F.when(F.col("reason").isNull(), "good").otherwise("quarantined")
    written_df = table.add(
        validated_df.withColumn("verdict", verdict), partition_by=["verdict"]
    )
    return written_df.filter("verdict = 'quarantined'").drop("verdict")
