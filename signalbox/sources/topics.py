"""Topic readers and writers.

A topic log is a table of messages with the ``broker_log`` schema. Producer jobs commit messages to
their ``topics`` output table, which other jobs can consume as their ``broker_log``. The topic is a
sort column rather than a partition column: there is one topic per station, so partitioning by
topic would create many small files in every batch.

Only a broker assigns offsets, so ``msg_offset`` is null here and ``seq`` identifies a message.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.values import slug
from signalbox.session import get_shuffle_partitions
from signalbox.sources.stored import BatchTable
from signalbox.sources.tables import DataSource, open_table

TOPIC_LOG = "topics"
NAME_PLACEHOLDER = "{}"
# Deduplication key for redeliveries. `seq` alone is not unique across separate logs.
MESSAGE_ID_COLUMNS = ("seq", "topic", "partition_id", "received_at")
# Partition count used to write, and therefore forward, topics that only need per-key ordering.
KEYED_PARTITIONS = 64
# Number of low bits of `seq` that `assign_seq` reserves for a message's position within its batch.
BATCH_SHIFT = 37


def read_topic(
    spark: SparkSession, data: DataSource, topic: str, streaming: bool = False
) -> DataFrame:
    """Read a single topic, starting from its earliest message."""
    log_df = open_table(spark, data, "broker_log", streaming, re.escape(topic))
    return log_df.filter(F.col("topic") == topic)


def read_topic_pattern(
    spark: SparkSession, data: DataSource, pattern: str, streaming: bool = False
) -> DataFrame:
    """Read all topics whose name fully matches the regex ``pattern``."""
    log_df = open_table(spark, data, "broker_log", streaming, pattern)
    return log_df.filter(topic_matches(pattern))


def subscribe(
    spark: SparkSession, data: DataSource, template: str, streaming: bool = False
) -> DataFrame:
    """Read a single topic, or all topics matching a template such as ``a.{}.b``."""
    if NAME_PLACEHOLDER not in template:
        return read_topic(spark, data, template, streaming)
    # Unlike the regex, the prefix filter is pushed down to the Parquet reader.
    return read_topic_pattern(
        spark, data, build_topic_pattern(template), streaming
    ).filter(F.col("topic").startswith(_split_template(template)[0]))


def build_topic_pattern(template: str) -> str:
    """Build a regex that matches a single topic, or all topics a template can produce."""
    return ".+".join(map(re.escape, template.split(NAME_PLACEHOLDER)))


def topic_matches(pattern: str) -> Column:
    """Return a predicate that is true when ``topic`` fully matches the regex ``pattern``."""
    return F.col("topic").rlike(rf"(?s)\A(?:{pattern})\z")


def resolve_topic_name(template: str, name_col: Column | str) -> Column:
    """Fill ``template`` with the slug of ``name_col``. `subscribe` accepts the same template."""
    prefix, suffix = _split_template(template)
    return F.concat(F.lit(prefix), slug(name_col), F.lit(suffix))


def assign_seq(messages_df: DataFrame, batch_id: int) -> DataFrame:
    """Assign each message a unique ``seq`` greater than those of all earlier batches.

    Consumers treat a repeated ``seq`` as a redelivery, so this is required for messages that do not
    map one-to-one to input rows. A batch is committed only once, so a retry cannot renumber
    messages that consumers have already read.
    """
    num_partitions = get_shuffle_partitions(messages_df.sparkSession)
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    position = F.col("seq")
    overflow_error = F.raise_error(
        F.lit("Too many messages for one batch; limit the rows per trigger")
    )
    seq = F.when(
        position < 1 << BATCH_SHIFT, position + (batch_id << BATCH_SHIFT)
    ).otherwise(overflow_error)
    indexed_df = messages_df.coalesce(num_partitions).withColumn(
        "seq", row_index * num_partitions + F.spark_partition_id()
    )
    return indexed_df.withColumn("seq", seq)


def to_log_rows(
    messages_df: DataFrame, topic: Column | str, num_partitions: int = 1
) -> DataFrame:
    """Add log metadata to ``seq``, ``msg_key`` and ``msg_value``, hash-partitioning by key."""
    return messages_df.withColumns(
        {
            "topic": F.lit(topic),
            "partition_id": F.pmod(F.hash("msg_key"), F.lit(num_partitions)),
            "msg_offset": F.lit(None).cast("bigint"),
            "received_at": F.current_timestamp(),
        }
    )


def write_topic(
    messages_df: DataFrame,
    log_table: BatchTable,
    batch_id: int,
    topic: str,
    num_partitions: int = 1,
) -> None:
    """Atomically append a batch of messages to a single topic."""
    log_table.commit(to_log_rows(messages_df, topic, num_partitions), batch_id)


def write_routed_topics(
    messages_df: DataFrame,
    log_table: BatchTable,
    batch_id: int,
    template: str,
    routing_col: str,
) -> None:
    """Atomically append a batch of messages, deriving each one's topic from ``routing_col``."""
    routed_df = to_log_rows(
        messages_df, resolve_topic_name(template, routing_col)
    ).drop(routing_col)
    log_table.commit(routed_df.sortWithinPartitions("topic", "seq"), batch_id)


def _split_template(template: str) -> list[str]:
    if template.count(NAME_PLACEHOLDER) != 1:
        raise ValueError(
            f"A topic template holds {NAME_PLACEHOLDER} exactly once, unlike {template!r}"
        )
    return template.split(NAME_PLACEHOLDER)
