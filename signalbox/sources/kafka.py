"""Kafka source and sink for message logs. Requires ``spark-sql-kafka`` on the cluster."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMAT = "kafka"
SCHEME = "kafka://"

# Maps each log column to the corresponding column of Spark's Kafka source.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition_id": "partition",
    "msg_offset": "offset",
    "received_at": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}


def is_kafka_url(location: str) -> bool:
    """Return whether ``location`` has the form ``kafka://host:port[,host:port][/topic]``."""
    return location.startswith(SCHEME)


def writer_options(address: str) -> dict[str, str]:
    """Return the options for connecting to the brokers in ``address``."""
    return {"kafka.bootstrap.servers": address.removeprefix(SCHEME).partition("/")[0]}


def reader_options(address: str, topic_pattern: str) -> dict[str, str]:
    """Return options to read the address's topic, or else the pattern, from the earliest offset."""
    topic = address.removeprefix(SCHEME).partition("/")[2]
    subscription = (
        {"subscribe": topic} if topic else {"subscribePattern": topic_pattern}
    )
    return {**writer_options(address), **subscription, "startingOffsets": "earliest"}


def chosen_options(
    address: str, topic_pattern: str, given: Mapping[str, str], streaming: bool
) -> dict[str, str]:
    """Override `reader_options` with ``given``. Only streams can start from the latest offset."""
    defaults = reader_options(address, topic_pattern)
    options = {
        name.lower(): value for name, value in (*defaults.items(), *given.items())
    }
    if not streaming and options.get("startingoffsets", "").lower() == "latest":
        del options["startingoffsets"]
    return options


def from_kafka_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Convert Kafka records to the log schema.

    Kafka has no ordering across partitions, so ``seq`` is a struct that is unique per message and
    sorts by broker timestamp first. Jobs only compare and hash ``seq``, so a struct works as well
    as an integer.
    """
    fields = [field for field in schema if field.name != "seq"]
    if unknown_cols := [
        field.name for field in fields if field.name not in KAFKA_COLUMNS
    ]:
        raise ValueError(
            f"Only undecoded logs can be read from Kafka, which has no {unknown_cols}"
        )
    return records.select(
        F.struct("timestamp", "topic", "partition", "offset").alias("seq"),
        *(F.col(KAFKA_COLUMNS[f.name]).cast(f.dataType).alias(f.name) for f in fields),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert a batch of log rows to the Kafka sink schema, sorted by ``seq`` per topic partition.

    A single task writes each partition, so the latest value for each key reaches the broker last.
    """
    sorted_df = messages.repartition("topic", "partition_id").sortWithinPartitions(
        "seq"
    )
    return sorted_df.selectExpr("topic", "msg_key AS key", "msg_value AS value")
