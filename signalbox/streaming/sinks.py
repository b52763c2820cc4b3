"""Streaming sinks with exactly-once output when a job restarts from its checkpoint.

Spark replays an unfinished micro-batch with the same batch ID, and output tables commit each ID
only once. The writers are non-blocking; use `await_streams` to wait for them.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from signalbox.operators.payloads import encode_json
from signalbox.run import Run
from signalbox.session import is_local, scratch_scope, get_shuffle_partitions
from signalbox.sources import folders
from signalbox.sources.stored import BatchTable, KeyedTable, PeriodTable
from signalbox.sources.topics import (
    KEYED_PARTITIONS,
    TOPIC_LOG,
    to_log_rows,
    assign_seq,
    write_topic,
)
from signalbox.streaming.state import deduplicate_batch

STREAM_SETTINGS = {
    # Unlike the default type, this one has the statistics that later batches use for file skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # No job drops late rows, so state grows with the data and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, Spark's default checkpoint file manager spawns several processes per rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_query_start_lock = threading.Lock()


class CheckpointMismatch(ValueError):
    """Raised when an output table is inconsistent with its checkpoint."""


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: BatchTable | KeyedTable


def append_to_table(stream_df: DataFrame, run: Run, table_name: str) -> RunningStream:
    """Append the stream's rows to an output table."""
    return write_batches(stream_df, run, run.table(table_name, stream_df.schema))


def append_to_topic(
    messages_df: DataFrame, run: Run, topic: str, mode: str = "append"
) -> RunningStream:
    """Append a stream of encoded messages to a topic, assigning each a new ``seq``."""
    log_table = run.table(
        TOPIC_LOG, to_log_rows(assign_seq(messages_df, 0), topic).schema
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_topic(
            assign_seq(batch_df, batch_id), log_table, batch_id, topic, KEYED_PARTITIONS
        )

    return write_batches(messages_df, run, log_table, publish_batch, mode)


def append_deduplicated(
    stream_df: DataFrame, run: Run, table: PeriodTable, keys: Sequence[str]
) -> RunningStream:
    """Append to ``table``, deduplicating on ``keys`` no matter how late a duplicate arrives."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(deduplicate_batch(batch_df, table, keys, batch_id), batch_id)

    return write_batches(stream_df, run, table, append_batch)


def upsert_to_table(
    stream_df: DataFrame, run: Run, table_name: str, keys: Sequence[str]
) -> RunningStream:
    """Upsert each batch's updated rows from a streaming aggregation into an output table."""
    return write_batches(
        stream_df,
        run,
        run.keyed_table(table_name, keys, stream_df.schema),
        mode="update",
    )


def write_console(
    stream_df: DataFrame,
    run: Run,
    table_name: str,
    num_rows: int = 20,
    truncate: bool = False,
) -> RunningStream:
    """Append each batch to an output table and print its row count and first ``num_rows`` rows.

    Spark's built-in console sink collects the entire batch to the driver just to print a few rows.
    """
    table = run.table(table_name, stream_df.schema)

    def commit_and_print(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_df, batch_id)
        committed_df = table.read([batch_id])
        print(f"Batch {batch_id} of {table_name}: {committed_df.count()} rows")
        committed_df.show(num_rows, truncate)

    return write_batches(stream_df, run, table, commit_and_print)


def write_changelog(
    stream_df: DataFrame,
    run: Run,
    topic: str,
    key: Column | str,
    fields: Mapping[str, Column | str],
) -> RunningStream:
    """Publish the updated rows of a streaming aggregation as keyed JSON messages.

    A key changes at most once per batch, so taking the highest ``seq`` per key rebuilds the table.
    """
    return append_to_topic(
        encode_json(stream_df, key, fields), run, topic, mode="update"
    )


def run_periodically(run: Run, action: Callable[[], object]) -> None:
    """Run ``action`` once or, if ``run.every`` is set, at that interval until the job is stopped."""
    if not run.every:
        action()
        return

    def run_action(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(run.spark):
            action()

    rate_df = (
        run.spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    start(
        rate_df.writeStream.foreachBatch(run_action), run, f"{run.checkpoint}/clock"
    ).awaitTermination()


def write_batches(
    stream_df: DataFrame,
    run: Run,
    table: BatchTable | KeyedTable,
    write_batch: Callable[[DataFrame, int], None] | None = None,
    mode: str = "append",
) -> RunningStream:
    """Start a query that passes each batch to ``write_batch``, which must commit it to ``table``.

    If ``write_batch`` also commits to other tables, it must commit to ``table`` last.
    """
    checkpoint = get_checkpoint_path(run, table)
    if table.batches():
        if not folders.exists(run.spark, f"{checkpoint}/offsets"):
            raise CheckpointMismatch(
                f"{table.path} was not written from checkpoint {checkpoint}"
            )
    elif folders.exists(run.spark, f"{checkpoint}/commits/0"):
        raise CheckpointMismatch(
            f"{table.path} lacks the batches that {checkpoint} has recorded"
        )

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch must still be evaluated, or its state store updates are not committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(run.spark):
                (write_batch or table.commit)(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(write_idempotently)
    return RunningStream(start(writer, run, checkpoint), table)


def get_checkpoint_path(run: Run, table: BatchTable | KeyedTable) -> str:
    """Return the checkpoint location of the query that writes to ``table``."""
    return f"{run.checkpoint}/{table.path.rpartition('/')[2]}"


def start(writer: DataStreamWriter, run: Run, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` with the run's trigger."""
    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    spark = run.spark
    settings = {
        **STREAM_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    if is_local(spark) and folders.is_on_local_disk(spark, checkpoint):
        settings |= LOCAL_DISK_SETTINGS
    with _temporary_conf_defaults(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def await_streams(
    main_stream: RunningStream, *other_streams: RunningStream
) -> DataFrame:
    """Wait for all streams and read the output of ``main_stream``. If one fails, stop them all."""
    queries = [stream.query for stream in (main_stream, *other_streams)]
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
    return main_stream.table.read()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, wanted: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset configs while a starting query copies them, then unset them again."""
    with _query_start_lock:
        unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, wanted[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
