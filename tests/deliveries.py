"""Helpers for feeding a job input in batches, between simulated failures or while it runs."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

from pyspark.sql.streaming import StreamingQuery

from signalbox import Run, Sources
from tests.odd_rows import make_edge_case_tables, write_tables

TABLES = make_edge_case_tables()


def write_input_batch(
    input_dir: Path, batch_index: int, num_batches: int, tables: dict = TABLES
) -> str:
    return write_tables(
        input_dir,
        {name: rows[batch_index::num_batches] for name, rows in tables.items()},
        batch_index,
    )


def drop_last_commits(run: Run) -> None:
    """Simulate each query failing after writing its last batch but before checkpointing it."""
    for commits_dir in Path(run.checkpoint).glob("*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for entry in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            entry.unlink()


def run_three_batches_with_failure(
    job, input_dir: Path, run: Run, tables: dict = TABLES
):
    sources = Sources(
        write_input_batch(input_dir, 0, 3, tables), options={"maxFilesPerTrigger": "1"}
    )
    write_input_batch(input_dir, 1, 3, tables)
    job(run.spark, sources, run)
    drop_last_commits(run)
    write_input_batch(input_dir, 2, 3, tables)
    return job(run.spark, sources, run)


def wait_until(condition: Callable[[], object]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline, "gave up waiting"
        time.sleep(0.1)


@contextmanager
def kept_running(job, data: str | Sources, run: Run) -> Iterator[StreamingQuery]:
    """Run a job with a processing-time trigger in a background thread and yield its query."""
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            job, run.spark, data, replace(run, every="200 milliseconds")
        )
        try:
            wait_until(
                lambda: run.spark.streams.active or future.done() and future.result()
            )
            yield run.spark.streams.active[0]
            assert not future.done()
        finally:
            for query in run.spark.streams.active:
                query.stop()
