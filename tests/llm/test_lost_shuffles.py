"""Test that jobs return the same rows when shuffle output is lost, as on executor failure."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from signalbox.llm import jobs
from tests.compare import assert_rows_equal, collect_sorted_rows, sample_folder


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per Spark job, and yield the affected job IDs."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids.update(new_job_ids)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job",
    [
        jobs.cross_entropy_scores,
        jobs.near_duplicate_classes,
        jobs.source_mix_usage,
        jobs.nearest_embeddings,
    ],
)
def test_jobs_with_row_numbering_or_sampling_recover_from_shuffle_loss(spark, job):
    data_dir = sample_folder("sf0.01")
    expected = collect_sorted_rows(job(spark, data_dir))
    with losing_shuffles(spark) as affected_job_ids:
        assert_rows_equal(job(spark, data_dir), expected)
    status_tracker = spark.sparkContext.statusTracker()
    stages = (
        status_tracker.getStageInfo(s)
        for job_id in affected_job_ids
        for s in status_tracker.getJobInfo(job_id).stageIds
    )
    assert any(stage and stage.currentAttemptId for stage in stages)
