"""Tests that each job matches its reference SQL and handles empty and single-row tables."""

from __future__ import annotations

import pytest

from signalbox.catalog import JOBS
from signalbox.plans.board.live import MissingTopicError
from tests.compare import (
    REFERENCE_SQL,
    assert_matches_sql,
    sample_folder,
    run_checks_concurrently,
)
from tests.odd_rows import make_edge_case_tables, write_tables

SMALL_INPUT_SIZES = {"empty": 0, "single": 1}
JOBS_REQUIRING_EXTRA_SETUP = ("forward_to_kafka", "load_ridership_csv", "sql_changelog")
JOBS_REQUIRING_TOPICS = ("status_board_from_topics", "status_page_from_topics")
CASES = [(name, dataset) for name in REFERENCE_SQL for dataset in ("sample", "odd")] + [
    (name, dataset)
    for name in JOBS
    if name not in JOBS_REQUIRING_EXTRA_SETUP
    for dataset in SMALL_INPUT_SIZES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_folder, tmp_path_factory):
    data_dirs = {"sample": sample_folder("sf0.01"), "odd": odd_folder}
    for dataset, row_count in SMALL_INPUT_SIZES.items():
        truncated_tables = {
            table: rows[:row_count] for table, rows in make_edge_case_tables().items()
        }
        data_dirs[dataset] = write_tables(
            tmp_path_factory.mktemp(dataset), truncated_tables
        )

    def check_job(name: str, tables: str) -> None:
        data_dir = data_dirs[tables]
        if name in REFERENCE_SQL:
            assert_matches_sql(
                JOBS[name](spark, data_dir), REFERENCE_SQL[name], data_dir
            )
        elif name in JOBS_REQUIRING_TOPICS:
            with pytest.raises(MissingTopicError):
                JOBS[name](spark, data_dir)
        else:
            assert (
                len(JOBS[name](spark, data_dir).collect())
                <= 130 * SMALL_INPUT_SIZES[tables]
            )

    yield from run_checks_concurrently(request, check_job)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_returns_expected_result(request, comparisons, name, tables):
    comparisons[request.node].result()
