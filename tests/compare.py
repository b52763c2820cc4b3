"""Helpers for comparing job results with DuckDB reference SQL or expected rows built in Python."""

from __future__ import annotations

import importlib
import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from signalbox.catalog import JOBS_BY_DOMAIN


def _get_reference_sql(domain: str, job_name: str) -> str | None:
    return getattr(
        importlib.import_module(f"signalbox.plans.{domain}.sql"), job_name.upper(), None
    )


# Reference SQL by job name, for the jobs that define it.
REFERENCE_SQL = {
    job.__name__: sql
    for domain, jobs in JOBS_BY_DOMAIN.items()
    for job in jobs
    if (sql := _get_reference_sql(domain, job.__name__))
}


def sample_folder(name: str) -> str:
    """Return the path of a sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def run_checks_concurrently(request, check: Callable[..., None]) -> Iterator[dict]:
    """Run ``check`` with the parameters of each selected test that uses the calling fixture.

    Yields a future per test. Checks run concurrently because a single job on small input leaves
    most cores idle.
    """
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    executor = ThreadPoolExecutor(max_workers=6)
    yield {
        test: executor.submit(check, **test.callspec.params) for test in selected_tests
    }
    executor.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return conn.sql(sql).to_arrow_table()


def _strip_time_zones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = _strip_time_zones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_values, [f"{v:.6e}" for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_rows_equal(result: DataFrame | pa.Table, wanted: Iterable[tuple]) -> None:
    """Assert that ``result`` has exactly the expected rows, including duplicates, in any order."""
    got = collect_sorted_rows(result)
    wanted = _sort_rows(wanted)
    for got_row, wanted_row in zip(got, wanted):
        if got_row != wanted_row:
            assert len(got_row) == len(wanted_row) and all(
                map(_same, got_row, wanted_row)
            ), f"{got_row} != {wanted_row}"
    assert len(got) == len(wanted), f"{len(got)} rows instead of {len(wanted)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the output of ``sql``."""
    got = _strip_time_zones(result.toArrow())
    wanted = _strip_time_zones(run_sql(sql, data_dir))
    assert got.schema == wanted.schema, f"{got.schema}\ndiffers from\n{wanted.schema}"
    assert_rows_equal(got, collect_sorted_rows(wanted))
