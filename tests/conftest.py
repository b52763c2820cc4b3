"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import pytest

from signalbox import Run, build_session
from tests.compare import sample_folder
from tests.odd_rows import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "signalbox-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many short queries, for which the optimising JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must be in UTC regardless of the session time zone, so use an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def run(spark, tmp_path):
    return Run.under(spark, str(tmp_path / "run"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    """Parametrize over the sample data and the small edge-case data (ties, nulls, bad records)."""
    return odd_folder if request.param == "odd" else sample_folder("sf0.01")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config for the rest of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
