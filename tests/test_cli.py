"""Tests for running jobs from the command line."""

from __future__ import annotations

from pathlib import Path

import pytest

from signalbox import cli
from signalbox.catalog import JOBS
from signalbox.sources.stored import BatchTable
from tests.odd_rows import read_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_streaming_job_reads_source_override_and_prints_output(
    spark, odd_folder, tmp_path, capsys
):
    source = f"risk_events={odd_folder}/risk_events.parquet"
    for _ in range(2):
        cli.main(
            [
                "risk_score_stream",
                "--source",
                source,
                "--output",
                str(tmp_path),
                "--show",
                "0",
            ]
        )
    assert capsys.readouterr().out.count("|customer") == 1
    output_df = BatchTable(spark, str(tmp_path / "scores")).read()
    assert output_df.count() == len(read_rows(odd_folder, "risk_events"))


def test_console_prints_batch_size_and_respects_row_limit(odd_folder, tmp_path, capsys):
    path_args = ["--data", odd_folder, "--output", str(tmp_path)]
    cli.main(["risk_score_stream", *path_args, "--show", "0", "--printed-rows", "33"])
    stdout = capsys.readouterr().out
    assert f"{len(read_rows(odd_folder, 'risk_events'))} rows" in stdout
    assert "only showing top 33 rows" in stdout


def test_only_long_running_jobs_accept_an_interval():
    parser = cli.build_parser()
    for job_name in ("poll_table", "publish_weather", "status_page_from_topics"):
        assert (
            parser.parse_args([job_name, "--output", "out", "--every"]).every
            == "10 seconds"
        )
    with pytest.raises(SystemExit):
        parser.parse_args(["board_report", "--output", "out", "--every", "1 minute"])


def test_report_job_applies_options_and_writes_output(spark, odd_folder, tmp_path):
    job_name = "busiest_stations_per_day"
    cli.main(
        [job_name, "--data", odd_folder, "--output", str(tmp_path), "--places", "2"]
    )
    output_df = BatchTable(spark, str(tmp_path / job_name)).current()
    assert {row.place for row in output_df.collect()} == {1, 2}


def test_every_job_is_documented_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    help_text = cli.build_parser().format_help()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []
