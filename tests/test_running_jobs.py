"""Test the persisted output of long-running jobs and their per-batch cost as history grows."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from signalbox.catalog import JOBS
from signalbox.functions.clock import HOUR
from signalbox.plans.network.polling import high_mark, poll_table
from signalbox.sources.stored import BatchTable
from signalbox.streaming.state import KeyedHistory
from tests.compare import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.deliveries import TABLES, write_input_batch, kept_running, wait_until
from tests.odd_rows import FRIDAY, change_event, write_tables

PAIR_KEYS = ["record_seq", "score_seq"]
STORED_RESULTS = {
    "turnstile_sessions_stream": (
        "keyed_table",
        "sessions",
        ["station_id", "first_ts"],
    ),
    "train_last_seen_stream": ("keyed_table", "last_seen", ["line", "train_id"]),
    "count_latest_entries_stream": ("keyed_table", "counts", ["station_id"]),
    "risk_change_alerts_stream": ("keyed_table", "alerts", ["seq"]),
    "station_crowding_stream": (
        "period_table",
        "crowding",
        ["line", "station_id", "hour_start"],
    ),
    "new_customer_scores_stream": ("period_table", "scores_after_writes", PAIR_KEYS),
}


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings("spark.sql.shuffle.partitions", "2")


@pytest.mark.parametrize("name", STORED_RESULTS)
def test_full_result_is_persisted_after_each_batch(tmp_path, run, name):
    table_type, table_name, keys = STORED_RESULTS[name]
    table = getattr(run, table_type)(table_name, keys=keys)
    folder = write_input_batch(tmp_path, 0, 2)
    with kept_running(JOBS[name], folder, run) as query:
        query.processAllAvailable()
        assert_matches_sql(table.read().drop("written_at"), REFERENCE_SQL[name], folder)
        write_input_batch(tmp_path, 1, 2)
        query.processAllAvailable()
        assert_matches_sql(table.read().drop("written_at"), REFERENCE_SQL[name], folder)


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("count_latest_entries_stream", "counts/changes"),
        ("risk_change_alerts_stream", "alerts/changes"),
        ("daily_entries_merge", "merged_loads"),
    ],
)
def test_failure_between_table_commits_does_not_double_count(
    spark, tmp_path, run, monkeypatch, name, last_table
):
    JOBS[name](spark, write_input_batch(tmp_path, 0, 2), run)
    folder = write_input_batch(tmp_path, 1, 2)
    original_commit = BatchTable.commit

    def fail_on_last_table(table, *args, **kwargs):
        assert not table.path.endswith(last_table), "stopped on purpose"
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(BatchTable, "commit", fail_on_last_table)
        JOBS[name](spark, folder, run)
    assert_matches_sql(JOBS[name](spark, folder, run), REFERENCE_SQL[name], folder)


def test_active_customer_estimates_are_persisted(spark, odd_folder, run):
    estimates = collect_sorted_rows(
        JOBS["approx_active_customers"](spark, odd_folder, run)
    )
    assert (
        estimates
        and collect_sorted_rows(run.table("active_customers").current()) == estimates
    )


def test_running_publisher_reads_only_new_files(tmp_path, run):
    readings = [(seq, FRIDAY, FRIDAY, 50.0, "windy") for seq in range(50)]
    folder = write_tables(tmp_path, {"weather_readings": readings[:-1]})
    with kept_running(JOBS["publish_weather"], folder, run) as query:
        query.processAllAvailable()
        (processed_file,) = (tmp_path / "weather_readings.parquet").iterdir()
        processed_file.write_text("no longer readable")
        write_tables(tmp_path, {"weather_readings": readings[-2:]}, part=1)
        query.processAllAvailable()
        assert_rows_equal(
            run.table("topics").read().select("seq"), [(seq,) for seq in range(50)]
        )


def test_continuous_polling_ingests_new_rows(tmp_path, run):
    stops = sorted(TABLES["stops"], key=lambda stop: stop[0])
    with kept_running(poll_table, write_tables(tmp_path, {"stops": stops[:5]}), run):
        wait_until(lambda: high_mark(run) == stops[4][0])
        write_tables(tmp_path, {"stops": stops[5:]}, part=1)
        wait_until(lambda: high_mark(run) == stops[-1][0])
    assert run.table("topics").read().count() == len(stops)


def test_hot_key_appearing_after_cold_start_is_split_across_tasks(
    spark, tmp_path, run, settings
):
    settings("spark.sql.shuffle.partitions", "8")
    join_job = JOBS["risk_join_stream"]
    join_job(
        spark, write_tables(tmp_path, {"risk_events": [], "store_changes": []}), run
    )
    # The customer records are synthetic.
    customers = [
        {"email": f"c{n}@home.example", "birthDay": "1950-01-01"} for n in range(300)
    ]
    scored_emails = [customers[n % 300 if n % 3 else 0]["email"] for n in range(3000)]
    tables = {
        "store_changes": [
            (n, FRIDAY, change_event("Customer", c)) for n, c in enumerate(customers)
        ],
        "risk_events": [
            (n, FRIDAY, json.dumps({"customer": email}))
            for n, email in enumerate(scored_emails)
        ],
    }
    folder = write_tables(tmp_path, tables, part=1)
    assert_matches_sql(
        join_job(spark, folder, run), REFERENCE_SQL["risk_join_stream"], folder
    )
    hot_key_df = (
        run.table("topics").read().filter("string(msg_key) = 'c0@home.example'")
    )
    rows_per_task = Counter(hot_key_df.select(F.input_file_name()).collect())
    assert (
        len(rows_per_task) >= 3
        and max(rows_per_task.values()) < 0.6 * rows_per_task.total()
    )


def test_very_late_row_reads_only_relevant_hourly_partitions(spark, run):
    def make_events_df(*events: tuple[str, int]):
        rows = [(hash(e), e[0], FRIDAY + timedelta(minutes=e[1])) for e in events]
        return spark.createDataFrame(rows, "seq long, key string, ts timestamp")

    history_df = make_events_df(
        *(("busy", 60 * hour) for hour in range(40)), ("rare", 5), ("rare", 2005)
    )
    keyed_history = KeyedHistory(run, "history", history_df.schema, ["key"], "ts", HOUR)
    keyed_history.extend(history_df, 0)
    batch_df = make_events_df(("busy", 2341), ("rare", 605))
    assert len(keyed_history.history.around(batch_df, before=1).inputFiles()) == 2
    _, neighbours_df = keyed_history.extend(batch_df, 1)
    assert_rows_equal(
        neighbours_df,
        collect_sorted_rows(
            make_events_df(("busy", 2340), ("rare", 5), ("rare", 2005))
        ),
    )
    assert sum("/period=" in name for name in neighbours_df.inputFiles()) == 3
