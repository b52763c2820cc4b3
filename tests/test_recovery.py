"""Test that job results are independent of batch boundaries, failures and restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from signalbox import Run
from signalbox.catalog import JOBS
from signalbox.plans.board.live import MissingTopicError, status_board_from_topics
from signalbox.plans.ridership.corrections import daily_entries_merge
from signalbox.plans.ridership.counts import (
    hourly_entries_stream,
    count_entries_by_station,
    turnstile_summary_stream,
)
from signalbox.plans.risk.enrichment import risk_with_current_customer_stream
from signalbox.plans.risk.messages import risk_score_stream
from signalbox.plans.topics.consuming import follow_topic
from signalbox.sources.tables import stream_table
from signalbox.streaming.sinks import upsert_to_table
from signalbox.streaming.state import compute_salt_counts
from tests import wire
from tests.compare import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    run_checks_concurrently,
)
from tests.deliveries import TABLES, write_input_batch, run_three_batches_with_failure
from tests.odd_rows import FRIDAY, read_rows, write_tables
from tests.replay import replay_board

EXCLUDED_JOBS = ("dedupe_arrivals_stream", "risk_with_current_customer_stream")
STREAMING_JOBS = [
    name
    for name in REFERENCE_SQL
    if name.endswith(("_stream", "_end")) and name not in EXCLUDED_JOBS
]


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings("spark.sql.shuffle.partitions", "2")


@pytest.fixture(scope="module")
def recoveries(request, spark, tmp_path_factory):
    session = spark.newSession()
    base_dir = tmp_path_factory.mktemp("recoveries")
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def check_recovery(name: str) -> None:
        folder = base_dir / name
        run = Run.under(session, str(base_dir / name / "run"))
        result = run_three_batches_with_failure(JOBS[name], folder, run)
        assert_matches_sql(result, REFERENCE_SQL[name], str(folder))

    yield from run_checks_concurrently(request, check_recovery)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_after_failure(request, recoveries, name):
    recoveries[request.node].result()


def test_arrivals_are_deduplicated_across_restarts(tmp_path, run):
    name = "dedupe_arrivals_stream"
    result = run_three_batches_with_failure(JOBS[name], tmp_path, run)
    expected = run_sql(REFERENCE_SQL[name], str(tmp_path)).drop_columns("seq")
    assert_rows_equal(result.drop("seq"), collect_sorted_rows(expected))
    raw_arrivals = run_sql(
        "SELECT * EXCLUDE received_at FROM train_arrivals", str(tmp_path)
    )
    assert set(collect_sorted_rows(result)) <= set(collect_sorted_rows(raw_arrivals))


def test_scores_are_enriched_exactly_once_across_restarts(tmp_path, run):
    write_tables(tmp_path, {"store_changes": TABLES["store_changes"]})
    score_tables = {"risk_events": TABLES["risk_events"]}
    result = run_three_batches_with_failure(
        risk_with_current_customer_stream, tmp_path, run, score_tables
    )
    assert_matches_sql(
        result, REFERENCE_SQL["risk_with_current_customer_stream"], str(tmp_path)
    )


def test_board_and_quarantine_table_recover_after_failure(tmp_path, run):
    board = run_three_batches_with_failure(status_board_from_topics, tmp_path, run)
    messages = read_rows(str(tmp_path), "broker_log")
    assert_rows_equal(board, replay_board(messages))
    malformed = [
        (message["seq"], reason)
        for message in messages
        if (feed := wire.get_feed_name(message["topic"]))
        in ("station", "arrival", "count")
        and isinstance(reason := wire.decode_value(feed, message["msg_value"]), str)
    ]
    assert_rows_equal(run.table("quarantine").read().select("seq", "reason"), malformed)


def test_table_is_readable_while_stream_is_active(spark, tmp_path, run):
    folder = write_input_batch(tmp_path, 0, 2)
    counts_df = count_entries_by_station(
        stream_table(spark, folder, "turnstile_entries")
    )
    stream = upsert_to_table(
        counts_df, replace(run, every="1 second"), "counts", ["station_id"]
    )
    counts_table = run.keyed_table("counts", ["station_id"])
    try:
        stream.query.processAllAvailable()
        assert_matches_sql(
            counts_table.read(), REFERENCE_SQL["turnstile_summary_stream"], folder
        )
        write_input_batch(tmp_path, 1, 2)
        stream.query.processAllAvailable()
        assert_matches_sql(
            counts_table.read(), REFERENCE_SQL["turnstile_summary_stream"], folder
        )
        assert stream.query.isActive
    finally:
        stream.query.stop()


def test_board_raises_when_summary_topic_is_missing(spark, tmp_path):
    other_messages = [
        row for row in TABLES["broker_log"] if row[1] != "TURNSTILE_SUMMARY"
    ]
    with pytest.raises(MissingTopicError, match="TURNSTILE_SUMMARY"):
        status_board_from_topics(
            spark, write_tables(tmp_path, {"broker_log": other_messages})
        )


def test_late_entries_are_copied_to_side_table(spark, odd_folder, run):
    late_count = sum(
        row.late_entries
        for row in hourly_entries_stream(spark, odd_folder, run).collect()
    )
    assert run.table("late_entries").read().count() == late_count > 0


def test_consumer_starting_from_latest_resumes_without_skipping_offsets(
    spark, tmp_path, run
):
    def write_messages(part, *partition_offsets):
        rows = [
            (10 * offset + p, "news", p, offset, FRIDAY, None, b"x")
            for p, offset in partition_offsets
        ]
        return write_tables(tmp_path, {"broker_log": rows}, part)

    folder = write_messages(0, (0, 0), (0, 1))
    assert follow_topic(spark, folder, run, topic="news", starting="latest").isEmpty()
    write_messages(1, (0, 1), (0, 2), (1, 0))
    follow_topic(spark, folder, run, topic="news", starting="latest")
    write_messages(2, (0, 2), (0, 3))
    consumed_df = follow_topic(spark, folder, run, topic="news", starting="latest")
    assert_rows_equal(
        consumed_df.select("partition_id", "msg_offset"), [(0, 2), (0, 3), (1, 0)]
    )
    assert follow_topic(spark, folder, topic="news", starting="earliest").count() == 5


@pytest.mark.parametrize(
    "name", ["publish_arrivals", "publish_turnstile_entries", "publish_weather"]
)
def test_rerun_publishes_only_new_records(spark, tmp_path, run, name):
    publish = JOBS[name]
    initial_rows = collect_sorted_rows(
        publish(spark, write_input_batch(tmp_path, 0, 2), run)
    )
    incremental_df = publish(spark, write_input_batch(tmp_path, 1, 2), run)
    assert set(initial_rows) < set(collect_sorted_rows(incremental_df))
    full_load_df = publish(spark, str(tmp_path))
    assert_rows_equal(
        incremental_df.select("seq", "key_hex"),
        collect_sorted_rows(full_load_df.select("seq", "key_hex")),
    )
    log_df = run.table("topics").read()
    assert log_df.count() == log_df.select("seq").distinct().count()


def test_end_to_end_pipeline_is_idempotent(spark, odd_folder, run):
    name = "status_board_from_sensors"
    JOBS[name](spark, odd_folder, run)
    assert_matches_sql(
        JOBS[name](spark, odd_folder, run), REFERENCE_SQL[name], odd_folder
    )


def test_daily_merge_resumes_from_partial_day(spark, tmp_path, run):
    entries = sorted(TABLES["turnstile_entries"], key=lambda row: row[2])
    split_index = sum(row[2] < FRIDAY + timedelta(days=3, hours=8) for row in entries)
    folder = write_tables(tmp_path, {"turnstile_entries": entries[:split_index]})
    initial_df = daily_entries_merge(spark, folder, run)
    friday_files = {
        name for name in initial_df.inputFiles() if "service_day=2024-02-23" in name
    }
    write_tables(tmp_path, {"turnstile_entries": entries[split_index:]}, part=1)
    daily_entries_merge(spark, folder, run)
    rerun_df = daily_entries_merge(spark, folder, run)
    assert_matches_sql(rerun_df, REFERENCE_SQL["daily_entries_merge"], folder)
    assert friday_files and friday_files <= set(rerun_df.inputFiles())


def test_daily_merge_includes_late_file_and_noop_run_writes_nothing(
    spark, tmp_path, run
):
    midnight = FRIDAY + timedelta(days=1)
    for seq, minutes in enumerate([-60, 6, -6]):
        row = (seq, FRIDAY, midnight + timedelta(minutes=minutes), 1, "Elm", "red")
        folder = write_tables(tmp_path, {"turnstile_entries": [row, row]}, seq)
        daily_entries_merge(spark, folder, run)
    output_paths = set(Path(run.output).rglob("*"))
    assert_rows_equal(
        daily_entries_merge(spark, folder, run).select("entries", "late_entries"),
        [(3, 1)],
    )
    assert set(Path(run.output).rglob("*")) == output_paths


def test_existing_summary_is_not_rebuilt(spark, tmp_path, run):
    totals = collect_sorted_rows(
        turnstile_summary_stream(spark, write_input_batch(tmp_path, 0, 2), run)
    )
    new_checkpoint_run = Run(spark, run.output, str(tmp_path / "other-checkpoint"))
    assert_rows_equal(
        turnstile_summary_stream(
            spark, write_input_batch(tmp_path, 1, 2), new_checkpoint_run
        ),
        totals,
    )


def test_mismatched_output_and_checkpoint_are_rejected(
    spark, odd_folder, tmp_path, run
):
    risk_score_stream(spark, odd_folder, run)
    other_path = str(tmp_path / "elsewhere")
    for mismatched_run in (
        Run(spark, run.output, other_path),
        Run(spark, other_path, run.checkpoint),
    ):
        with pytest.raises(ValueError, match="checkpoint"):
            risk_score_stream(spark, odd_folder, mismatched_run)


def test_only_hot_keys_are_salted_and_salt_counts_are_persisted(spark, run):
    keys_df = spark.range(300).selectExpr("IF(id < 100, 0, id) AS key")
    for sample_df in (keys_df, keys_df.selectExpr("key + 1 AS key")):
        salted_df = keys_df.select(
            "key", compute_salt_counts(run, sample_df, "key").alias("salts")
        )
        assert_rows_equal(salted_df.filter("salts != 1").distinct(), [(0, 4)])
    with pytest.raises(ValueError, match="1 salts"):
        compute_salt_counts(run, keys_df, "key", least=4)
