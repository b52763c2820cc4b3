"""Tests for downstream jobs that consume topics published by other jobs."""

from __future__ import annotations

from datetime import timedelta

import pytest

from signalbox import Sources
from signalbox.catalog import JOBS
from signalbox.plans.board.flow import status_board_from_sensors
from signalbox.plans.topics.consuming import follow_topic, topic_offset_gaps
from signalbox.plans.topics.feeds import ARRIVALS
from tests.compare import assert_rows_equal, collect_sorted_rows, sample_folder
from tests.deliveries import write_input_batch
from tests.odd_rows import FRIDAY, read_rows, write_tables


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings("spark.sql.shuffle.partitions", "2")


def get_trains_by_platform(board_df) -> dict[tuple, str]:
    platforms = ((row, side) for row in board_df.collect() for side in "ab")
    return {
        (r.line, r.station_id, s): r[f"train_{s}"]
        for r, s in platforms
        if r[f"train_{s}"]
    }


def test_board_shows_each_train_at_its_latest_position(spark):
    data_dir = sample_folder("sf0.1")
    positions = [
        row
        for row in read_rows(data_dir, "train_positions")
        if None not in row.values()
    ]
    positions.sort(key=lambda row: (row["ts"], row["seq"]))
    latest_by_train = {(row["line"], row["train_id"]): row for row in positions}
    board_df = status_board_from_sensors(spark, data_dir)
    stations = set(collect_sorted_rows(board_df.select("line", "station_id")))
    expected = {
        (row["line"], row["station_id"], "a" if row["direction"] == "a" else "b"): row[
            "train_id"
        ]
        for row in positions
        if row is latest_by_train[row["line"], row["train_id"]]
        and (row["line"], row["station_id"]) in stations
    }
    assert len(expected) > 50 and get_trains_by_platform(board_df) == expected


def test_late_event_does_not_overwrite_newer_train_position(spark, tmp_path, run):
    def make_position(seq: int, station_id: int) -> tuple:
        ts = FRIDAY + timedelta(minutes=50 * station_id)
        return seq, ts, "red", "R1", station_id, "Elm", "a", "in_service"

    stops = [
        (n, "N", "Elm", "Elm", "Elm", n, n, True, False, False) for n in range(1, 6)
    ]
    write_tables(tmp_path, {"stops": stops, "gate_counts": []})
    batches = [
        [make_position(1, 1), make_position(2, 5), make_position(3, 2)],
        [make_position(4, 4)],
    ]
    for part, rows in enumerate(batches):
        data_dir = write_tables(tmp_path, {"train_positions": rows}, part)
        assert get_trains_by_platform(
            status_board_from_sensors(spark, data_dir, run)
        ) == {("red", 5, "a"): "R1"}
    # Station 5's arrival was published before station 4's was received, and messages are immutable.
    published_df = ARRIVALS.read(spark, run.step("trains").topics()).select(
        "station_id", "prev_station_id"
    )
    assert_rows_equal(published_df, [(1, None), (2, 1), (5, 2), (4, 2)])


@pytest.mark.parametrize(
    "name",
    [
        "risk_join_stream",
        "risk_with_current_customer_stream",
        "turnstile_summary_stream",
        "publish_turnstile_entries",
        "publish_weather",
    ],
)
def test_consumer_receives_every_published_message(spark, tmp_path, run, name):
    for part in range(2):
        JOBS[name](spark, write_input_batch(tmp_path, part, 2), run)
    published_df = (
        run.table("topics").read().select("topic", "seq", "msg_key", "msg_value")
    )
    consumed_df = follow_topic(spark, run.topics(), topic=published_df.first().topic)
    assert_rows_equal(
        consumed_df.select(published_df.columns), collect_sorted_rows(published_df)
    )
    with pytest.raises(ValueError, match="without a broker's offset"):
        topic_offset_gaps(spark, run.topics())


def test_board_built_from_published_roster_keeps_transfer_stations(spark, run):
    data_dir = sample_folder("sf0.01")
    job_names = ("publish_line_roster", "turnstile_summary_stream")
    roster_df, _ = (JOBS[name](spark, data_dir, run.step(name)) for name in job_names)
    log_paths = ";".join(run.step(name).table("topics").path for name in job_names)
    board_df = JOBS["status_board_from_topics"](
        spark, Sources(locations={"broker_log": log_paths})
    )
    stations = collect_sorted_rows(roster_df.select("line", "station_id"))
    assert len({station_id for _, station_id in stations}) < len(stations)
    assert_rows_equal(board_df.select("line", "station_id"), stations)
