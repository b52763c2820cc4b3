"""Tests for status board rules (hand-written cases and reference replay) and transit job options."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalbox.plans.board.live import BOARD_FEEDS, BoardFeeds, build_status_board
from signalbox.plans.board.platforms import (
    to_platform_changes,
    compute_platform_occupancy,
)
from signalbox.plans.board.weather import get_current_weather, current_weather_stream
from signalbox.plans.network.routes import deduplicate_line_stations
from signalbox.plans.ridership.demand import expected_entries
from signalbox.plans.topics.feeds import FEEDS
from signalbox.plans.topics.publishing import RIDERS_PER_CHUNK, expand_entries
from signalbox.sources.tables import SCHEMAS
from tests import wire
from tests.compare import assert_rows_equal
from tests.odd_rows import FRIDAY, read_rows, write_tables
from tests.replay import replay_board


@pytest.mark.parametrize(
    ("moves", "wanted"),
    [
        (
            [("X", 1, "b", None, None), ("X", 2, "b", 1, "b")],
            [(1, "b", None), (2, "b", "X")],
        ),
        (
            [("Y", 1, "b", None, None), ("X", 2, "b", 1, "b")],
            [(1, "b", None), (2, "b", "X")],
        ),
        ([("X", 1, "a", 1, "a")], [(1, "a", "X")]),
        (
            [("X", 0, "A", None, None), ("X", 2, "a", 0, "b")],
            [(0, "b", "X"), (2, "a", "X")],
        ),
        (
            [("X", 1, "b", None, None), ("X", 2, "b", 1, "")],
            [(1, "b", "X"), (2, "b", "X")],
        ),
    ],
    ids=["moves on", "clears another train", "stays", "from id 0", "from no direction"],
)
def test_platform_occupancy_rules(spark, moves, wanted):
    arrivals_df = spark.createDataFrame(
        [(seq, "red", "in_service", *move) for seq, move in enumerate(moves)],
        """seq int, line string, train_status string, train_id string, station_id int,
        direction string, prev_station_id int, prev_direction string""",
    )
    occupancy_df = compute_platform_occupancy(to_platform_changes(arrivals_df))
    assert_rows_equal(occupancy_df.select("station_id", "side", "train_id"), wanted)


def json_messages(topic: str, **fields: st.SearchStrategy) -> st.SearchStrategy:
    return st.fixed_dictionaries(fields).map(
        lambda value: (topic, json.dumps(value).encode())
    )


ID_STRATEGY = st.integers(0, 2)
LINE_STRATEGY = st.sampled_from(["red", "blue", "Red"])
WORD_STRATEGY = st.sampled_from(["a", "b", "", "x_y"])
MESSAGE_STRATEGY = st.one_of(
    json_messages(
        "transit.stations.table.v1",
        station_id=ID_STRATEGY,
        station_name=WORD_STRATEGY,
        line=LINE_STRATEGY,
    ),
    json_messages(
        "TURNSTILE_SUMMARY", STATION_ID=ID_STRATEGY, COUNT=st.none() | st.integers(0, 9)
    ),
    st.tuples(
        ID_STRATEGY,
        WORD_STRATEGY,
        WORD_STRATEGY,
        LINE_STRATEGY,
        WORD_STRATEGY,
        st.none() | ID_STRATEGY,
        st.none() | WORD_STRATEGY,
    ).map(
        lambda fields: ("transit.elm.arrivals.v1", wire.encode(wire.ARRIVAL, *fields))
    ),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(MESSAGE_STRATEGY, min_size=25))
def test_board_matches_reference_replay_for_arbitrary_messages(
    spark, tmp_path_factory, messages
):
    log_rows = [
        (seq, topic, 0, seq, FRIDAY, None, value)
        for seq, (topic, value) in enumerate(messages)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("log"), {"broker_log": log_rows[::-1]}
    )
    feeds = BoardFeeds.of_messages(
        {name: FEEDS[name].read_all(spark, data_dir) for name in BOARD_FEEDS}
    )
    expected = replay_board(read_rows(data_dir, "broker_log"))
    assert_rows_equal(build_status_board(feeds, reset_on_update=True), expected)


def test_weather_fields_update_independently(spark):
    rows = [("x", 1, -3.5, "windy"), ("x", 2, None, "cloudy"), ("y", 3, None, None)]
    readings_df = spark.createDataFrame(
        rows, "site string, seq int, temperature float, status string"
    )
    assert_rows_equal(
        get_current_weather(readings_df, ["site"]),
        [("x", -3.5, "cloudy"), ("y", 70.0, "sunny")],
    )


def test_weather_stream_returns_defaults_without_input_files(spark, tmp_path):
    (tmp_path / "weather_readings.parquet").mkdir()
    assert_rows_equal(current_weather_stream(spark, str(tmp_path)), [(70.0, "sunny")])


def test_deduplicates_stations_by_id_or_name(spark):
    stations = [(1, "Elm"), (1, "Elmm"), (2, "Oak"), (3, "Oak")]
    rows = [
        (n, "N", "", name, "", station_id, n, True, False, False)
        for n, (station_id, name) in enumerate(stations)
    ]
    stops_df = spark.createDataFrame(rows, SCHEMAS["stops"])
    for dedup_key, expected in (("station_id", [1, 2, 3]), ("station_name", [1, 1, 2])):
        assert_rows_equal(
            deduplicate_line_stations(stops_df, dedup_key).select("station_id"),
            zip(expected),
        )


def test_expands_counts_of_any_size_to_one_row_per_rider(spark):
    counts = [-2, 0, 1, RIDERS_PER_CHUNK, 3 * RIDERS_PER_CHUNK + 1]
    riders_df = expand_entries(
        spark.createDataFrame([(n, n) for n in counts], "seq int, riders int")
    )
    agg_exprs = (
        F.count("*"),
        F.count_distinct("rider_no"),
        F.min("rider_no"),
        F.max("rider_no"),
    )
    assert_rows_equal(
        riders_df.groupBy("seq").agg(*agg_exprs),
        [(n, n, n, 1, n) for n in counts if n > 0],
    )


@pytest.mark.parametrize(
    ("options", "wanted"),
    [
        ({}, [250, 100, None]),
        ({"steps_per_hour": 300, "weekday_only": True}, [10, 10, 10]),
    ],
)
def test_expected_entries_per_step(spark, tmp_path, options, wanted):
    tables = {
        "stops": [(1, "N", "", "Elm", "", 7, 0, True, False, False)],
        "ridership_months": [(1, 7, "Elm", None, 24_000.5, 9_599.5, None, None)],
        "ridership_curve": [(8, 0.125), (24, 0.5)],
    }
    demand_df = expected_entries(spark, write_tables(tmp_path, tables), **options)
    day_types = ["weekday", "saturday", "sunday"]
    assert_rows_equal(
        demand_df.select("day_type", "step_entries"), zip(day_types, wanted)
    )
