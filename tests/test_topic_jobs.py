"""Test the Avro consumer and producer jobs against per-message Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from signalbox.plans.board import live
from signalbox.plans.topics import consuming, publishing
from tests import wire
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.odd_rows import read_rows
from tests.replay import LINES, replay_board, decode_valid_messages, deduplicate_log


@pytest.mark.parametrize(
    ("job", "feed", "columns"),
    [
        (consuming.decode_arrival_topics, "arrival", ["seq", "topic", "key_ms"]),
        (consuming.decode_turnstile_topic, "turnstile", ["seq", "key_ms"]),
        (consuming.decode_weather_topic, "weather", ["seq", "key_ms"]),
    ],
)
def test_decoded_topics_match_reference(spark, folder, job, feed, columns):
    columns = [*columns, *wire.AVRO_FEEDS[feed][1]]
    expected = []
    for message in decode_valid_messages(
        deduplicate_log(read_rows(folder, "broker_log")), feed
    ):
        key = wire.decode(wire.KEY, message["msg_key"])
        expected.append(
            map((message | key if isinstance(key, dict) else message).get, columns)
        )
    result_df = job(spark, folder)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)


def test_every_transit_message_is_valid_or_quarantined(spark, folder, run):
    expected_rejects, valid_count = set(), 0
    for message in read_rows(folder, "broker_log"):
        if feed := wire.get_feed_name(message["topic"]):
            value = message["msg_value"]
            if isinstance(reason := wire.decode_value(feed, value), str):
                expected_rejects.add(
                    (
                        message["seq"],
                        feed,
                        reason,
                        None if value is None else value.hex(),
                    )
                )
            else:
                valid_count += 1
    assert_rows_equal(
        consuming.quarantine_transit_messages(spark, folder, run), expected_rejects
    )
    stored_df = run.table("transit_messages").current()
    assert stored_df.filter("verdict = 'good'").count() == valid_count
    assert {"topic", "partition_id", "msg_offset"} <= set(stored_df.columns)


def test_sql_over_topics_counts_riders_per_station(spark, folder):
    messages = read_rows(folder, "broker_log")
    names = {
        m["station_id"]: m["station_name"]
        for m in decode_valid_messages(deduplicate_log(messages), "station")
    }
    lines_by_station = defaultdict(list)
    for rider in decode_valid_messages(messages, "turnstile"):
        lines_by_station[rider["station_id"]].append(rider["line"])
    expected = [
        (key, names.get(key), len(lines), len(set(lines)))
        for key, lines in lines_by_station.items()
    ]
    assert_rows_equal(consuming.sql_over_topics(spark, folder), expected)


def test_status_board_matches_sequential_replay(spark, folder):
    expected = replay_board(read_rows(folder, "broker_log"))
    assert_rows_equal(live.status_board_from_topics(spark, folder), expected)


def test_board_messages_are_routed_by_line(spark, folder):
    expected = [
        (
            m["seq"],
            line,
            m["feed"],
            m["station_id"],
            *map(m.get, ("station_name", "train_id", "entries")),
        )
        for m in decode_valid_messages(
            deduplicate_log(read_rows(folder, "broker_log")),
            "station",
            "arrival",
            "count",
        )
        for line in LINES
        if m.get("line", line) == line
    ]
    assert_rows_equal(live.route_board_messages(spark, folder), expected)


def test_station_entries_use_latest_total(spark, folder):
    messages = deduplicate_log(read_rows(folder, "broker_log"))
    totals = {
        m["station_id"]: m["entries"] for m in decode_valid_messages(messages, "count")
    }
    names = {
        (m["line"], m["station_id"]): m["station_name"]
        for m in decode_valid_messages(messages, "station")
    }
    expected = [
        (*key, name, totals.get(key[1], 0))
        for key, name in names.items()
        if key[0] in LINES
    ]
    assert_rows_equal(live.station_entries_from_summaries(spark, folder), expected)


def complete(folder: str, table: str) -> list[dict]:
    return [
        row
        for row in deduplicate_log(read_rows(folder, table))
        if None not in row.values()
    ]


def encode_as_hex(schema: tuple, row: dict) -> tuple[str, str]:
    millis = (row["ts"] - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)
    return (
        wire.encode(wire.KEY, millis).hex(),
        wire.encode(schema, *map(row.get, schema[1])).hex(),
    )


def test_publish_arrivals_encodes_complete_rows_and_quarantines_incomplete(
    spark, folder, run
):
    expected, last_position = [], {}
    for row in sorted(
        complete(folder, "train_positions"), key=lambda row: (row["ts"], row["seq"])
    ):
        train_key = row["line"], row["train_id"]
        row["prev_station_id"], row["prev_direction"] = prev_position = (
            last_position.get(train_key, (None, None))
        )
        last_position[train_key] = row["station_id"], row["direction"]
        replacements = {"/": "_and_", " ": "_", "-": "_", "'": ""}
        slug = "".join(
            replacements.get(char, char) for char in row["station_name"].lower()
        )
        expected.append(
            (
                row["seq"],
                f"transit.{slug}.arrivals.v1",
                *prev_position,
                *encode_as_hex(wire.ARRIVAL, row),
            )
        )
    assert_rows_equal(publishing.publish_arrivals(spark, folder, run), expected)
    incomplete_rows = [
        row for row in read_rows(folder, "train_positions") if None in row.values()
    ]
    assert run.table("quarantine").current().count() == len(incomplete_rows)


def test_publish_turnstile_entries_emits_one_message_per_rider_partitioned_by_key(
    spark, folder
):
    expected = [
        (
            row["seq"],
            rider_index + 1,
            "transit.station.turnstile.v1",
            *encode_as_hex(wire.TURNSTILE, row),
        )
        for row in complete(folder, "gate_counts")
        for rider_index in range(row["riders"])
    ]
    published = publishing.publish_turnstile_entries(spark, folder).toArrow()
    assert_rows_equal(published.drop_columns("partition_id"), expected)
    key_partitions = set(
        collect_sorted_rows(published.select(["key_hex", "partition_id"]))
    )
    assert max(Counter(key for key, _ in key_partitions).values()) == 1
    assert {partition for _, partition in key_partitions} <= set(range(6))


def test_publish_weather_encodes_complete_readings(spark, folder):
    readings = complete(folder, "weather_readings")
    expected = [
        (row["seq"], "transit.weather.v1", *encode_as_hex(wire.WEATHER, row))
        for row in readings
    ]
    assert_rows_equal(publishing.publish_weather(spark, folder), expected)
