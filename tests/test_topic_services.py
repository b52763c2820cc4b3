"""Test the status page, continuous SQL, archive and audits against Python reference results."""

from __future__ import annotations

import base64
import json
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from signalbox.plans.board.pages import LINE_COLOURS, status_page_from_topics
from signalbox.plans.topics.archive import archive_topics, replay
from signalbox.plans.topics.audits import json_schema_drift, turnstile_summary_audit
from signalbox.plans.topics.consuming import (
    continuous_sql_changelog,
    decode_turnstile_topic,
    sql_changelog,
)
from tests import wire
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.deliveries import TABLES, run_three_batches_with_failure, kept_running
from tests.odd_rows import FRIDAY, read_rows, write_tables
from tests.replay import replay_board, decode_valid_messages, deduplicate_log

BROKER_LOG_TABLES = {"broker_log": TABLES["broker_log"]}


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings("spark.sql.shuffle.partitions", "2")


def replay_status_page(folder: str) -> list[tuple]:
    messages = read_rows(folder, "broker_log")
    *_, latest_reading = [
        {"temperature": 70, "status": "sunny"},
        *decode_valid_messages(deduplicate_log(messages), "weather"),
    ]
    temperature = (
        int(latest_reading["temperature"])
        if abs(latest_reading["temperature"]) < 2**31
        else None
    )
    weather = temperature, latest_reading["status"].replace("_", " ").title()
    board = sorted(
        replay_board(messages), key=lambda r: (r[0], r[3] is None, r[3] or 0, r[1])
    )
    page = []
    for line, station_id, name, _, train_a, _, train_b, _, entries in board:
        trains = ("---" if train is None else train for train in (train_a, train_b))
        page.append(
            (
                line,
                station_id,
                len(page) + 1,
                LINE_COLOURS[line],
                name,
                *trains,
                entries,
            )
        )
    return [(*row, *weather) for row in page]


def test_status_page_matches_sequential_replay(spark, folder):
    assert_rows_equal(
        status_page_from_topics(spark, folder), replay_status_page(folder)
    )


def test_status_page_recovers_and_updates_on_weather_only_batch(tmp_path, run):
    folder = str(tmp_path)
    page_df = run_three_batches_with_failure(
        status_page_from_topics, tmp_path, run, BROKER_LOG_TABLES
    )
    assert_rows_equal(page_df, replay_status_page(folder))
    with kept_running(status_page_from_topics, folder, run) as query:
        value = wire.encode(wire.WEATHER, -12.9, "partly_cloudy")
        reading = (2**62, "transit.weather.v1", 0, 10**9, FRIDAY, None, value)
        write_tables(tmp_path, {"broker_log": [reading]}, part=3)
        query.processAllAvailable()
        page_df = run.table("status_page").current()
        assert_rows_equal(page_df, replay_status_page(folder))
        assert page_df.first()[-2:] == (-12, "Partly Cloudy")


def test_continuous_sql_counts_each_batch_exactly_once(tmp_path, run):
    summary_df = run_three_batches_with_failure(
        continuous_sql_changelog, tmp_path, run, BROKER_LOG_TABLES
    )
    riders = decode_valid_messages(read_rows(str(tmp_path), "broker_log"), "turnstile")
    counts = Counter(rider["station_id"] for rider in riders)
    assert_rows_equal(
        summary_df,
        [(str(station_id), station_id, count) for station_id, count in counts.items()],
    )
    published = run.table("topics").read().collect()
    assert {(m.topic, *json.loads(m.msg_value)) for m in published} == {
        ("TURNSTILE_SUMMARY", "STATION_ID", "COUNT")
    }


def test_sql_changelog_accepts_custom_views_and_keys(spark, tmp_path):
    schema = (7, {"gate": "long", "door": "string?"})
    values = [
        wire.encode(schema, *row)
        for row in [(1, "x"), (1, "x"), (2, None), (2**40, "x")]
    ]
    rows = [(n, "gates", 0, n, FRIDAY, None, value) for n, value in enumerate(values)]
    view = {
        "topic": "gates",
        "format": "avro",
        "schema_id": 7,
        "schema": "gate int, door string?",
    }
    result_df = sql_changelog(
        spark,
        write_tables(tmp_path, {"broker_log": rows}),
        sql="SELECT gate, door, count(*) AS passes FROM taps GROUP BY ALL",
        keys="gate, door",
        topic="passes",
        views=json.dumps({"taps": view}),
    )
    assert_rows_equal(
        result_df, [('{"GATE":1,"DOOR":"x"}', 1, "x", 2), ('{"GATE":2}', 2, None, 1)]
    )


def test_archive_recovers_compacts_only_changed_days_and_supports_replay(
    spark, tmp_path, run
):
    initial_files = set(
        run_three_batches_with_failure(
            archive_topics, tmp_path, run, BROKER_LOG_TABLES
        ).inputFiles()
    )
    new_message = (2**62, "other", 0, 0, FRIDAY + timedelta(days=30), b"", None)
    folder = write_tables(
        tmp_path,
        {"broker_log": [new_message, BROKER_LOG_TABLES["broker_log"][0]]},
        part=3,
    )
    archive_df = archive_topics(spark, folder, run)
    expected = [
        (
            *(m[column] for column in ("seq", "topic", "partition_id", "msg_offset")),
            m["received_at"].replace(tzinfo=None),
            *(
                None if m[column] is None else m[column].hex()
                for column in ("msg_key", "msg_value")
            ),
            m["received_at"].date(),
        )
        for m in deduplicate_log(read_rows(folder, "broker_log"))
    ]
    assert_rows_equal(archive_df.drop("data_file"), expected)
    assert initial_files < set(archive_df.inputFiles())
    assert archive_df.select("data_file").distinct().count() == len(
        {row[-1] for row in expected}
    )
    expected_riders = collect_sorted_rows(decode_turnstile_topic(spark, folder))
    assert_rows_equal(decode_turnstile_topic(spark, replay(run)), expected_riders)


def test_summary_audit_reconciles_totals_with_turnstile_events(spark, folder):
    totals = defaultdict(list)
    rider_seqs = defaultdict(list)
    for m in decode_valid_messages(
        deduplicate_log(read_rows(folder, "broker_log")), "count", "turnstile"
    ):
        if m["feed"] == "turnstile":
            rider_seqs[m["station_id"]].append(m["seq"])
        elif type(json.loads(m["msg_value"]).get("COUNT")) is int:
            totals[m["station_id"]].append((m["seq"], m["entries"]))
    expected = []
    for station_id in {*totals, *rider_seqs}:
        summaries, seqs = totals[station_id], rider_seqs[station_id]
        intervals = [
            (b[1] - a[1], sum(a[0] < seq < b[0] for seq in seqs))
            for a, b in pairwise(summaries)
        ]
        non_decreasing = [interval for interval in intervals if interval[0] >= 0]
        sums = [sum(interval[i] for interval in non_decreasing) for i in (0, 1)]
        mismatches = sum(delta != rider_count for delta, rider_count in non_decreasing)
        pending = sum(not summaries or seq > summaries[-1][0] for seq in seqs)
        resets = len(intervals) - len(non_decreasing)
        expected.append(
            (station_id, len(summaries), len(seqs), resets, *sums, mismatches, pending)
        )
    assert_rows_equal(turnstile_summary_audit(spark, folder), expected)


def parse_json_object(value: str | bytes | None, encoded: bool = False) -> dict:
    try:
        value = base64.b64decode(value, validate=True) if encoded else value
        document = json.loads(value.decode() if isinstance(value, bytes) else value)
    except (ValueError, TypeError):
        return {}
    return document if isinstance(document, dict) else {}


def walk_json_values(path: str, value: object):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    if path != "$":
        yield path, json_types.get(type(value), "number"), value
    for name, child in value.items() if isinstance(value, dict) else ():
        yield from walk_json_values(f"{path}.{name}", child)
    for child in value if isinstance(value, list) else ():
        yield from walk_json_values(f"{path}[]", child)


def test_schema_drift_reports_every_json_path_and_type(spark, folder):
    occurrences = defaultdict(dict)
    for table in ("risk_events", "store_changes", "broker_log"):
        for m in read_rows(folder, table):
            if "topic" in m and wire.get_feed_name(m["topic"]) not in (
                "station",
                "count",
            ):
                continue
            received_at = m["received_at"].replace(tzinfo=None)
            for path, json_type, value in walk_json_values(
                "$", parse_json_object(m["msg_value"])
            ):
                occurrences[m.get("topic", table), path, json_type][
                    m["seq"]
                ] = received_at
                if (table, path) == ("store_changes", "$.zSetEntries[].element"):
                    for *path_and_type, _ in walk_json_values(
                        "$", parse_json_object(value, encoded=True)
                    ):
                        occurrences["store_members", *path_and_type][
                            m["seq"]
                        ] = received_at
    expected = [
        (*key, len(times), min(times.values()), max(times.values()))
        for key, times in occurrences.items()
    ]
    assert_rows_equal(json_schema_drift(spark, folder), expected)


def test_schema_drift_keeps_last_duplicate_key_and_decodes_escapes(spark, tmp_path):
    payloads = ['{"a":{"gone":1},"\\u0061":[[1e999],null]}', '{"b":NaN}', "[" * 100_000]
    events = [(seq, FRIDAY, payload) for seq, payload in enumerate(payloads)]
    folder = write_tables(
        tmp_path, {"risk_events": events, "store_changes": [], "broker_log": []}
    )
    expected = [
        ("$.a", "array"),
        ("$.a[]", "array"),
        ("$.a[]", "null"),
        ("$.a[][]", "number"),
    ]
    assert_rows_equal(
        json_schema_drift(spark, folder).select("path", "json_type"), expected
    )
