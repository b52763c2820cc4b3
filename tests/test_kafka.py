"""Tests for Kafka sources and sinks, with the connector stubbed by Parquet files of Kafka records."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from signalbox import Sources
from signalbox.plans.board.live import status_board_from_topics
from signalbox.plans.ridership.counts import turnstile_summary_stream
from signalbox.plans.risk import sql
from signalbox.plans.risk.enrichment import risk_join_stream
from signalbox.plans.topics.consuming import follow_topic
from signalbox.plans.topics.publishing import forward_to_kafka
from signalbox.sources import kafka
from signalbox.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.odd_rows import FRIDAY, read_rows, write_tables
from tests.replay import replay_board

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@pytest.fixture
def on_kafka(spark, odd_folder, tmp_path, monkeypatch, settings):
    """Return a function that exposes edge-case log tables as fake Kafka sources."""

    def fake_options(address, *_):
        return {"path": str(tmp_path / address.removeprefix(kafka.SCHEME))}

    settings("spark.sql.streaming.schemaInference", "true")
    monkeypatch.setattr(kafka, "FORMAT", "parquet")
    monkeypatch.setattr(kafka, "reader_options", fake_options)
    monkeypatch.setattr(kafka, "writer_options", fake_options)

    def make_kafka_sources(*table_names: str) -> Sources:
        for name in table_names:
            records = []
            for offset, row in enumerate(
                sorted(read_rows(odd_folder, name), key=lambda r: r["seq"])
            ):
                value = row["msg_value"]
                value = value.encode() if isinstance(value, str) else value
                ts = FRIDAY + timedelta(seconds=offset)
                records.append(
                    (row.get("msg_key"), value, row.get("topic", name), 0, offset, ts)
                )
            spark.createDataFrame(records, KAFKA_RECORD_SCHEMA).write.parquet(
                str(tmp_path / name)
            )
        return Sources(locations={name: kafka.SCHEME + name for name in table_names})

    return make_kafka_sources


def test_reader_options_subscribe_by_topic_name_or_pattern():
    assert kafka.reader_options("kafka://a:9092,b:9092/scores", ".*") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "scores",
        "startingOffsets": "earliest",
    }
    assert (
        kafka.reader_options("kafka://a:9092", r"x\..+")["subscribePattern"] == r"x\..+"
    )


def test_rejects_kafka_source_for_decoded_table(spark, on_kafka):
    address = on_kafka("broker_log").locate("broker_log")
    with pytest.raises(ValueError, match="undecoded"):
        read_table(spark, Sources(locations={"stops": address}), "stops")


def test_board_from_kafka_matches_reference_replay(spark, odd_folder, on_kafka):
    board_df = status_board_from_topics(spark, on_kafka("broker_log"))
    assert_rows_equal(board_df, replay_board(read_rows(odd_folder, "broker_log")))


def test_risk_join_reads_from_and_writes_to_kafka(
    spark, odd_folder, tmp_path, run, on_kafka
):
    joined_df = risk_join_stream(
        spark, on_kafka("risk_events", "store_changes"), run, topic="graph"
    )
    assert_matches_sql(joined_df, sql.RISK_JOIN_STREAM, odd_folder)
    forward_to_kafka(spark, run.topics(), run, address="kafka://sent")
    sent_records = [
        (record.topic, record.key.decode(), *json.loads(record.value).values())
        for record in spark.read.parquet(str(tmp_path / "sent")).collect()
    ]
    assert sorted(sent_records, key=repr) == sorted(
        (("graph", *row) for row in collect_sorted_rows(joined_df)), key=repr
    )


def test_explicit_starting_offsets_override_default():
    def resolve_starting_offsets(offsets: str, streaming: bool) -> str | None:
        options = kafka.chosen_options(
            "kafka://a:1/t", ".*", {"StartingOffsets": offsets}, streaming
        )
        return options.get("startingoffsets")

    assert resolve_starting_offsets("latest", streaming=True) == "latest"
    assert resolve_starting_offsets('{"t":{"0":5}}', streaming=False) == '{"t":{"0":5}}'
    assert resolve_starting_offsets("latest", streaming=False) is None


def test_follow_topic_delegates_latest_starting_offsets_to_broker(
    spark, on_kafka, monkeypatch
):
    calls = []
    original_chosen_options = kafka.chosen_options

    def spy_chosen_options(address, pattern, overrides, streaming):
        calls.append((dict(overrides), streaming))
        return original_chosen_options(address, pattern, overrides, streaming)

    monkeypatch.setattr(kafka, "chosen_options", spy_chosen_options)
    follow_topic(spark, on_kafka("broker_log"), starting="latest")
    assert calls == [({"startingOffsets": "latest"}, True)]


def test_forwarding_preserves_message_order_per_key(spark, tmp_path, run, on_kafka):
    # Later batches are larger, and Spark reads large files first.
    for part, station_count in enumerate([1, 30, 300]):
        entries = [
            (1000 * part + n, FRIDAY, FRIDAY, n, "Elm", "red")
            for n in range(station_count)
        ]
        data_dir = write_tables(tmp_path / "in", {"turnstile_entries": entries}, part)
        turnstile_summary_stream(spark, data_dir, run)
    forward_to_kafka(spark, run.topics(), run, address="kafka://sent")
    sent_records = (
        spark.read.parquet(str(tmp_path / "sent")).filter("string(key) = '0'").collect()
    )
    assert [json.loads(record.value)["COUNT"] for record in sent_records] == [1, 2, 3]
