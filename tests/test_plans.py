"""Test the physical plan properties that job performance depends on at scale."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.joins import lookup_join
from signalbox.operators.keyed import top_n_by_key
from signalbox.operators.ordered import time_slice
from signalbox.plans.board.live import BOARD_KEY, BoardFeeds, build_status_board
from signalbox.plans.network.stations import classify_stops
from signalbox.plans.risk.messages import parse_customer_records, parse_dated_scores
from signalbox.plans.topics.feeds import ARRIVALS
from signalbox.plans.trains.service import segment_run_times
from signalbox.sources.tables import read_table, stream_table
from signalbox.streaming.sinks import await_streams, upsert_to_table


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_each_json_layer_is_parsed_once(spark, odd_folder):
    scores_plan = get_final_plan(
        parse_dated_scores(read_table(spark, odd_folder, "risk_events"))
    )
    records_plan = get_final_plan(
        parse_customer_records(read_table(spark, odd_folder, "store_changes"))
    )
    # Each layer has a second from_json call on `suspect`, which is null for well-formed messages.
    for plan, num_layers in ((scores_plan, 1), (records_plan, 2)):
        assert plan.count(".suspect, Some(") == num_layers
        assert plan.count("from_json(") == 2 * num_layers
    assert "Python" not in scores_plan + records_plan


def test_avro_is_decoded_once_with_topic_filter_pushdown(spark, odd_folder):
    plan = get_final_plan(ARRIVALS.read(spark, odd_folder).filter("line = 'red'"))
    assert plan.count("ArrowEvalPython") == 1
    assert "StringStartsWith(topic,transit.)" in plan


def test_exact_quantiles_use_single_scan_with_column_pruning(spark, odd_folder):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)]",
        get_final_plan(segment_run_times(spark, odd_folder)),
    )
    assert "direction" not in columns and "received_at" not in columns


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(top_n_by_key(df, ["key"], ["id"], 3)),
    )


def test_lookup_join_handles_skew_when_grouped_by_join_key(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    fact_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 4 = 0, id, 0) AS key", "id"
    )
    dim_df = fact_df.groupBy("key").agg(F.max("id").alias("last"))
    totals_df = (
        lookup_join(fact_df, dim_df, "key").groupBy("key").agg(F.expr("sum(last - id)"))
    )
    assert "skew=true" in get_final_plan(totals_df)


def test_time_slice_count_scales_with_shuffle_partitions(spark, settings):
    day_df = spark.range(0, 86_400, 10).select(F.timestamp_seconds("id").alias("ts"))
    for partitions in (8, 2000):
        settings("spark.sql.shuffle.partitions", str(partitions))
        assert len(set(day_df.select(time_slice(spark, "ts")).collect())) == partitions


def test_status_board_uses_single_rocksdb_state_operator(spark, odd_folder, run):
    stops_df, arrivals_df, entries_df = (
        stream_table(spark, odd_folder, name)
        for name in ("stops", "train_arrivals", "turnstile_entries")
    )
    original_conf = spark.conf.getAll
    board_df = build_status_board(
        BoardFeeds(classify_stops(stops_df), arrivals_df, entries_df)
    )
    stream = upsert_to_table(board_df, run, "board", BOARD_KEY)
    await_streams(stream)
    (state_operator,) = stream.query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf
