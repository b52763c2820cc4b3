"""Test that skew-handling operators match their unsplit reference computations."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalbox.functions.clock import HOUR, SECOND, elapsed_micros
from signalbox.operators.graph import connected_components, shortest_paths
from signalbox.operators.joins import (
    as_of_join,
    with_next_match_time,
    salted_join,
    with_lookahead_sum,
)
from signalbox.operators.keyed import (
    first_by_key,
    latest_by_key,
    union_feeds,
    top_n_by_key,
)
from signalbox.operators.ordered import (
    SlicedWindow,
    rank_distinct_values,
    slice_by_range,
    value_at_rank,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.odd_rows import FRIDAY


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(1)
    positions = rng.sample(range(-500, 500), 300)
    rows = [
        (rng.choice("hhhhhab"), pos, rng.choice([None] * 8 + [pos]))
        for pos in positions
    ]
    return spark.createDataFrame(
        [*rows, ("lone", 0, None)], "key string, at int, value int"
    )


@pytest.mark.parametrize("width", [1, 25, 10_000])
def test_sliced_window_matches_native_window(series, width):
    sliced_window = SlicedWindow(["key"], ["at"], F.floor(F.col("at") / width))
    native_window = Window.partitionBy("key").orderBy("at")
    lags = [
        F.lag(F.struct("at"), offset).over(native_window)["at"] for offset in (1, 2, 3)
    ]
    leads = [
        F.lead(F.struct("at"), offset).over(native_window)["at"] for offset in (1, 2, 3)
    ]
    neighbour_cols = [
        f"{prefix}{suffix}.at"
        for prefix in ("previous", "following")
        for suffix in ("", "_2", "_3")
    ]
    assert_rows_equal(
        sliced_window.neighbours(series, ["at"], ["at"], reach=3).select(
            "key", "at", *neighbour_cols
        ),
        collect_sorted_rows(series.select("key", "at", *lags, *leads)),
    )
    sums = F.sum("at").over(native_window), F.sum("at").over(Window.partitionBy("key"))
    assert_rows_equal(
        sliced_window.running_sum(series, "at", "sum", "total"),
        collect_sorted_rows(series.select("*", *sums)),
    )
    desc_window = Window.partitionBy("key").orderBy(F.desc("at"))
    for fill, window in (
        (sliced_window.last_known, native_window),
        (sliced_window.next_known, desc_window),
    ):
        expected_df = series.select("*", F.last("value", ignorenulls=True).over(window))
        assert_rows_equal(fill(series, known="value"), collect_sorted_rows(expected_df))


def test_slice_by_range_splits_hot_key(series, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sliced_df, window = slice_by_range(series, ["key"], ["at"])
    assert max(Counter(row.range_no for row in sliced_df.collect()).values()) < 60
    native_row_number = F.row_number().over(Window.partitionBy("key").orderBy("at"))
    assert_rows_equal(
        window.row_number(sliced_df, "place").drop("range_no"),
        collect_sorted_rows(series.select("*", native_row_number)),
    )


def test_value_at_every_rank(spark):
    values = [-2.5, -2.5, 0.0, 0.25, 0.25, 0.25, 7.0, 1e300]
    df = spark.createDataFrame(
        [(1, value) for value in values], "key int, value double"
    )
    agg_exprs = [
        value_at_rank("value", F.lit(index + 1)) for index in range(len(values))
    ]
    assert_rows_equal(
        rank_distinct_values(df, ["key"], "value", step=1).agg(*agg_exprs), [values]
    )


def test_per_key_selection_returns_whole_rows(spark):
    rows = [(7, 1, "green"), (7, 2, "blue"), (7, 3, None), (None, 4, "red")]
    changes_df = spark.createDataFrame(rows, "station int, seq int, line string")
    assert_rows_equal(latest_by_key(changes_df, ["station"], ["seq"]), rows[2:])
    assert_rows_equal(
        first_by_key(changes_df, ["station"], ["seq"]), [rows[0], rows[3]]
    )
    top_df = top_n_by_key(changes_df, ["station"], [F.desc("seq")], 2)
    assert_rows_equal(top_df.select("seq", "place"), [(3, 1), (2, 2), (4, 1)])


def test_union_feeds_handles_different_schemas(spark):
    union_df = union_feeds(
        a=spark.sql("SELECT 1 AS x"), b=spark.sql("SELECT 'two' AS y")
    )
    assert_rows_equal(
        union_df.select("kind", "x", "y"), [("a", 1, None), ("b", None, "two")]
    )


def make_timestamped_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice("hhha"), FRIDAY + timedelta(minutes=20 * rng.randrange(60)), seq)
        for seq in range(count)
    ]


@pytest.mark.parametrize("partitions", ["1", "2", "8"])
def test_as_of_join_selects_latest_version_at_event_time(spark, settings, partitions):
    settings("spark.sql.shuffle.partitions", partitions)
    events = make_timestamped_rows(1, 150)
    versions = make_timestamped_rows(2, 25)
    dfs = [
        spark.createDataFrame(r, "key string, at timestamp, seq int")
        for r in (events, versions)
    ]
    expected = [
        (
            seq,
            max((v for v in versions if v[0] == key and v[1] <= ts), default=[None])[
                -1
            ],
        )
        for key, ts, seq in events
    ]
    assert_rows_equal(
        as_of_join(*dfs, ["key"], "at", "version").select("seq", "version.seq"),
        expected,
    )


def test_lookahead_sum_includes_start_and_excludes_end(spark):
    rows = make_timestamped_rows(3, 150)
    expected = [
        (
            n,
            sum(
                r[2]
                for r in rows
                if r[0] == key and ts <= r[1] < ts + timedelta(hours=1)
            ),
        )
        for key, ts, n in rows
    ]
    df = spark.createDataFrame(rows, "key string, at timestamp, n int")
    assert_rows_equal(
        with_lookahead_sum(df, ["key"], "at", "n", HOUR, "ahead").select("n", "ahead"),
        expected,
    )


def test_next_match_time_includes_both_bounds(spark):
    rows = make_timestamped_rows(4, 150)
    expected = []
    for key, ts, n in rows:
        match_times = [r[1] for r in rows if r[0] == key and r[2] < 20 and ts <= r[1]]
        wait_seconds = min(
            ((match_ts - ts).total_seconds() for match_ts in match_times),
            default=math.inf,
        )
        expected.append((n, wait_seconds if wait_seconds <= 3600 else None))
    df = spark.createDataFrame(rows, "key string, at timestamp, n int")
    result_df = with_next_match_time(df, ["key"], "at", F.col("n") < 20, HOUR, "next")
    assert_rows_equal(
        result_df.select("n", elapsed_micros("at", "next") / SECOND), expected
    )


def test_salted_join_matches_unsalted_join(spark, series):
    small_df = spark.createDataFrame(
        [("h", 1), ("h", 2), ("a", 3), (None, 4)], "key string, tag int"
    )
    assert_rows_equal(
        salted_join(series, small_df, ["key"], "at", salts=5),
        collect_sorted_rows(series.join(small_df, "key")),
    )


def test_connected_components_of_long_paths_and_star_with_small_blocks(spark):
    ids = random.Random(4).sample(range(-(2**62), 2**62, 2**40 + 1), 900)
    path = ids[:500]
    other_path = ids[500:600]
    star = ids[600:899]
    isolated = ids[899:]
    edges = [
        *zip(path, path[1:]),
        *zip(other_path[1:], other_path),
        *((star[9], n) for n in star),
    ]
    nodes_df = spark.createDataFrame([(node,) for node in ids], "node bigint")
    edges_df = spark.createDataFrame(edges * 2, "source bigint, target bigint")
    components = path, other_path, star, isolated
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows_equal(
        connected_components(nodes_df, edges_df, edges_per_block=120), expected
    )


@pytest.mark.parametrize("edges_per_block", [100, 1000])
def test_shortest_paths_match_bellman_ford(spark, monkeypatch, edges_per_block):
    monkeypatch.setattr("signalbox.operators.graph.PASSES_PER_FOLD", 3)
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 400)
    edges = [
        (a, b, rng.randrange(3), i) for i, (a, b) in enumerate(zip(nodes, nodes[1:]))
    ]
    edges += [
        (nodes[i], nodes[i + rng.randint(-9, 9)], rng.randrange(9), i)
        for i in range(9, 390)
    ]
    distances = {nodes[20]: (0, 0)}
    for _ in nodes:
        for source, target, cost, _ in edges:
            if source in distances:
                candidate = distances[source][0] + cost, distances[source][1] + 1
                distances[target] = min(distances.get(target, candidate), candidate)
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, cost bigint, locality int"
    )
    origins_df = spark.createDataFrame([(nodes[20],)], "node bigint")
    result_df = shortest_paths(origins_df, edges_df, edges_per_block)
    assert_rows_equal(
        result_df, [(node, *distance) for node, distance in distances.items()]
    )
