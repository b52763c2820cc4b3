"""Tests for stored tables and for the topic, CSV and JDBC sources."""

from __future__ import annotations

import json
import uuid
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from signalbox import Run, Sources
from signalbox.plans.network import sql
from signalbox.plans.network.polling import decode_stops, poll_table
from signalbox.plans.network.stop_files import (
    STOP_CONSTRAINTS,
    load_stop_files,
    merge_stop_files,
)
from signalbox.plans.ridership.demand import load_ridership_csv
from signalbox.plans.topics.feeds import WEATHER
from signalbox.session import materialize, scratch_scope, get_shared_folder
from signalbox.sources.csv_files import read_file_lines
from signalbox.sources.feeds import query_feeds
from signalbox.sources.jdbc import ConstraintError, load_table
from signalbox.sources.stored import BatchTable, KeyedTable, PeriodTable
from signalbox.sources.tables import SCHEMAS, read_table
from signalbox.sources.topics import read_topic_pattern, subscribe, write_routed_topics
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.odd_rows import FRIDAY, make_edge_case_tables, read_rows, write_tables

STOPS = sorted(make_edge_case_tables()["stops"], key=lambda stop: stop[0])


@pytest.fixture
def database(spark, tmp_path):
    """Yield the JDBC URL of an embedded in-memory Derby database with an empty stops table."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    columns = SCHEMAS["stops"].replace("string", "VARCHAR(200)")
    connection.createStatement().execute(
        f"CREATE TABLE stops ({columns}, PRIMARY KEY (stop_id))"
    )
    yield url
    connection.close()


def test_materialize_writes_to_shared_folder(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in paths
    )


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [Path(urlparse(uri).path) for uri in materialize(outer_df).inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_batch_table_commits_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.commit(spark.range(2), 0)
    table.commit(spark.range(9), 0)
    with pytest.raises(Exception, match="lost"):
        table.add(
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id")
        )
    table.add(spark.range(5, 6))
    reopened = BatchTable(spark, str(tmp_path))
    assert_rows_equal(reopened.read(), [(0,), (1,), (5,)])
    assert_rows_equal(reopened.current(), [(5,)])


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key int, value int", snapshot_every=2
    )
    states = [{}]
    for batch_id, changes in enumerate(
        [{1: 0, 2: 0}, {1: 1}, {3: 2}, {2: None}, {}, {1: 5}]
    ):
        table.commit(
            spark.createDataFrame(list(changes.items()), "key int, value int"), batch_id
        )
        states.append(states[-1] | changes)
    for batch_id, state in enumerate(states):
        assert_rows_equal(table.read(before=batch_id), state.items())
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_period_table_reads_are_consistent_across_merges_and_deletes(spark, tmp_path):
    schema = "key int, ts timestamp, value int, removed boolean"
    table = PeriodTable(
        spark, str(tmp_path / "table"), schema, keys=["key"], merge_every=2
    )
    states = [{}]
    for batch_id, changes in enumerate(
        [{1: 0, 2: 0, 70: 0}, {1: 1}, {2: None}, {}, {3: 4, 70: 4}]
    ):
        rows = [
            (k, FRIDAY + timedelta(minutes=k), v, v is None) for k, v in changes.items()
        ]
        table.commit(spark.createDataFrame(rows, schema), batch_id)
        states.append(
            {k: v for k, v in (states[-1] | changes).items() if v is not None}
        )
    for batch_id, state in enumerate(states):
        assert_rows_equal(
            table.read_parts(table.parts(), before=batch_id).drop("ts"), state.items()
        )
    reopened_df = PeriodTable(spark, table.path, keys=["key"]).read()
    assert_rows_equal(reopened_df.drop("ts"), states[-1].items())
    assert len(reopened_df.inputFiles()) == 2


def test_subscribe_matches_routed_topics_by_template(spark, run):
    rows = [(1, None, b"x", "D'Arcy/Mill-End Rd"), (2, None, b"y", "Elm")]
    messages_df = spark.createDataFrame(
        rows, "seq bigint, msg_key binary, msg_value binary, name string"
    )
    write_routed_topics(messages_df, run.table("topics"), 0, "rail+.{}.v1", "name")
    topics_df = subscribe(spark, run.topics(), "rail+.{}.v1").select("topic")
    assert_rows_equal(
        topics_df, [("rail+.darcy_and_mill_end_rd.v1",), ("rail+.elm.v1",)]
    )
    assert read_topic_pattern(spark, run.topics(), "elm|v1").isEmpty()


def test_query_feeds_preserves_order_and_drops_temp_views(spark, odd_folder):
    query = "SELECT seq, '{x}' AS braces FROM sky ORDER BY seq DESC -- newest first"
    seqs = [
        row.seq
        for row in query_feeds(spark, odd_folder, query, {"sky": WEATHER}).collect()
    ]
    assert seqs and seqs == sorted(seqs, reverse=True)
    assert not spark.catalog.tableExists("sky")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "200")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for name in "ba":
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{n}\r\n" for n in range(1, 151))
        )
    lines_df = read_file_lines(spark, str(tmp_path)).select(
        "line_id", "line_no", "line_text"
    )
    assert_rows_equal(
        lines_df,
        [(n + 150 * (f == "b"), n, f"{f}{n}") for f in "ab" for n in range(1, 151)],
    )


def test_loading_stop_files_from_folder_is_idempotent(spark, odd_folder, tmp_path, run):
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    for line in sorted(
        read_rows(odd_folder, "stop_file_lines"), key=lambda line: line["line_id"]
    ):
        with (csv_dir / line["file_name"]).open("a", encoding="utf-8") as file:
            print(line["line_text"], file=file)
    load_stop_files(spark, Sources(), run, csv_folder=str(csv_dir))
    reloaded_df = load_stop_files(spark, Sources(), run, csv_folder=str(csv_dir))
    assert_matches_sql(reloaded_df, sql.LOAD_STOP_FILES, odd_folder)
    rejected_df = run.table("refused_files").current()
    assert_matches_sql(
        rejected_df.selectExpr("substring_index(file_name, '/', -1) AS file_name"),
        f"SELECT DISTINCT file_name FROM ({sql.STOP_FILE_VIOLATIONS})",
        odd_folder,
    )


def test_rejects_file_with_already_loaded_key(spark, tmp_path, run):
    for name, stop_ids in (("first", [1]), ("second", [1, 2]), ("third", [3])):
        lines = [
            (n, name, n + 1, f"{n},N,{name},Elm,Hall,1,,true,false,false")
            for n in stop_ids
        ]
        loaded_df = load_stop_files(
            spark, write_tables(tmp_path / name, {"stop_file_lines": lines}), run
        )
    assert_rows_equal(
        loaded_df.select("stop_id", "stop_name"), [(1, "first"), (3, "third")]
    )


def test_merge_stop_files_is_idempotent(spark, odd_folder, tmp_path):
    merged_df = merge_stop_files(spark, odd_folder).drop("change")
    merged_df.write.parquet(str(tmp_path / "stops"))
    remerged_df = merge_stop_files(
        spark, Sources(odd_folder, {"stops": str(tmp_path / "stops")})
    )
    assert_rows_equal(
        remerged_df, [(*stop, "unchanged") for stop in collect_sorted_rows(merged_df)]
    )


def test_load_ridership_csv_casts_types_and_validates_header(spark, tmp_path):
    header = "row_no,station_id,stationame,month_beginning,avg_weekday_rides,avg_saturday_rides"
    rows = '\n1,7," Elm, ""old""\\ ",02/30/2024,1.5,,3,9\n'
    sources = Sources(locations={"ridership_files": str(tmp_path)})
    (tmp_path / "good.csv").write_text(
        f"{header},avg_sunday-holiday_rides,monthtotal{rows}"
    )
    assert_rows_equal(
        load_ridership_csv(spark, sources),
        [(1, 7, ' Elm, "old"\\ ', None, 1.5, None, 3.0, 9)],
    )
    (tmp_path / "swapped.csv").write_text(
        f"{header},monthtotal,avg_sunday-holiday_rides{rows}"
    )
    with pytest.raises(Exception, match="swapped.csv"):
        load_ridership_csv(spark, sources)


def test_loading_stop_files_into_database_is_idempotent(spark, odd_folder, database):
    load_stop_files(spark, odd_folder, database=database)
    reloaded_df = load_stop_files(spark, odd_folder, database=database)
    assert_matches_sql(reloaded_df, sql.LOAD_STOP_FILES, odd_folder)


def test_load_table_writes_nothing_on_constraint_violation(spark, database):
    first, second, third, fourth = STOPS[:4]
    rows = [
        first,
        first,
        (second[0], "NE", *second[2:]),
        (*third[:2], None, *third[3:]),
        fourth,
    ]
    with pytest.raises(ConstraintError, match="too_long.*duplicate_key.*required"):
        load_table(
            spark.createDataFrame(rows, SCHEMAS["stops"]),
            database,
            "stops",
            STOP_CONSTRAINTS,
        )
    assert spark.read.jdbc(database, "stops").isEmpty()


def test_poll_table_publishes_only_new_rows(spark, database, run):
    for rows in (STOPS[:3], [], STOPS[3:]):
        load_table(
            spark.createDataFrame(rows, SCHEMAS["stops"]),
            database,
            "stops",
            STOP_CONSTRAINTS,
        )
        log_df = poll_table(
            spark, Sources(locations={"stops": database}), run, topic_prefix="db-"
        )
    expected = [(*stop, 1 if stop in STOPS[:3] else 2) for stop in STOPS]
    assert_rows_equal(decode_stops(log_df, "poll_no"), expected)
    assert {(m.topic, len(json.loads(m.msg_value))) for m in log_df.collect()} == {
        ("db-stops", 10)
    }


def test_poll_table_publishes_no_duplicates_after_failure_before_checkpoint(
    spark, tmp_path, run
):
    poll_table(spark, write_tables(tmp_path, {"stops": STOPS[:5]}), run)
    empty_checkpoint = str(tmp_path / "empty-checkpoint")
    resumed_run = Run(spark, run.output, empty_checkpoint)
    folder = write_tables(tmp_path, {"stops": STOPS[5:]}, part=1)
    poll_table(spark, folder, resumed_run)
    log_df = poll_table(spark, folder, resumed_run)
    assert_rows_equal(
        decode_stops(log_df), collect_sorted_rows(read_table(spark, folder, "stops"))
    )
