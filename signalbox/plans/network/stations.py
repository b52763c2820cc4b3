"""Derive stations from stops. A stop is one platform, with a flag for each line that serves it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.joins import lookup_join
from signalbox.operators.keyed import latest_by_key, union_feeds
from signalbox.plans.topics.feeds import STATIONS
from signalbox.run import Run
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table, stream_table
from signalbox.streaming.sinks import (
    RunningStream,
    await_streams,
    upsert_to_table,
    write_changelog,
)

# Lines in order of precedence when a stop has several flags set.
LINES = ("red", "blue", "green")


def first_line(lines: Sequence[str] = LINES) -> Column:
    """Return the first line whose flag is true, or an empty string if there is none."""
    return F.coalesce(*(F.when(F.col(line), line) for line in lines), F.lit(""))


def classify_stops(stops: DataFrame, lines: Sequence[str] = LINES) -> DataFrame:
    """Convert each stop to a station change on its `first_line`, using ``stop_id`` as ``seq``."""
    line = first_line(lines).alias("line")
    return stops.select(
        F.col("stop_id").alias("seq"), "station_id", "station_name", "stop_order", line
    )


def explode_stops_by_line(stops: DataFrame, lines: Sequence[str] = LINES) -> DataFrame:
    """Explode each stop into one row per ``line`` whose flag is true."""
    exploded_line = F.explode(F.array(*(F.when(F.col(line), line) for line in lines)))
    return stops.select(exploded_line.alias("line"), "*").filter("line IS NOT NULL")


def line_roster(station_changes: DataFrame, lines: Sequence[str] = LINES) -> DataFrame:
    """Return the latest name and stop order of each station for every line it has ever been on."""
    changes = station_changes.filter(F.col("line").isin(*lines))
    changes = changes.select("line", "station_id", "station_name", "stop_order", "seq")
    return latest_by_key(changes, ["station_id", "line"], ["seq"]).drop("seq")


def start_station_table(stops: DataFrame, run: Run) -> RunningStream:
    """Upsert a stream of stops by station and publish each change to the station topic."""
    stations = latest_by_key(classify_stops(stops), ["station_id"], ["seq"])
    return _publish_station_changes(stations, run, "station_id")


def _publish_station_changes(
    stations: DataFrame, run: Run, key: Column | str
) -> RunningStream:
    fields = {
        "station_id": "station_id",
        "station_name": "station_name",
        "order": "stop_order",
        "line": "line",
    }
    return write_changelog(stations, run, STATIONS.topic, key, fields)


def station_table_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Maintain one row per station, from its highest ``stop_id``, and publish the changelog.

    Returns the table rebuilt by replaying the changelog. A transfer station has only one of its
    lines here; `line_roster_stream` keeps them all.
    """
    changelog = await_streams(
        start_station_table(stream_table(spark, data, "stops"), run or Run.fresh(spark))
    )
    stations = STATIONS.replay(changelog)
    return stations.selectExpr(
        "station_id", "station_name", "`order` AS stop_order", "line"
    )


def line_roster_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Maintain one row per line and station, so transfer stations appear on all of their lines."""
    roster = line_roster(classify_stops(stream_table(spark, data, "stops")))
    run = run or Run.fresh(spark)
    return await_streams(
        upsert_to_table(roster, run, "line_roster", ["line", "station_id"])
    )


def publish_line_roster(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Publish each station once per line, so a board built from topics keeps transfer stations.

    Returns the roster rebuilt by replaying the station topic.
    """
    roster = line_roster(classify_stops(stream_table(spark, data, "stops")))
    changelog = await_streams(
        _publish_station_changes(
            roster, run or Run.fresh(spark), F.concat_ws("/", "line", "station_id")
        )
    )
    stations = STATIONS.replay(changelog)
    return stations.selectExpr(
        "line", "station_id", "station_name", "`order` AS stop_order"
    )


def stops_by_line(spark: SparkSession, data: DataSource) -> DataFrame:
    """List each stop under every line it serves, with the `first_line` the station table uses."""
    return explode_stops_by_line(read_table(spark, data, "stops")).select(
        "line",
        "stop_id",
        "station_id",
        "station_name",
        "stop_order",
        first_line().alias("first_line"),
    )


def station_reference_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Audit station references in all feeds for unknown or unused IDs and misspelled or shared names."""
    station_cols = ("station_id", "station_name")
    feeds = {
        "stop_rows": read_table(spark, data, "stops").select(*station_cols),
        "entry_rows": read_table(spark, data, "turnstile_entries").select(
            *station_cols
        ),
        "arrival_rows": read_table(spark, data, "train_arrivals").select("station_id"),
        "ridership_rows": read_table(spark, data, "ridership_months").select(
            "station_id"
        ),
    }
    reference_counts = materialize(
        union_feeds(**feeds)
        .filter("station_id IS NOT NULL")
        .groupBy(*station_cols)
        .agg(*(F.count_if(F.col("kind") == feed).alias(feed) for feed in feeds))
    )
    ids_per_name = (
        reference_counts.filter("stop_rows > 0").groupBy("station_name").count()
    )
    shared_names = ids_per_name.filter("count > 1").selectExpr(
        "station_name", "true AS shared"
    )
    return (
        lookup_join(reference_counts, shared_names, "station_name", "left")
        .groupBy("station_id")
        .agg(
            *(F.sum(feed).alias(feed) for feed in feeds),
            F.expr("count_if(stop_rows > 0) AS spellings"),
            F.expr("bool_or(stop_rows > 0 AND shared IS TRUE) AS has_namesake"),
            F.sum(
                F.expr("IF(stop_rows = 0 AND station_name IS NOT NULL, entry_rows, 0)")
            ).alias("misnamed_entries"),
        )
    )
