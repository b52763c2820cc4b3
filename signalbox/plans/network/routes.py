"""Station order along each line, and checks of observed train movements against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.graph import connected_components
from signalbox.operators.keyed import first_by_key
from signalbox.operators.ordered import SlicedWindow, slice_by_range
from signalbox.plans.network.stations import explode_stops_by_line
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table

# Stops with a null stop_order sort last within their line.
ROUTE_ORDER = ("unordered", "stop_order")


def deduplicate_line_stations(
    stops: DataFrame, key_col: str = "station_id"
) -> DataFrame:
    """Deduplicate stops by line and ``key_col``, keeping the first in route order."""
    line_stops = explode_stops_by_line(stops).selectExpr(
        "line",
        "station_id",
        "station_name",
        "stop_order",
        "stop_id",
        "stop_order IS NULL AS unordered",
    )
    return first_by_key(line_stops, [key_col, "line"], [*ROUTE_ORDER, "stop_id"])


def _build_routes(stops: DataFrame) -> tuple[DataFrame, SlicedWindow]:
    """Return each line's stations with their ``route_position``, and the window that orders them."""
    stations = deduplicate_line_stations(stops)
    stations, line_window = slice_by_range(
        stations, ["line"], [*ROUTE_ORDER, "station_id"]
    )
    return line_window.row_number(stations, "route_position", start=0), line_window


def line_topology(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each station's position on its line and its neighbours in both directions."""
    routes, line_window = _build_routes(read_table(spark, data, "stops"))
    return line_window.neighbours(
        routes, previous=["station_id"], following=["station_id"]
    ).selectExpr(
        "line",
        "station_id",
        "station_name",
        "stop_order",
        "route_position",
        "previous.station_id AS neighbour_a",
        "following.station_id AS neighbour_b",
    )


def line_stations_by_name(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build each line's route keyed by station name.

    Misspellings produce separate rows, and different stations with the same name are merged.
    """
    stops = read_table(spark, data, "stops")
    counts = (
        explode_stops_by_line(stops)
        .groupBy("station_name", "line")
        .agg(
            F.count("*").alias("stop_count"),
            F.count_distinct("station_id").alias("id_count"),
        )
    )
    stations = deduplicate_line_stations(stops, "station_name").join(
        counts, ["station_name", "line"]
    )
    stations, line_window = slice_by_range(
        stations, ["line"], [*ROUTE_ORDER, "stop_id"]
    )
    return line_window.row_number(stations, "route_position", start=0).select(
        "line",
        "station_name",
        "station_id",
        "stop_order",
        "route_position",
        "stop_count",
        "id_count",
    )


def off_route_hops(spark: SparkSession, data: DataSource) -> DataFrame:
    """List the reported train movements that skip stations or leave their line."""
    routes, _ = _build_routes(read_table(spark, data, "stops"))
    positions = materialize(routes.select("line", "station_id", "route_position"))
    hops = (
        read_table(spark, data, "train_arrivals")
        .filter("prev_station_id != 0 AND prev_station_id != station_id")
        .groupBy("line", "prev_station_id", "station_id")
        .agg(F.count_distinct("seq").alias("hops"))
    )
    skipped = F.abs(F.col("reached") - F.col("left")) - 1
    return (
        hops.join(
            positions.toDF("line", "prev_station_id", "left"),
            ["line", "prev_station_id"],
            "left",
        )
        .join(
            positions.toDF("line", "station_id", "reached"),
            ["line", "station_id"],
            "left",
        )
        .filter(~skipped.eqNullSafe(0))
        .select(
            *hops.columns,
            F.when(skipped.isNull(), "off_line").otherwise("skip").alias("reason"),
            skipped.alias("skipped"),
        )
    )


def network_components(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group all stations into connected components, using observed train movements as edges."""
    arrivals = read_table(spark, data, "train_arrivals")
    edges = materialize(
        arrivals.selectExpr(
            "nullif(prev_station_id, 0) AS source", "station_id AS target"
        ).distinct()
    )
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).dropna()
    stations = endpoints.union(
        read_table(spark, data, "stops").select("station_id")
    ).distinct()
    return connected_components(stations, edges).toDF(
        "station_id", "component_id", "component_size"
    )
