"""Reports on turnstile entries. All days and hours are in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.functions.clock import (
    MILLISECOND,
    MINUTE,
    elapsed_micros,
    floor_div,
    hour_of_day,
    hour_start,
    to_utc_date,
)
from signalbox.functions.values import finite_or_null
from signalbox.operators.joins import lookup_join, with_lookahead_sum
from signalbox.operators.keyed import latest_by_key, union_feeds, stack, top_n_by_key
from signalbox.operators.ordered import SlicedWindow
from signalbox.plans.board.weather import DEFAULT_WEATHER, latest_value
from signalbox.plans.network.stations import LINES, explode_stops_by_line
from signalbox.plans.ridership.counts import count_hourly_entries
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table


def _count_daily_entries(entries: DataFrame) -> DataFrame:
    valid_entries = entries.filter("station_id IS NOT NULL AND line IS NOT NULL")
    by_day = valid_entries.groupBy(
        to_utc_date("ts").alias("service_day"), "line", "station_id"
    )
    return by_day.agg(F.count("*").alias("entries"))


def ridership_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report entries per day, line and station, with subtotals and a grand total."""
    counts = _count_daily_entries(read_table(spark, data, "turnstile_entries"))
    dimensions = ["service_day", "line", "station_id"]
    measures = [
        F.sum("entries").alias("entries"),
        F.count_distinct("station_id").alias("station_count"),
    ]
    subtotals = counts.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(*measures)
    grain = (
        F.when(F.isnotnull("station_id"), "station")
        .when(F.isnotnull("line"), "line")
        .when(F.isnotnull("service_day"), "day")
        .otherwise("total")
    )
    # Unlike an empty grouping set, a global aggregate returns one row even for empty input.
    report = stack(subtotals, counts.agg(*measures).fillna(0))
    return report.select(grain.alias("grain"), "*")


def busiest_stations_per_day(
    spark: SparkSession, data: DataSource, *, places: int = 10
) -> DataFrame:
    """Rank the busiest stations per line and day, with each one's share of the line's entries."""
    entries = read_table(spark, data, "turnstile_entries").filter(
        F.col("line").isin(*LINES)
    )
    station_keys = ["station_id", "line"]
    line_day_keys = ["service_day", "line"]
    stops = explode_stops_by_line(read_table(spark, data, "stops")).select(
        *station_keys, "stop_id", "station_name"
    )
    station_names = latest_by_key(stops, station_keys, ["stop_id"])
    counts = materialize(
        _count_daily_entries(entries).join(station_names, station_keys)
    )
    totals = counts.groupBy(*line_day_keys).agg(F.sum("entries").alias("total"))
    busiest = top_n_by_key(
        counts, line_day_keys, [F.desc("entries"), "station_id"], places
    )
    return busiest.join(totals, line_day_keys).selectExpr(
        *line_day_keys,
        "place",
        "station_id",
        "station_name",
        "entries",
        "entries / total AS share",
    )


def station_peak_hour(
    spark: SparkSession, data: DataSource, *, minutes: int = 60
) -> DataFrame:
    """Find each station's busiest rolling window of ``minutes``, for gate capacity planning."""
    entries = read_table(spark, data, "turnstile_entries").filter(
        "station_id IS NOT NULL"
    )
    counts_by_ts = entries.groupBy("station_id", "ts").agg(F.count("*").alias("riders"))
    rolling_counts = with_lookahead_sum(
        counts_by_ts, ["station_id"], "ts", "riders", minutes * MINUTE, "ahead"
    )
    return rolling_counts.groupBy("station_id").agg(
        F.min_by("ts", F.struct(-F.col("ahead"), "ts")).alias("peak_start"),
        F.max("ahead").alias("peak_entries"),
        F.sum("riders").alias("total_entries"),
    )


def entry_surges(
    spark: SparkSession, data: DataSource, *, least_entries: int = 20, factor: int = 4
) -> DataFrame:
    """Find station hours with at least ``factor`` times that hour's mean entries on other days."""
    entries = read_table(spark, data, "turnstile_entries").select(
        "seq", "ts", "station_id"
    )
    hourly = materialize(count_hourly_entries(entries.distinct()))
    day_count = hourly.agg(F.count_distinct(to_utc_date("hour_start"))).scalar()
    same_hour_window = Window.partitionBy("station_id", hour_of_day("hour_start"))
    return (
        hourly.filter("station_id IS NOT NULL")
        .withColumn(
            "others", F.sum("entries").over(same_hour_window) - F.col("entries")
        )
        .withColumn("other_days", day_count - 1)
        .filter(F.expr("other_days > 0") & (F.col("entries") >= least_entries))
        .filter(F.col("entries") * F.col("other_days") >= F.col("others") * factor)
        .selectExpr(
            "station_id", "hour_start", "entries", "others / other_days AS usual"
        )
    )


def build_weather_intervals(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Split each hour into intervals of constant weather, from ``since`` to ``until`` (exclusive).

    ``until`` is null for the last interval of each hour. Readings are forward-filled indefinitely.
    """
    boundaries = stack(
        readings.withColumn("temperature", finite_or_null("temperature")),
        hours.selectExpr("hour_start AS ts"),
    )
    boundaries = boundaries.groupBy("ts").agg(
        *(latest_value(field).alias(field) for field in DEFAULT_WEATHER)
    )
    time_window = SlicedWindow([], ["ts"])
    forward_filled = time_window.last_known(
        materialize(boundaries), **{field: field for field in DEFAULT_WEATHER}
    )
    hour_window = Window.partitionBy("hour_start").orderBy("ts")
    return (
        forward_filled.fillna(DEFAULT_WEATHER)
        .withColumn("hour_start", hour_start("ts"))
        .withColumn("until", F.lead("ts").over(hour_window))
        .withColumnRenamed("ts", "since")
    )


def entries_by_weather(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count entries per station by the weather status and 10-degree temperature band at entry time.

    Each entry is joined only to the intervals of its own hour, which avoids sorting the entries.
    """
    entries = read_table(spark, data, "turnstile_entries").withColumn(
        "hour_start", hour_start("ts")
    )
    hours = entries.select("hour_start").distinct()
    band = F.expr("try_cast(try_multiply(floor(double(temperature) / 10), 10) AS int)")
    intervals = build_weather_intervals(
        read_table(spark, data, "weather_readings"), hours
    )
    return (
        lookup_join(
            entries.filter("station_id IS NOT NULL"),
            intervals.withColumn("band", band),
            "hour_start",
        )
        .filter("ts >= since AND (until IS NULL OR ts < until)")
        .groupBy("station_id", "status", "band")
        .agg(F.count("*").alias("entries"))
    )


def approx_delivery_lag(
    spark: SparkSession, data: DataSource, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate hourly delivery lag percentiles for entries and arrivals, in milliseconds.

    Each estimate is an observed lag with a relative rank error of at most 1 / ``accuracy``.
    """
    table_names = ("turnstile_entries", "train_arrivals")
    feeds = {
        name: read_table(spark, data, name).select("ts", "received_at")
        for name in table_names
    }
    lag_ms = floor_div(elapsed_micros("ts", "received_at"), MILLISECOND)
    lags = union_feeds(**feeds).select(
        F.col("kind").alias("feed"),
        hour_start("ts").alias("hour_start"),
        lag_ms.alias("lag"),
    )
    return (
        lags.groupBy("hour_start", "feed")
        .agg(
            F.count("*").alias("messages"),
            F.max("lag").alias("max_ms"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "feed",
            "hour_start",
            "messages",
            "max_ms",
            "at[0] AS p50_ms",
            "at[1] AS p95_ms",
            "at[2] AS p99_ms",
        )
    )
