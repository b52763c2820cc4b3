"""Expected demand: each station's average daily ridership, distributed by a shared hourly curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.clock import (
    timestamp_at_hour,
    day_type,
    explode_hours,
    hour_of_day,
    parse_us_date,
    to_utc_date,
)
from signalbox.functions.values import finite_or_null
from signalbox.operators.joins import lookup_join
from signalbox.operators.keyed import first_by_key
from signalbox.plans.network.stations import LINES
from signalbox.plans.ridership.counts import count_hourly_entries
from signalbox.run import Run
from signalbox.session import materialize, repartition_for_explode
from signalbox.sources.csv_files import read_csv_table
from signalbox.sources.tables import DataSource, Sources, read_table

# Maps each day type to its average daily rides column in `ridership_months`.
AVG_RIDES_COLUMNS = {
    "weekday": "avg_weekday_rides",
    "saturday": "avg_saturday_rides",
    "sunday": "avg_sunday_holiday_rides",
}

# Schema of the monthly CSV files. Column names match the file header.
RIDERSHIP_CSV_SCHEMA = """
    row_no bigint, station_id bigint, stationame string, month_beginning string,
    avg_weekday_rides double, avg_saturday_rides double, `avg_sunday-holiday_rides` double,
    monthtotal bigint"""


def load_ridership_csv(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Load the monthly CSV files from the ``ridership_files`` location into a typed table.

    A month that is not a valid MM/dd/yyyy date is set to null and the row is kept.
    """
    run = run or Run.fresh(spark)
    input_dir = Sources.of(data).locate("ridership_files")
    monthly_ridership = (
        read_csv_table(spark, input_dir, RIDERSHIP_CSV_SCHEMA, multi_line=True)
        .withColumn("month_beginning", parse_us_date("month_beginning"))
        .withColumnsRenamed(
            {
                "stationame": "station_name",
                "avg_sunday-holiday_rides": AVG_RIDES_COLUMNS["sunday"],
            }
        )
    )
    return run.table("ridership_months").add(monthly_ridership)


def build_ridership_profiles(
    stops: DataFrame, monthly_ridership: DataFrame
) -> DataFrame:
    """Return each station with a ``rides`` map (day type to daily rides) and its source ``row_no``.

    Only the station's first row in ``monthly_ridership`` is used. Values are rounded half to even.
    """
    averages = monthly_ridership.select(
        "station_id", "row_no", *AVG_RIDES_COLUMNS.values()
    )
    first_rows = first_by_key(averages, ["station_id"], ["row_no"])
    rides = F.map_from_arrays(
        F.lit(list(AVG_RIDES_COLUMNS)),
        F.array(*(F.rint(finite_or_null(name)) for name in AVG_RIDES_COLUMNS.values())),
    )
    stations = (
        stops.select("station_id").distinct().join(first_rows, "station_id", "left")
    )
    return stations.select("station_id", "row_no", rides.alias("rides"))


def _read_ridership_profiles(spark: SparkSession, data: DataSource) -> DataFrame:
    return build_ridership_profiles(
        read_table(spark, data, "stops"), read_table(spark, data, "ridership_months")
    )


def _read_demand_curve(spark: SparkSession, data: DataSource) -> Column:
    """Return the curve as an hour-to-ratio map. Hours are unique, so it has at most 24 entries."""
    curve = read_table(spark, data, "ridership_curve").filter(
        "hour_of_day BETWEEN 0 AND 23"
    )
    map_entry = F.struct(F.col("hour_of_day").cast("int"), "ridership_ratio")
    return curve.agg(F.map_from_entries(F.collect_list(map_entry))).scalar()


def _floor_non_negative(value: Column) -> Column:
    return F.when(value < 0, 0).otherwise(F.floor(value))


def ridership_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the average weekday, Saturday and Sunday ridership of every station."""
    return _read_ridership_profiles(spark, data).selectExpr(
        "station_id",
        "row_no",
        *(
            f"try_cast(rides['{day}'] AS bigint) AS {day}_rides"
            for day in AVG_RIDES_COLUMNS
        ),
    )


def expected_entries(
    spark: SparkSession,
    data: DataSource,
    *,
    steps_per_hour: int = 12,
    weekday_only: bool = False,
) -> DataFrame:
    """Compute expected hourly and per-step entries for each station, day type and hour.

    The curve is not normalized, so its ratios may not sum to one. With ``weekday_only``, weekday
    ridership is used for every day type.
    """
    station_hours = (
        repartition_for_explode(_read_ridership_profiles(spark, data), "station_id")
        .withColumn("curve", _read_demand_curve(spark, data))
        .withColumn("day_type", F.explode(F.lit(list(AVG_RIDES_COLUMNS))))
        .select("*", F.explode("curve").alias("hour_of_day", "ratio"))
    )
    daily_rides = F.col("rides")["weekday" if weekday_only else F.col("day_type")]
    hourly_rides = daily_rides * finite_or_null("ratio")
    return station_hours.select(
        "station_id",
        "day_type",
        "hour_of_day",
        daily_rides.try_cast("bigint").alias("daily_rides"),
        _floor_non_negative(hourly_rides).alias("hour_entries"),
        _floor_non_negative(hourly_rides / steps_per_hour).alias("step_entries"),
    )


def expected_gate_counts(
    spark: SparkSession, data: DataSource, *, steps_per_hour: int = 12
) -> DataFrame:
    """Compare each gate reading with the expected entries for its step, to detect faulty gates."""
    readings = read_table(spark, data, "gate_counts").select(
        "seq", "ts", "station_id", "riders"
    )
    valid_readings = readings.filter("station_id IS NOT NULL").distinct()
    hourly_rides = F.col("rides")[day_type(to_utc_date("ts"))] * finite_or_null(
        F.col("curve")[hour_of_day("ts")]
    )
    return (
        lookup_join(
            valid_readings, _read_ridership_profiles(spark, data), "station_id", "left"
        )
        .withColumn("curve", _read_demand_curve(spark, data))
        .withColumn("expected", _floor_non_negative(hourly_rides / steps_per_hour))
        .selectExpr(*readings.columns, "expected", "riders - expected AS excess")
    )


def actual_vs_expected_entries(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare actual and expected entries per station for every hour of each day in the data."""
    hourly = materialize(
        count_hourly_entries(read_table(spark, data, "turnstile_entries"))
    )
    days = hourly.agg(F.collect_set(to_utc_date("hour_start"))).scalar()
    expected = F.col("rides")[day_type("day")] * finite_or_null(
        F.expr("curve[hour_of_day]")
    )
    return (
        repartition_for_explode(_read_ridership_profiles(spark, data), "station_id")
        .withColumns({"days": days, "curve": _read_demand_curve(spark, data)})
        .withColumn("day", F.explode("days"))
        .select("*", explode_hours())
        .select(
            "station_id",
            timestamp_at_hour("day", "hour_of_day").alias("hour_start"),
            expected.alias("expected"),
        )
        .join(hourly, ["station_id", "hour_start"], "left")
        .withColumn("actual", F.expr("nvl(entries, 0)"))
        .selectExpr(
            "station_id",
            "hour_start",
            "actual",
            "expected",
            "actual - expected AS excess",
        )
    )


def refit_demand_curve(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fit the hourly curve per line and day type, and return it alongside the reference curve."""
    entries = read_table(spark, data, "turnstile_entries").filter(
        F.col("line").isin(*LINES)
    )
    curve_keys = ["line", "day_type"]
    counts = entries.groupBy(
        "line",
        day_type(to_utc_date("ts")).alias("day_type"),
        hour_of_day("ts").alias("hour"),
    ).count()
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    return (
        counts.groupBy(*curve_keys)
        .agg(counts_by_hour.alias("by_hour"), F.sum("count").alias("total"))
        .select("*", explode_hours())
        .withColumn("entries", F.expr("nvl(by_hour[hour_of_day], 0)"))
        .withColumn("filed", _read_demand_curve(spark, data))
        .selectExpr(
            *curve_keys,
            "hour_of_day",
            "entries",
            "entries / total AS fitted_ratio",
            "filed[hour_of_day] AS filed_ratio",
        )
    )
