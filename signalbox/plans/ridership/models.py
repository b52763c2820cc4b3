"""Demand models. Each aggregates entries to counts per station and hour before fitting."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.functions.clock import (
    timestamp_at_hour,
    explode_hours,
    hour_of_day,
    hour_start,
    is_weekend,
    to_utc_date,
)
from signalbox.functions.values import finite_or_null
from signalbox.operators.keyed import latest_by_key
from signalbox.plans.ridership.counts import count_hourly_entries
from signalbox.session import materialize
from signalbox.sources.tables import DataSource, read_table

# Pseudo-count for the network-wide hourly prior, which smooths the curves of low-volume stations.
PRIOR_RIDERS = 30

# Regressors are treated as collinear if their squared correlation is within this tolerance of one.
COLLINEARITY_TOLERANCE = 1e-12


def _sum_into_hourly_arrays(
    counts: DataFrame, keys: list[str], *value_cols: str
) -> DataFrame:
    """Sum each of ``value_cols`` per key into a 24-element array indexed by ``hour``."""
    by_hour = counts.groupBy(*keys, "hour").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    map_sql = "map_from_entries(collect_list(struct(hour, {0}))) AS {0}"
    array_sql = "transform(sequence(0, 23), hour -> nvl({0}[hour], 0)) AS {0}"
    hourly_maps = by_hour.groupBy(*keys).agg(
        *(F.expr(map_sql.format(name)) for name in value_cols)
    )
    return hourly_maps.selectExpr(*keys, *map(array_sql.format, value_cols))


def _array_sum_sql(array_col: str) -> str:
    return f"aggregate({array_col}, 0L, (total, count) -> total + count)"


def _poisson_median(mean: Column) -> Column:
    """Approximate the median of a Poisson distribution with the standard closed-form formula."""
    return F.greatest(F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean)), F.lit(0))


def forecast_station_entries(spark: SparkSession, data: DataSource) -> DataFrame:
    """Forecast each station's hourly entries for the last day, training on the preceding days.

    A station's mean ridership on days of the same type (weekday or weekend) is distributed over its
    own hourly curve, shrunk toward the network-wide curve. The forecast is the median of a Poisson
    distribution with that mean, which minimizes the expected absolute error.
    """
    entries = read_table(spark, data, "turnstile_entries").filter(
        "station_id IS NOT NULL"
    )
    hourly = materialize(
        count_hourly_entries(entries).withColumns(
            {"day": to_utc_date("hour_start"), "hour": hour_of_day("hour_start")}
        )
    )
    *train_days, test_day = sorted(hourly.agg(F.collect_set("day")).first()[0]) or [
        None
    ]
    similar_days = [
        day for day in train_days if (day.weekday() < 5) == (test_day.weekday() < 5)
    ] or train_days
    day_col = F.col("day")
    test_day_col = F.lit(test_day).cast("date")
    counts = hourly.withColumns(
        {
            "before": F.when(day_col < test_day_col, F.col("entries")),
            "alike": F.when(day_col.isin(similar_days), F.col("entries")),
            "actual": F.when(day_col == test_day_col, F.col("entries")),
        }
    )
    station_hours = (
        _sum_into_hourly_arrays(counts, ["station_id"], "before", "alike", "actual")
        .filter("array_max(before) > 0")
        .withColumn("network", _sum_into_hourly_arrays(counts, [], "alike").scalar())
        .selectExpr(
            "*",
            f"{_array_sum_sql('alike')} AS riders",
            f"{_array_sum_sql('network')} AS all_riders",
        )
        .select("*", explode_hours())
    )
    prior = F.expr("network[hour_of_day] / all_riders") * PRIOR_RIDERS
    share = (F.expr("alike[hour_of_day]") + prior) / (F.col("riders") + PRIOR_RIDERS)
    mean = share * F.col("riders") / max(len(similar_days), 1)
    return station_hours.select(
        "station_id",
        timestamp_at_hour(test_day_col, "hour_of_day").alias("hour_start"),
        F.expr("actual[hour_of_day] AS actual"),
        _poisson_median(mean).cast("double").alias("predicted"),
    )


def cluster_stations_by_demand(
    spark: SparkSession,
    data: DataSource,
    *,
    clusters: int = 4,
    least_entries: int = 50,
    starts: int = 2,
) -> DataFrame:
    """Cluster stations by their normalized hourly weekday demand using k-means.

    K-means can converge to a poor local optimum, so it is run with ``starts`` different seeds and
    the lowest-cost model is kept.
    """
    entries = read_table(spark, data, "turnstile_entries").filter(
        "station_id IS NOT NULL"
    )
    weekday_entries = entries.filter(~is_weekend(to_utc_date("ts"))).select(
        "station_id", hour_of_day("ts").alias("hour"), F.lit(1).alias("riders")
    )
    profiles = materialize(
        _sum_into_hourly_arrays(weekday_entries, ["station_id"], "riders")
        .withColumn("entries", F.expr(_array_sum_sql("riders")))
        .filter(F.col("entries") >= least_entries)
        .selectExpr(
            "station_id",
            "entries",
            "int(array_position(riders, array_max(riders)) - 1) AS peak_hour",
            "transform(riders, count -> count / entries) AS shares",
        )
    )
    if profiles.count() < 2:
        return profiles.drop("shares").withColumn("cluster_no", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("shares"))
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(k=clusters, solver="row", predictionCol="cluster_no")
    models = [kmeans.fit(features, {kmeans.seed: seed}) for seed in range(starts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("shares", "features")


def weather_demand_model(spark: SparkSession, data: DataSource) -> DataFrame:
    """Regress each station's hourly entries on temperature and precipitation.

    Uses least squares with a fixed effect for each weekday and weekend hour. Demeaning the weather
    variables within those groups absorbs the fixed effects (Frisch-Waugh-Lovell), leaving two
    normal equations whose matrix is shared by all stations. Each station then needs only two sums,
    to which hours without entries contribute nothing.
    """
    readings = read_table(spark, data, "weather_readings").withColumn(
        "hour_start", hour_start("ts")
    )
    valid_readings = readings.filter(
        F.isnotnull("status") & finite_or_null("temperature").isNotNull()
    )
    fixed_effect_window = Window.partitionBy(
        hour_of_day("hour_start"), is_weekend(to_utc_date("hour_start"))
    )
    temperature = F.col("temperature").cast("double")
    is_wet = (F.col("status") == "precipitation").cast("int")
    demeaned_weather = materialize(
        latest_by_key(valid_readings, ["hour_start"], ["ts", "seq"]).select(
            "hour_start",
            (temperature - F.avg(temperature).over(fixed_effect_window)).alias("warm"),
            (is_wet - F.avg(is_wet).over(fixed_effect_window)).alias("wet"),
        )
    )
    moments = ["count(*)", "sum(warm * warm)", "sum(warm * wet)", "sum(wet * wet)"]
    hour_count, sum_temp_sq, sum_temp_wet, sum_wet_sq = (
        demeaned_weather.selectExpr(*moments).fillna(0).first()
    )
    determinant = sum_temp_sq * sum_wet_sq - sum_temp_wet**2
    divisor = F.lit(
        determinant
        if determinant > COLLINEARITY_TOLERANCE * sum_temp_sq * sum_wet_sq
        else None
    )

    entries = read_table(spark, data, "turnstile_entries").filter(
        "station_id IS NOT NULL"
    )
    sum_entries_temp, sum_entries_wet = (
        F.expr(f"nvl(sum(entries * {name}), 0)") for name in ("warm", "wet")
    )
    return (
        count_hourly_entries(entries)
        .join(demeaned_weather, "hour_start", "left")
        .groupBy("station_id")
        .agg(
            F.lit(hour_count).cast("bigint").alias("hour_count"),
            (
                (sum_entries_temp * sum_wet_sq - sum_entries_wet * sum_temp_wet)
                / divisor
            ).alias("per_degree"),
            (
                (sum_entries_wet * sum_temp_sq - sum_entries_temp * sum_temp_wet)
                / divisor
            ).alias("wet_effect"),
        )
    )
