"""Current weather for the board header."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.run import Run
from signalbox.sources.tables import DataSource, stream_table
from signalbox.streaming.sinks import await_streams, upsert_to_table

# Each default applies until a reading provides a value for that field.
DEFAULT_WEATHER = {"temperature": 70, "status": "sunny"}


def latest_value(field: str) -> Column:
    """Return an aggregate expression for the latest non-null value of ``field`` by ``seq``."""
    return F.max_by(field, F.when(F.isnotnull(field), F.col("seq")))


def get_current_weather(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest value of each field independently, so nulls never overwrite older values."""
    return readings.groupBy(*keys).agg(*_coalesce_with_defaults(latest_value))


def _coalesce_with_defaults(agg_func: Callable[[str], Column]) -> list[Column]:
    temperature, status = (
        F.coalesce(agg_func(field), F.lit(default))
        for field, default in DEFAULT_WEATHER.items()
    )
    return [temperature.cast("float").alias("temperature"), status.alias("status")]


def current_weather_stream(
    spark: SparkSession, data: DataSource, run: Run | None = None
) -> DataFrame:
    """Track the current temperature and status. Returns exactly one row, even with no readings."""
    weather = get_current_weather(stream_table(spark, data, "weather_readings"))
    stored = await_streams(
        upsert_to_table(weather, run or Run.fresh(spark), "weather", keys=[])
    )
    return stored.agg(*_coalesce_with_defaults(F.first))
