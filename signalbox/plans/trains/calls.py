"""Train calls and runs, the base datasets for all train reports.

A train is identified by line and train id. A call is an arrival, deduplicated by train and
timestamp. A run links two consecutive in-service calls, provided that the second reports the
first's station as its previous station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.clock import SECOND, elapsed_micros
from signalbox.operators.keyed import first_by_key
from signalbox.operators.ordered import SlicedWindow

TRAIN_KEYS = ("train_id", "line")
TRAIN_WINDOW = SlicedWindow(TRAIN_KEYS, ["ts"])

IN_SERVICE = "in_service"
OUT_OF_SERVICE = "out_of_service"
BROKEN_DOWN = "broken_down"


def platform_side(direction_col: str) -> Column:
    """Return the platform side: ``a`` if the direction is exactly ``a``, otherwise ``b``."""
    return F.expr(f"IF({direction_col} = 'a', 'a', 'b')")


def has_previous_platform() -> Column:
    """Check whether an arrival has a previous platform. Id 0 or an empty direction counts as missing."""
    return F.expr("(prev_station_id != 0 AND prev_direction != '') IS TRUE")


def get_train_calls(arrivals: DataFrame, *columns: str) -> DataFrame:
    """Return the first message per train and ``ts``, with ``seq``, those keys and ``columns``."""
    return first_by_key(
        arrivals.select("seq", "ts", *TRAIN_KEYS, *columns),
        ["ts", *TRAIN_KEYS],
        ["seq"],
    )


def build_train_runs(arrivals: DataFrame) -> DataFrame:
    """Return each run with its stations, timestamps, ``seconds`` and the ``seq`` of its second call."""
    calls = get_train_calls(arrivals, "station_id", "train_status", "prev_station_id")
    calls = calls.withColumn("serving", F.col("train_status") == IN_SERVICE).drop(
        "train_status"
    )
    return (
        TRAIN_WINDOW.neighbours(calls, previous=["ts", "station_id", "serving"])
        .filter(
            "serving AND previous.serving AND prev_station_id = previous.station_id"
        )
        .selectExpr(
            "seq",
            *TRAIN_KEYS,
            "prev_station_id AS from_station_id",
            "station_id AS to_station_id",
            "previous.ts AS start_ts",
            "ts AS end_ts",
        )
        .withColumn("seconds", elapsed_micros("start_ts", "end_ts") / SECOND)
    )
