"""Spark session configuration and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from signalbox.sources import folders

# These settings only improve performance or output readability; results never depend on them.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_materialized_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def build_session(
    app_name: str = "signalbox", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    conf = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one process and disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot choose it."""
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors, as set by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalbox-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, grouped by application ID for easy cleanup."""
    path = f"{get_shared_folder(spark)}/signalbox/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    _materialized_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths this thread got from `new_scratch_path` within the scope.

    A job's result may still read from those paths, so write or collect it before exiting.
    """
    scratch_paths: list[str] = []
    token = _materialized_paths.set(scratch_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in scratch_paths:
            folders.remove_scratch_folder(spark, path)


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all tasks before its rows are exploded."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    The copy survives executor loss, is computed once however many branches read it, allows column
    pruning in each branch, and gives the planner size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables that it wrote."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
