"""Folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system rather than HDFS or an object store."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def list_partition_values(
    spark: SparkSession, path: str, partition_col: str
) -> list[str]:
    """List the values of the ``<partition_col>=<value>`` partition folders under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    name_parts = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return [value for name, _, value in name_parts if name == partition_col]


def list_partition_numbers(
    spark: SparkSession, path: str, partition_col: str
) -> list[int]:
    """List the integer partition values of ``partition_col`` under ``path``, in ascending order."""
    return sorted(map(int, list_partition_values(spark, path, partition_col)))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and its parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename the folder ``source`` to ``target``."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder created by this run. Do not use on inputs, outputs or checkpoints."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
