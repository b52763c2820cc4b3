"""Validate, load and merge incoming CSV files of stops.

The jobs read the files from the table ``stop_file_lines``, or from ``csv_folder`` if it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.constraints import (
    Constraints,
    validate_fields,
    validate_unique_key,
    make_violation,
)
from signalbox.operators.keyed import latest_by_key
from signalbox.run import Run
from signalbox.session import materialize
from signalbox.sources.csv_files import read_file_lines, split_fields
from signalbox.sources.jdbc import load_table, read_incremental
from signalbox.sources.tables import SCHEMAS, DataSource, get_column_names, read_table

STOP_COLUMNS = get_column_names("stops")
STOP_CONSTRAINTS = Constraints(
    SCHEMAS["stops"],
    key="stop_id",
    optional=["stop_order"],
    max_lengths={
        "direction_id": 1,
        "stop_name": 70,
        "station_name": 70,
        "station_descriptive_name": 200,
    },
)


def parse_stop_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed stop columns and its field-level ``violations``.

    A line with the wrong number of fields gets only a ``field_count`` violation and a null key.
    """
    validated = validate_fields(split_fields(lines, STOP_COLUMNS), STOP_CONSTRAINTS)
    has_valid_field_count = F.col("fits")
    field_count_violation = F.array(make_violation("*", "field_count"))
    return validated.withColumns(
        {
            "violations": F.when(has_valid_field_count, F.col("violations")).otherwise(
                field_count_violation
            ),
            "stop_id": F.when(has_valid_field_count, F.col("stop_id")),
        }
    ).drop("fits")


def _read_stop_lines(
    spark: SparkSession, data: DataSource, csv_folder: str | None
) -> DataFrame:
    if csv_folder:
        return materialize(parse_stop_lines(read_file_lines(spark, csv_folder)))
    return materialize(parse_stop_lines(read_table(spark, data, "stop_file_lines")))


def stop_file_violations(
    spark: SparkSession, data: DataSource, *, csv_folder: str | None = None
) -> DataFrame:
    """List every constraint violation that causes a stop file to be rejected, by line and column."""
    lines = validate_unique_key(_read_stop_lines(spark, data, csv_folder), "stop_id")
    return lines.select("line_id", F.inline("violations"), "file_name", "line_no")


def load_stop_files(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    csv_folder: str | None = None,
    database: str | None = None,
    table: str = "stops",
) -> DataFrame:
    """Load stop files into a constrained table, rejecting any file that has an invalid row.

    The target is an output table, or an existing table at the JDBC URL ``database``. Rejected files
    are reported in the table ``refused_files``. Rows already in the target are skipped, so the load
    is idempotent. A different row with an existing key is a duplicate key violation.
    """
    run = run or Run.fresh(spark)
    target = run.table(table, SCHEMAS["stops"])

    def read_target() -> DataFrame:
        if database:
            return read_incremental(spark, database, table, "stop_id").to(target.schema)
        return target.read()

    lines = _read_stop_lines(spark, data, csv_folder)
    existing = read_target()
    stop_struct = F.struct(*STOP_COLUMNS)
    matched = lines.join(
        existing.select("stop_id", stop_struct.alias("held")), "stop_id"
    )
    validated = validate_unique_key(
        lines, "stop_id", taken=matched.filter(stop_struct != F.col("held"))
    )
    rejected_files = run.table("refused_files").add(
        validated.filter("size(violations) > 0")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("invalid_rows"),
            F.min("line_no").alias("first_line_no"),
            F.min_by("violations", "line_no").alias("first_violations"),
        )
    )
    accepted = lines.join(rejected_files, "file_name", "left_anti").select(
        *STOP_COLUMNS
    )
    new_stops = accepted.join(existing, "stop_id", "left_anti")
    if database:
        load_table(new_stops, database, table, STOP_CONSTRAINTS)
    else:
        target.add(new_stops)
    return read_target()


def merge_stops(stops: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one row per stop) and record each stop's change type in ``change``."""
    old, new = (
        df.select("stop_id", F.struct(*STOP_COLUMNS).alias(name))
        for name, df in (("old", stops), ("new", updates))
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    merged = old.join(new, "stop_id", "full").withColumn(
        "stop", F.coalesce("new", "old")
    )
    return merged.select("stop.*", change_type.alias("change"))


def merge_stop_files(
    spark: SparkSession,
    data: DataSource,
    run: Run | None = None,
    *,
    csv_folder: str | None = None,
) -> DataFrame:
    """Upsert the valid rows of stop files into a copy of the stops table and mark what changed.

    Invalid lines are quarantined individually. Valid lines are deduplicated by ``stop_id``, keeping
    the last one.
    """
    run = run or Run.fresh(spark)
    lines = _read_stop_lines(spark, data, csv_folder)
    run.table("quarantined_lines").add(
        lines.filter("size(violations) > 0").drop(*STOP_COLUMNS)
    )
    valid_lines = lines.filter("size(violations) = 0").select("line_id", *STOP_COLUMNS)
    updates = latest_by_key(valid_lines, ["stop_id"], ["line_id"])
    return run.table("merged_stops").add(
        merge_stops(read_table(spark, data, "stops"), updates)
    )
