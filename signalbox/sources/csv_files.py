"""Readers for CSV with a header. Quotes are doubled, backslashes are literal, and empty is null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.ordered import SlicedWindow, slice_by_range
from signalbox.operators.payloads import evaluate_once
from signalbox.session import materialize

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_table(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files, failing on any header or row that does not match ``schema``.

    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": multi_line,
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS, **options).csv(path)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with per-file line numbers and a global line ID ordered by file name."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    lines, global_window = slice_by_range(
        materialize(lines), [], ["file_name", "block", "place"]
    )
    file_window = SlicedWindow(["file_name"], ["block", "place"], global_window.slices)
    numbered = file_window.row_number(
        materialize(global_window.row_number(lines, "line_id")), "line_no"
    )
    return numbered.selectExpr(
        "line_id", "file_name", "int(line_no) AS line_no", "line_text"
    )


def split_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse non-header lines into string ``columns``; ``fits`` is true if the field count matches."""
    schema = ", ".join(f"`{name}` string" for name in (*columns, "_misfit"))
    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_misfit"}
    parsed = evaluate_once(
        lines.filter("line_no > 1"), "_row", F.from_csv("line_text", schema, options)
    )
    field_exprs = [f"_row.`{name}`" for name in columns]
    is_valid_expr = "_row._misfit IS NULL AND line_text != '' AS fits"
    return parsed.selectExpr(*lines.columns, *field_exprs, is_valid_expr)
