"""Helpers for string, binary and numeric columns. None of them raises on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def to_lower_hex(data: Column | str) -> Column:
    """Encode bytes as a lowercase hexadecimal string."""
    return F.lower(F.hex(data))


def try_decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def base64_text(encoded: Column | str) -> Column:
    """Decode padded base64 to a string, returning null for invalid base64 or invalid UTF-8."""
    encoded = as_column(encoded)
    is_base64 = (F.octet_length(encoded) % 4 == 0) & encoded.rlike(
        r"\A[A-Za-z0-9+/]*={0,2}\z"
    )
    return try_decode_utf8(F.when(is_base64, F.unbase64(encoded)))


def strict_cast(text: Column | str, data_type: str) -> Column:
    """Cast a string to an integer or boolean; return null where a plain cast would trim or coerce."""
    patterns = {
        "bigint": r"[+-]?[0-9]+",
        "int": r"[+-]?[0-9]+",
        "boolean": r"(?i:true|false)",
    }
    text = as_column(text)
    return F.when(text.rlike(rf"\A{patterns[data_type]}\z"), text.try_cast(data_type))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string so that spelling variants match."""
    return F.lower(F.trim(text))


def slug(name: Column | str) -> Column:
    """A name as part of a topic: ``D'Arcy/Mill-End Rd`` gives ``darcy_and_mill_end_rd``."""
    return F.translate(
        F.replace(F.lower(name), F.lit("/"), F.lit("_and_")), " -'", "__"
    )
