"""Helpers for building small test corpora. All texts, names and identifiers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key entry spans size score language host declared key_hash filter_block origin row leak "
    "class_id group block vote weight a.b"
).split()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return table(spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA)


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
