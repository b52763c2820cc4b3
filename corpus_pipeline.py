"""A five-stage pipeline that turns raw documents into training blocks.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last preserve the input columns.
Null, empty, long and duplicate rows are handled as documented by each stage's operator, and empty
input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.bloom import BloomFilteredTable
from signalbox.llm.columns import document_key
from signalbox.llm.decontamination import drop_contaminated
from signalbox.llm.jaccard_join import deduplicate_by_jaccard
from signalbox.llm.jobs import build_language_inputs, read_corpus, plan_weighted_mix
from signalbox.llm.language import fit_trigram_model, identify_languages
from signalbox.llm.personal_data import mask_personal_data
from signalbox.session import materialize_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null and empty ones.

    The model is trained on the ``lang`` column. If that column is entirely null, all rows are kept.
    """
    model = fit_trigram_model(docs)
    if not model.languages:
        return docs
    inputs_df = build_language_inputs(docs, document_key().alias("key"))
    predictions_df = identify_languages(inputs_df, model, ["key"])
    rejected_keys = BloomFilteredTable(
        predictions_df.filter("NOT accepted").select("key").distinct()
    )
    return rejected_keys.without(docs, document_key())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return deduplicate_by_jaccard(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholder tags and recompute ``n_chars``, keeping all rows."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training blocks of the weighted mix, each with its text and ``doc_ids``."""
    return plan_weighted_mix(docs).blocks()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_identifiers),
    ("source_mix", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the `STAGES` on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
