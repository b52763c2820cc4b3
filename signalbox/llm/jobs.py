"""Table-level jobs that run the corpus operators with production settings.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.cross_entropy import cross_entropy_difference
from signalbox.llm.decontamination import find_contamination
from signalbox.llm.inner_products import quantize_embeddings, top_inner_products
from signalbox.llm.jaccard_join import cluster_near_duplicates
from signalbox.llm.language import (
    extract_declared_language,
    fit_trigram_model,
    identify_languages,
)
from signalbox.llm.main_text import extract_main_text
from signalbox.llm.mixing import Mix, Recipe, plan_mix
from signalbox.llm.personal_data import LEARNED_KIND, SEED_KINDS, find_personal_data
from signalbox.llm.quality import fit_quality_model, score_quality
from signalbox.llm.url_filter import Rule, classify_urls, url_host
from signalbox.operators.keyed import stack
from signalbox.sources.tables import DataSource, Sources

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_RECIPE = Recipe(volume=1.5, max_passes=2)
QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3
VECTOR_SCALE = 1024
QUERY_SAMPLE_INTERVAL = 100
NUM_NEIGHBORS = 10

# Matches HTML comments, scripts, styles, tags and character references.
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(-->|\z)|<(script|style)\b.*?(</\2\s*>|\z)|<[^<>]*+>|&#?\w++;"
)


def read_corpus(spark: SparkSession, data: DataSource, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(*Sources.of(data).locate(table_name).split(";"))


def cross_entropy_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality set and the corpus."""
    positive_labels = read_corpus(spark, data, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_corpus(spark, data, "documents"), positive_labels
    )


def url_verdicts(
    spark: SparkSession, data: DataSource, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using `URL_RULES` and a blocklist (default: the blocklist table)."""
    blocklist = (
        read_corpus(spark, data, "blocklist") if blocklist is None else blocklist
    )
    return classify_urls(read_corpus(spark, data, "pages"), blocklist, URL_RULES)


def personal_data_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report each document's PII counts by kind and its PII spans, including learned spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans.kind", lambda span_kind: span_kind == kind)).cast(
            "long"
        )

    seed_spans = F.filter("spans", lambda span: span["kind"] != LEARNED_KIND)
    return find_personal_data(read_corpus(spark, data, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_KINDS),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus(spark, data, "pages"))


def build_language_inputs(docs: DataFrame, key: Column | str) -> DataFrame:
    """Build language identification inputs, with a null ``declared`` and ``source`` as the host."""
    null_declared = F.lit(None).cast("string").alias("declared")
    return docs.select(key, "text", null_declared, F.col("source").alias("host"))


def corpus_languages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Identify the language of every document (by doc_id) and of every page (by page_id)."""
    docs = read_corpus(spark, data, "documents")
    pages = read_corpus(spark, data, "pages").select(
        "page_id",
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        extract_declared_language(F.col("html")).alias("declared"),
        url_host(F.col("url")).alias("host"),
    )
    inputs = stack(build_language_inputs(docs, "doc_id"), pages)
    return identify_languages(inputs, fit_trigram_model(docs), ["doc_id", "page_id"])


def plan_weighted_mix(docs: DataFrame) -> Mix:
    """Plan the production mix, assigning `SOURCE_WEIGHTS` round-robin in source name order."""
    weight_index = (F.col("source_no") % len(SOURCE_WEIGHTS)).cast("int")
    return plan_mix(docs, F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index), MIX_RECIPE)


def source_mix_usage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    return plan_weighted_mix(read_corpus(spark, data, "documents")).usage()


def benchmark_contamination(spark: SparkSession, data: DataSource) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    docs, benchmark = (
        read_corpus(spark, data, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def quality_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score the quality of every document with a model trained with one fold held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % QUALITY_FOLDS == 0
    docs = read_corpus(spark, data, "documents")
    model = fit_quality_model(
        docs, read_corpus(spark, data, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_corpus(spark, data, "documents")).drop("n_rows")


def nearest_embeddings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, excluding itself."""
    vectors = quantize_embeddings(read_corpus(spark, data, "embeddings"), VECTOR_SCALE)
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(queries, vectors, NUM_NEIGHBORS)


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        page_texts,
        corpus_languages,
        near_duplicate_classes,
        benchmark_contamination,
        personal_data_report,
        cross_entropy_scores,
        quality_scores,
        source_mix_usage,
        nearest_embeddings,
    )
}
