"""Identify languages by combining text, declared language and host into one posterior.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from byte trigram models. The other two factors are estimated from the
input rows by summing their text-only posteriors ("votes") per group. The host prior is smoothed
hierarchically (host, domain, domain suffix, whole corpus), so the suffix counts exactly once and
matters most for unseen hosts. Each row is excluded from its own prior (leave-one-out). As a result,
the text likelihood dominates for long texts, while short texts rely more on the host prior.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.columns import let
from signalbox.llm.text_arrays import (
    LETTER,
    RaggedArray,
    classify_bytes,
    fold_case,
    to_list_array,
    pieces,
    encode_texts,
)
from signalbox.session import materialize

UNDETERMINED = "und"
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
# Keeps the broadcast model within 64 MB.
MAX_LANGUAGES = 256
# Probability mass spread uniformly over all trigrams to tolerate names and typos.
NOISE_RATE = 0.01
# Each byte appears in three trigrams, which naive Bayes would treat as independent evidence.
TRIGRAM_OVERLAP = 3
_VOTE_COLUMNS = ("suffix_votes", "domain_votes", "host_votes")


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log-likelihood ratio of each trigram bucket against a uniform distribution."""

    languages: list[str]
    log_odds: np.ndarray


@dataclass(frozen=True)
class FusionConfig:
    """Settings for combining language evidence.

    ``smoothing`` is the pseudocount, in rows, given to a group's parent-level prior.
    ``declared_accuracy`` is the prior probability that a declared language is correct.
    A text whose top posterior is below ``min_confidence`` is undetermined."""

    smoothing: float = 10.0
    declared_accuracy: float = 0.9
    min_confidence: float = 0.5


def parse_language_code(tag: Column) -> Column:
    """Return the primary subtag of a language tag such as ``pt-BR``, or null if it has none."""
    code = F.regexp_extract(F.lower(F.trim(tag)), r"^([a-z]{2,3})(?![a-z])", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


def extract_declared_language(html: Column) -> Column:
    """Return the language declared in a page's ``html`` or ``meta`` element, or null."""
    patterns = (
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent=["']?([\w-]+)""",
    )
    return F.coalesce(
        *(
            parse_language_code(F.regexp_extract(html, pattern, 1))
            for pattern in patterns
        )
    )


def fit_trigram_model(examples: DataFrame) -> TrigramModel:
    """Fit a trigram model of ``text`` per ``lang``, skipping rows without a language code."""
    labeled = examples.select(parse_language_code(F.col("lang")).alias("lang"), "text")
    labeled = labeled.filter("lang IS NOT NULL")
    if labeled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    totals = (
        labeled.mapInArrow(_count_trigrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((len(languages), NUM_BUCKETS))
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    odds = (1 - NOISE_RATE) * NUM_BUCKETS * counts / counts.sum(
        axis=1, keepdims=True
    ) + NOISE_RATE
    return TrigramModel(languages, np.log(odds).astype(np.float32))


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    keys: Sequence[str] = ("doc_id",),
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return the ``keys`` of each row with its ``language``, ``confidence`` and ``accepted``.

    ``df`` must have ``text``, ``declared`` (language) and ``host`` columns. A row is rejected as
    `UNDETERMINED` if the pooled model of all known languages fits its full text no better than
    chance, or if no language reaches ``min_confidence``. Null, empty and letter-free texts are
    therefore rejected with confidence 0, as is every row if the model has no languages.

    A null ``declared`` or ``host`` adds no evidence. Ties go to the first language code. Each input
    row produces one output row, even with null or duplicate keys, and empty input produces empty
    output. Other columns are ignored.
    """
    if not model.languages:
        default_exprs = [
            f"'{UNDETERMINED}' AS language",
            "0D AS confidence",
            "false AS accepted",
        ]
        return df.select(*keys, *map(F.expr, default_exprs))
    evidence = materialize(_compute_text_posteriors(df, model, keys))
    num_languages = len(model.languages)
    vote_sums = F.array(*(F.sum(F.col("vote")[i]) for i in range(num_languages))).alias(
        "vote"
    )
    votes_by_declared = materialize(evidence.groupBy("declared").agg(vote_sums))
    global_votes = (
        np.array([votes or 0 for votes in votes_by_declared.agg(vote_sums).first()[0]])
        + 1
    )
    prior = F.lit((global_votes / global_votes.sum()).tolist())
    for level in _VOTE_COLUMNS:
        other_votes = F.zip_with(
            level, "vote", lambda total, vote: F.greatest(total - vote, F.lit(0.0))
        )
        smoothed = F.zip_with(
            other_votes, prior, lambda votes, parent: votes + config.smoothing * parent
        )
        prior = _normalize_weights(smoothed)
    declared_likelihoods = _declaration_likelihoods(
        votes_by_declared, model.languages, config
    )
    scored = (
        evidence.join(_aggregate_host_votes(evidence, vote_sums), "host", "left")
        .withColumns({level: F.coalesce(level, "vote") for level in _VOTE_COLUMNS})
        .withColumn(
            "posterior",
            _normalize_weights(
                _elementwise_product(F.col("vote"), declared_likelihoods, prior)
            ),
        )
    )
    confidence = F.coalesce(F.array_max("posterior"), F.lit(0.0))
    accepted = (confidence >= config.min_confidence) & (confidence > 0)
    top_language = F.get(
        F.lit(model.languages),
        F.array_position("posterior", confidence).cast("int") - 1,
    )
    return scored.select(
        "key.*",
        F.when(accepted, top_language).otherwise(UNDETERMINED).alias("language"),
        confidence.alias("confidence"),
        accepted.alias("accepted"),
    )


def _hash_trigrams(texts: pa.Array) -> RaggedArray:
    """Hash each trigram centered on a letter byte to a bucket, treating non-letters as spaces."""
    data, offsets = encode_texts(texts)
    is_letter = classify_bytes(data) == LETTER
    normalized = fold_case(data) * is_letter
    centers = np.flatnonzero(is_letter)
    trigrams = (
        np.ndarray(len(normalized) - 3, "<u4", normalized, strides=(1,))[centers - 1]
        << 8
    )
    buckets = (trigrams >> 8) * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
    return RaggedArray(buckets.astype(np.intp), np.searchsorted(centers, offsets))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for chunk in pieces(batches):
        for language in pc.unique(chunk["lang"]).to_pylist():
            buckets = _hash_trigrams(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            ).values
            counts[language] = counts.get(language, 0) + np.bincount(
                buckets, minlength=NUM_BUCKETS
            )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": bucket_counts[nonzero],
            }
        )


def _compute_text_posteriors(
    df: DataFrame, model: TrigramModel, keys: Sequence[str]
) -> DataFrame:
    """Compute each row's text-only posterior as ``vote``, or zeros if no language fits."""
    # Detect unknown languages with the pooled model so that mixed-language texts are not rejected.
    pooled = np.log(np.exp(model.log_odds).mean(axis=0))
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        np.vstack([pooled, model.log_odds])
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            trigrams = _hash_trigrams(chunk["text"])
            nonempty = np.flatnonzero(trigrams.sizes)
            log_odds = np.zeros((chunk.num_rows, len(broadcast_model.value)))
            for column, weights in enumerate(broadcast_model.value):
                log_odds[nonempty, column] = np.add.reduceat(
                    weights[trigrams.values], trigrams.bounds[nonempty]
                )
            is_known = log_odds[:, :1] > 0
            log_odds = log_odds[:, 1:]
            votes = np.exp(
                (log_odds - log_odds.max(axis=1, keepdims=True)) / TRIGRAM_OVERLAP
            )
            votes *= is_known / votes.sum(axis=1, keepdims=True)
            yield chunk.drop_columns("text").append_column("vote", to_list_array(votes))

    declared = parse_language_code(F.col("declared"))
    inputs = df.select(
        F.struct(*keys).alias("key"),
        F.when(declared.isin(model.languages), declared).alias("declared"),
        F.nullif(
            F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?\z", ""), F.lit("")
        ).alias("host"),
        "text",
    )
    schema = (
        inputs.drop("text").withColumn("vote", F.lit(None).cast("array<double>")).schema
    )
    return inputs.mapInArrow(score_batches, schema)


def _aggregate_host_votes(evidence: DataFrame, vote_sums: Column) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and suffix levels."""
    # Under public suffixes such as co.uk and com.br, the registered domain has three labels.
    domain = F.regexp_extract(
        "host", r"(?<![^.])[^.]++\.((com?|org|net)\.(?=..\z))?[^.]++\z", 0
    )
    hosts = materialize(
        evidence.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(vote_sums)
        .withColumn("domain", F.nullif(domain, F.lit("")))
        .withColumn("suffix", F.substring_index("domain", ".", -1))
    )
    result = hosts.withColumnRenamed("vote", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = materialize(
            hosts.groupBy(level).agg(vote_sums).toDF(level, f"{level}_votes")
        )
        result = result.join(level_votes, level, "left")
    return materialize(result.select("host", *_VOTE_COLUMNS))


def _declaration_likelihoods(
    votes_by_declared: DataFrame, languages: list[str], config: FusionConfig
) -> Column:
    """Estimate P(declared | language) for each row. Collects at most `MAX_LANGUAGES` rows."""
    num_languages = len(languages)
    observed = np.zeros((num_languages, num_languages))
    for declared, votes in votes_by_declared.filter("declared IS NOT NULL").collect():
        observed[languages.index(declared)] = votes
    expected = (
        config.declared_accuracy * np.eye(num_languages)
        + (1 - config.declared_accuracy) / num_languages
    )
    likelihoods = (observed + config.smoothing * expected) / (
        observed.sum(axis=0) + config.smoothing
    )
    lookup_json = json.dumps(dict(zip(languages, likelihoods.tolist())))
    row_likelihoods = F.try_element_at(
        F.from_json(F.lit(lookup_json), "map<string, array<double>>"), "declared"
    )
    return F.coalesce(row_likelihoods, F.lit([1.0] * num_languages))


def _elementwise_product(*factors: Column) -> Column:
    return reduce(
        lambda left, right: F.zip_with(left, right, lambda a, b: a * b), factors
    )


def _normalize_weights(weights: Column) -> Column:
    """Scale an array to sum to 1, or return an array of nulls if it sums to 0."""

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda divisor: F.transform(values, lambda v: F.try_divide(v, divisor)),
        )

    return let(weights, normalize)
