"""Detect and mask personal data (PII), bootstrapping context patterns from the corpus.

Emails, IP addresses, card numbers and phone numbers are recognized by format and serve as seeds.
Their surrounding words become lexical patterns such as ``account : _``. Patterns and the
identifier-like tokens they match form a bipartite graph, which is scored iteratively as in Snowball
(Agichtein and Gravano, 2000): a pattern by the fraction of its instances that are trusted, and an
instance by its best pattern. Trusted instances support further patterns in the next iteration.

All steps are column expressions, aggregations or joins. The graph is never collected to the driver,
and its edges are deduplicated, so each pattern-instance pair is stored once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.llm.bloom import BloomFilteredTable
from signalbox.llm.columns import document_key, let, unique_column_name
from signalbox.session import materialize, materialize_and_clean_up

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
CONTEXT_CHARS = 48
_MARK, _NOT_MARK = "\x01", "\x02"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how far confidence propagates from the seeds.

    A pattern is accepted once it has ``min_support`` distinct trusted instances and reaches
    ``min_confidence``. ``known`` lists extra seeds: identifiers already known to be personal data.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    known: Sequence[str] = ()


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_candidate_identifier(value: Column) -> Column:
    date_or_amount = (
        r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|([0-9]{1,2}[./]){2}[0-9]{2,4}|[0-9]++\.[0-9]+)$"
    )
    return (F.length(value) >= 6) & ~value.rlike(date_or_amount)


class _Recognizer(NamedTuple):
    pattern: str
    check: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
LEARNED_KIND = "id"
_RECOGNIZERS = {
    "email": _Recognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _Recognizer(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": _Recognizer(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _Recognizer(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
    LEARNED_KIND: _Recognizer(
        r"(?<![\p{L}0-9_./@-])(?:(?:\+[0-9]{1,3}\x20?)?\([0-9]{2,4}\)\x20?(?=[0-9]))?"
        r"(?=[A-Za-z_./-]*+[0-9@])[A-Za-z0-9]++(?:[_./@-][A-Za-z0-9]++)*+",
        _is_candidate_identifier,
    ),
}
SEED_KINDS = tuple(kind for kind in _RECOGNIZERS if kind != LEARNED_KIND)


def _extract_context_patterns(before: Column, value: Column, after: Column) -> Column:
    """Return a mention's context patterns: one word before, two words before, and one on each side.

    A number with an area code also yields its format from the area code on, e.g. ``(000) 000-0000``.
    This catches phone numbers that lack a country code or run into the next number.
    """
    word_regex = r"\p{L}++[^\p{L}]*+"
    before, after = (
        F.regexp_replace(F.regexp_replace(F.lower(context), r"\s+", " "), "[0-9]+", "0")
        for context in (
            F.right(before, F.lit(CONTEXT_CHARS)),
            F.left(after, F.lit(CONTEXT_CHARS)),
        )
    )
    prev_word, prev_bigram, next_word = (
        F.nullif(F.regexp_extract(context, pattern, 0), F.lit(""))
        for context, pattern in (
            (before, rf"{word_regex}\z"),
            (before, rf"{word_regex}{word_regex}\z"),
            (after, r"^[^\p{L}]*+\p{L}+"),
        )
    )
    from_area_code = F.regexp_replace(F.regexp_extract(value, r"\(.*", 0), "[0-9]", "0")
    phone_format = F.when(value.contains("("), from_area_code)
    slot = F.lit("_")
    return F.array_compact(
        F.array(
            F.concat(prev_word, slot),
            F.concat(prev_bigram, slot),
            F.concat(prev_word, slot, next_word),
            phone_format,
        )
    )


def _find_matches(text: Column, kind: str) -> Column:
    """Return each match of ``kind`` with its end offset relative to the end of the previous match.

    Matches that fail validation have a null ``found`` field.
    """
    recognizer = _RECOGNIZERS[kind]

    def build_matches(parts: Column) -> Column:
        def build_match(value: Column, match_index: Column) -> Column:
            before = parts[2 * match_index]
            after = parts[2 * match_index + 2]
            patterns = _extract_context_patterns(before, value, after)
            mention = F.struct(value.alias("instance"), patterns.alias("patterns"))
            return F.struct(
                F.lit(kind).alias("kind"),
                match_index.alias("place"),
                (F.length(before) + F.length(value)).alias("advance"),
                F.when(recognizer.check(value), mention).alias("found"),
            )

        return F.transform(
            F.filter(parts, lambda _, index: index % 2 == 1), build_match
        )

    delimited = F.regexp_replace(text, recognizer.pattern, f"{_MARK}$0{_MARK}")
    return let(F.split(delimited, _MARK), build_matches)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each document's seed mentions and the candidate identifiers that overlap no seed."""
    text = F.replace(F.col("text"), F.lit(_MARK), F.lit(_NOT_MARK))
    matches = (
        docs.filter(F.col("text").rlike("[0-9@]"))
        .select(document_key().alias("key"), text.alias("text"))
        .select(
            "key",
            F.inline(
                F.concat(*(_find_matches(F.col("text"), kind) for kind in _RECOGNIZERS))
            ),
        )
        .distinct()
    )
    running_window = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, 0)
    end_offset = F.sum("advance").over(
        running_window.partitionBy("key", "kind").orderBy("place")
    )
    mentions = (
        matches.select("key", "kind", "found.*", end_offset.alias("end"))
        .filter(F.col("instance").isNotNull())
        .withColumn("start", F.col("end") - F.length("instance"))
    )
    is_seed = F.col("kind") != LEARNED_KIND
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        running_window.orderBy("start", ~is_seed)
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        running_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    return (
        mentions.withColumn("kept", is_seed | ~overlaps_seed)
        .filter("kept")
        .drop("kept")
    )


def score_graph(
    mentions: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted ``instance`` rows and accepted ``pattern`` rows, each with a ``confidence``."""
    is_seed = (F.col("kind") != LEARNED_KIND) | F.col("instance").isin(
        list(bootstrap.known)
    )
    seeds = mentions.filter(is_seed).select("instance", F.lit(1.0).alias("confidence"))
    trusted = seeds = materialize(seeds.distinct())
    patterns = seeds.selectExpr(
        "instance AS pattern", "confidence", "0L AS support"
    ).limit(0)
    edges = mentions.select("instance", F.explode("patterns").alias("pattern"))
    edges = materialize(edges.distinct())
    for _ in range(bootstrap.iterations):
        # Smooth with one untrusted pseudo-count so that rare patterns are not overconfident.
        precision = F.sum("confidence") / (F.count("*") + 1)
        patterns = materialize(
            edges.join(trusted, "instance", "left")
            .groupBy("pattern")
            .agg(precision.alias("confidence"), F.count("confidence").alias("support"))
            .filter(F.col("support") >= bootstrap.min_support)
            .filter(F.col("confidence") >= bootstrap.min_confidence)
        )
        candidate_scores = (
            edges.join(patterns, "pattern")
            .select("instance", "confidence")
            .union(seeds)
        )
        best_scores = candidate_scores.groupBy("instance").agg(
            F.max("confidence").alias("confidence")
        )
        trusted = materialize(best_scores)
    return trusted, patterns


def _with_spans(
    docs: DataFrame, bootstrap: BootstrapConfig, output_col: str
) -> DataFrame:
    def collect_spans_per_document() -> DataFrame:
        mentions = materialize(find_mentions(docs))
        trusted, _ = score_graph(mentions, bootstrap)
        kind_rank = F.array_position(F.lit(list(_RECOGNIZERS)), F.col("kind"))
        sorted_mentions = F.sort_array(
            F.collect_list(F.struct("start", kind_rank, "kind", "end"))
        )
        spans = F.transform(
            sorted_mentions, lambda s: F.struct(s["kind"], s["start"], s["end"])
        )
        trusted_mentions = mentions.join(trusted, "instance", "left_semi")
        return trusted_mentions.groupBy("key").agg(
            spans.cast(SPANS_SCHEMA).alias("spans")
        )

    span_lookup = BloomFilteredTable(
        materialize_and_clean_up(docs.sparkSession, collect_spans_per_document)
    )
    spans = F.coalesce(F.col(output_col)["spans"], F.array().cast(SPANS_SCHEMA))
    return span_lookup.attach(docs, document_key(), output_col).withColumn(
        output_col, spans
    )


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (kind, start, end) of personal data in each ``text``.

    Offsets are zero-based code point positions, and ends are exclusive. Spans are sorted by start,
    then in `SEED_KINDS` order; learned spans have the kind `LEARNED_KIND`. Seeds of the same kind
    never overlap, but seeds of different kinds may. A match that fails validation is dropped
    without being retried.

    Each input row yields one output row, even with a null or duplicate id, and duplicates do not
    increase a pattern's support. Null and empty texts have no spans, and long texts are searched in
    full. Empty input gives an empty result. Other columns are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), bootstrap, "spans").drop("text")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``[EMAIL]``, merging overlaps into the first."""

    def build_masked_text(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not consume one that belongs to the text.
            slice_bytes = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), slice_bytes), "UTF-32")

        # Starts and ends are both sorted, so no span covers the gap from the previous end to a start.
        prev_ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
        return F.array_join(
            F.zip_with(
                prev_ends,
                spans,
                lambda prev_end, span: F.when(
                    span.isNull(), slice_text(prev_end, F.length(text))
                ).when(
                    span["start"] >= prev_end,
                    F.format_string(
                        "%s[%S]", slice_text(prev_end, span["start"]), span["kind"]
                    ),
                ),
            ),
            "",
        )

    # UTF-32 uses four bytes per code point, so each slice can be located in constant time.
    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    return F.when(F.size(spans) > 0, let(utf32_text, build_masked_text)).otherwise(text)


def mask_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Mask the spans that `find_personal_data` detects in ``text``, keeping all rows and columns."""
    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = _with_spans(docs, bootstrap, spans_col)
    return docs_with_spans.withColumn(
        "text", mask_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)
