"""Find documents that contain a benchmark item, verbatim or with different numbers, names or units.

Items and documents are normalised to `templates`, then hash-joined on short token windows. Matching
windows with the same offset between item and document form an occurrence, which counts only if its
slots are filled consistently: values repeated in the item are repeated in the document, and
distinct names stay distinct. Tasks prefilter windows with a size-bounded Bloom filter, so only
candidate matches are shuffled and neither the benchmark nor the corpus has to fit in memory. Text
common to many items is matched once for all of them by `shared_wording`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.bloom import BloomFilteredTable
from signalbox.llm.columns import document_key
from signalbox.llm.shared_wording import VIEW_KEY, join_windows
from signalbox.llm.templates import KIND_MASK, NUMBER, tokenise
from signalbox.llm.text_arrays import hash_windows, to_list_array, pieces
from signalbox.session import materialize, materialize_and_clean_up

# The Bloom filter has a 64-bit word per window, up to 64 MB. Each hash selects a word and four bits.
MAX_FILTER_BITS = 23
_BIT_SHIFTS = (40, 46, 52, 58)
_WINDOW_SCHEMA = (
    "templated boolean, window long, position long, n_tokens long, slots array<long>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` of the item's tokens,
    or the fraction ``min_share`` of them. Items shorter than a window must match in full, and items
    with fewer than ``shortest_item`` tokens are skipped as too generic. Text that occurs at least
    ``shared_from`` times in the benchmark is matched through one representative item.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    shortest_item: int = 5
    shared_from: int = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check each row of ``docs`` (``doc_id, text``) against ``benchmark`` (``item_id, text``).

    Returns ``doc_id, contaminated, n_items`` and, for the item with the highest coverage,
    ``item_id``, ``coverage`` and whether it was ``reparameterised``. Ties prefer a verbatim copy,
    then the lowest item id. Items matched only through the same shared text count as one in
    ``n_items``. A template window must have at least as many words as slots, so a list of numbers
    only matches verbatim.

    Full texts are searched, and null or empty texts on either side never match. Each document row
    produces one output row, even with a null or duplicate id, while duplicate items count once. If
    the benchmark is empty, no document is flagged. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    return (
        _build_contamination_table(docs, benchmark, config)
        .attach(docs, document_key(), "leak")
        .selectExpr(
            "doc_id",
            "leak IS NOT NULL AS contaminated",
            "coalesce(leak.n_items, 0) AS n_items",
            "leak.item_id",
            "coalesce(leak.coverage, 0) AS coverage",
            "coalesce(leak.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that `find_contamination` does not flag, with all columns."""
    return _build_contamination_table(docs, benchmark, config).without(
        docs, document_key()
    )


def _build_contamination_table(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> BloomFilteredTable:
    def aggregate_by_document() -> DataFrame:
        item_coverage = _compute_item_coverage(
            _find_matching_windows(docs, benchmark, config), config
        )
        sort_key = F.struct(
            F.negate("coverage"), "reparameterised", "item.item_id", "coverage"
        )
        return (
            item_coverage.groupBy("key")
            .agg(
                F.count_distinct("item").alias("n_items"), F.min(sort_key).alias("best")
            )
            .select(
                "key",
                "n_items",
                "best.item_id",
                "best.coverage",
                "best.reparameterised",
            )
        )

    return BloomFilteredTable(
        materialize_and_clean_up(docs.sparkSession, aggregate_by_document)
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    items = benchmark.select(item_key.alias("key"), "text").distinct()
    width = F.size("slots")
    n_slots = F.size(F.array_remove("slots", 0))
    item_windows = materialize(
        _extract_windows(
            items, range(min(config.shortest_item, config.window), config.window + 1)
        )
        .filter(
            (width == F.least("n_tokens", F.lit(config.window)))
            & (2 * n_slots <= width)
        )
        .withColumnsRenamed(
            {"key": "item", "position": "item_position", "slots": "item_slots"}
        )
    )
    counts_by_width = dict(item_windows.groupBy(F.size("item_slots")).count().collect())
    bloom_filter = _build_bloom_filter(item_windows, sum(counts_by_width.values()))
    candidates = _extract_windows(
        docs.select(document_key().alias("key"), "text"),
        list(counts_by_width),
        bloom_filter,
    )
    return join_windows(candidates.drop("n_tokens"), item_windows, config.shared_from)


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    n_words = 1 << min(n_windows.bit_length() + 2, MAX_FILTER_BITS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_index = F.col("window").bitwiseAND(n_words - 1)
    word_masks = windows.groupBy(word_index).agg(F.bit_or(F.expr(mask_expr))).toArrow()
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom_filter


def _probe_bloom_filter(
    hashes: np.ndarray, bloom_filter: np.ndarray | None
) -> np.ndarray:
    """Return the indices of hashes that may be in the filter, or all indices if it is None."""
    if bloom_filter is None:
        return np.arange(len(hashes))
    words = bloom_filter[hashes & (len(bloom_filter) - 1)]
    candidates = np.flatnonzero(words)
    for shift in _BIT_SHIFTS:
        candidates = candidates[
            words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Return the literal and template windows of each ``key``'s ``text`` that pass the filter."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for templated, tokens in zip((False, True), tokenise(batch["text"])):
                for width in widths:
                    hashes = hash_windows(tokens.keys, width).view(np.int64)
                    starts = _probe_bloom_filter(hashes, broadcast_filter.value)
                    rows = np.searchsorted(tokens.bounds, starts, "right") - 1
                    in_bounds = starts + width <= tokens.bounds[rows + 1]
                    starts, rows = starts[in_bounds], rows[in_bounds]
                    slots = tokens.slots.view(np.int64)[
                        starts[:, None] + np.arange(width)
                    ]
                    yield pa.record_batch(
                        {
                            "key": batch["key"].take(rows),
                            "templated": pa.repeat(templated, len(starts)),
                            "window": hashes[starts],
                            "position": starts - tokens.bounds[rows],
                            "n_tokens": np.diff(tokens.bounds)[rows],
                            "slots": to_list_array(slots),
                        }
                    )

    return texts.mapInArrow(
        generate_windows,
        f"key {texts.schema['key'].dataType.simpleString()}, {_WINDOW_SCHEMA}",
    )


def _compute_item_coverage(matches: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compute ``coverage`` per document and view from occurrences with consistent slot values.

    Only rows that reach ``min_tokens`` or ``min_share`` are returned.
    """
    slot_pairs = F.filter(
        F.arrays_zip("item_slots", "slots"), lambda pair: pair["slots"] != 0
    )
    covered_positions = F.sequence(
        "item_position", F.col("item_position") + F.size("slots") - 1
    )
    group_keys = ["key", *VIEW_KEY, "n_tokens"]
    occurrences = matches.groupBy(
        *group_keys, F.col("position") - F.col("item_position")
    ).agg(
        _union_arrays(covered_positions).alias("covered"),
        _union_arrays(slot_pairs).alias("fillings"),
    )
    non_numeric_pairs = F.filter(
        "fillings", lambda pair: pair["slots"].bitwiseAND(KIND_MASK) != NUMBER
    )
    is_consistent = _all_distinct(F.col("fillings.item_slots")) & _all_distinct(
        non_numeric_pairs["slots"]
    )
    is_reparameterised = F.exists(
        "fillings", lambda pair: pair["item_slots"] != pair["slots"]
    )
    return (
        occurrences.filter(is_consistent)
        .groupBy(*group_keys)
        .agg(
            F.size(_union_arrays(F.col("covered"))).alias("matched"),
            F.bool_or(is_reparameterised).alias("reparameterised"),
        )
        .withColumn("coverage", F.col("matched") / F.col("n_tokens"))
        .filter(
            (F.col("matched") >= config.min_tokens)
            | (F.col("coverage") >= config.min_share)
        )
    )


def _union_arrays(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)
