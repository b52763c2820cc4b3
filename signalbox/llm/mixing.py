"""Mix sources according to target weights, producing shards of fixed-length word blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each shard samples the number of its slots that each source fills. The counts are multinomial,
   conditioned on the per-source totals across all shards, so sampling noise cannot make a source
   miss its target or exceed its epoch limit.
3. A source's n-th slot is assigned the n-th block of a pseudorandom permutation, with a new
   permutation for each epoch (pass over the source).
4. Slots are joined to blocks by index.

Planning uses only document sizes; text is shuffled only once the plan is known. Every step is a
column expression over IDs and the seed, so results are deterministic across reruns, task retries
and partitionings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.columns import document_key, let, integer_divide
from signalbox.operators.ordered import SlicedWindow, slice_by_range
from signalbox.session import (
    materialize,
    get_shuffle_partitions,
    repartition_for_explode,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHUFFLE_ROUNDS = 48
ROWS_PER_SLICE = 4096


@dataclass(frozen=True)
class Recipe:
    """Mix settings. ``volume`` is the size of the mix as a multiple of the corpus size, and
    ``max_passes`` caps each source's contribution as a multiple of that source's size.
    """

    volume: float = 1.0
    max_passes: int = 2
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """An assignment of document segments to the slots of a mix.

    ``sizes`` has one row per document and ``sources`` one row per source. ``pieces`` has one row
    per document segment in a slot: ``n_words`` words starting at ``first_word``, written at offset
    ``place`` in the block.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for each document.

        ``taken`` is the number of words sampled from the document.
        """
        doc_cols = ["key", "origin", "size"]
        segment_sizes = self.pieces.select(*doc_cols, "n_words")
        word_counts = segment_sizes.union(
            self.sizes.select(*doc_cols, F.lit(0))
        ).groupBy(*doc_cols)
        word_counts = materialize(word_counts.agg(F.sum("n_words").alias("taken")))
        return word_counts.join(self.sources, "origin").select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return ``shard, slot, source, epoch, n_words, doc_ids, text`` for each slot."""
        slot_cols = ["shard", "slot", "origin", "epoch"]
        span_struct = F.struct(
            "shard", "slot", "epoch", "place", "first_word", "n_words"
        )
        doc_spans = self.pieces.groupBy("key", "origin").agg(
            F.collect_list(span_struct).alias("cuts")
        )
        texts = self.docs.select(
            document_key().alias("key"), _source_join_key(), "text"
        )

        def extract_segments(words: Column) -> Column:
            def attach_text(span: Column) -> Column:
                span_words = F.slice(words, span["first_word"] + 1, span["n_words"])
                return span.withField("text", F.array_join(span_words, " "))

            return F.transform("cuts", attach_text)

        segments = texts.join(doc_spans.hint("shuffle_hash"), ["key", "origin"]).select(
            "key.doc_id",
            "origin",
            F.inline(
                let(
                    F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
                    extract_segments,
                )
            ),
        )
        # Skip map-side aggregation: block size is bounded and a block's segments rarely share a
        # task. collect_set deduplicates the segments of duplicate rows.
        sorted_segments = F.sort_array(
            F.collect_set(F.struct("place", "doc_id", "n_words", "text"))
        )
        grouped = (
            segments.repartition("slot")
            .groupBy(*slot_cols)
            .agg(sorted_segments.alias("parts"))
        )
        return grouped.select(
            "shard",
            "slot",
            "origin.source",
            "epoch",
            F.aggregate("parts.n_words", F.lit(0), lambda acc, x: acc + x).alias(
                "n_words"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.array_join("parts.text", " ").alias("text"),
        )


def plan_mix(docs: DataFrame, weight: Column, config: Recipe = Recipe()) -> Mix:
    """Plan a mix of ``docs`` (``doc_id, text, source``), allocating words to sources by weight.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no`` (the zero-based
    source index in code point order, nulls last). Each target is capped at ``max_passes`` times the
    source size, and the excess is redistributed to the other sources by weight. Each source
    contributes its target rounded to a whole word, so its last block in an epoch and its last slot
    may be short.

    Null is a valid source and a valid ID. Null or negative weights are treated as 0. Null and empty
    texts have size 0, and long texts span multiple blocks. Rows are deduplicated on ID, text and
    source. Empty input produces an empty mix. Other columns are ignored.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = docs.select(
        document_key().alias("key"), _source_join_key(), word_count.alias("size")
    )
    sizes = materialize(sizes.distinct())
    sources = materialize(_compute_source_targets(sizes, weight, config))
    slots = _assign_blocks_to_slots(
        _count_slots_per_shard(sources, config), sources, config
    )

    block_start = F.col("block") * config.block_words
    start = F.greatest("offset", block_start)
    end = F.least(F.col("offset") + F.col("size"), block_start + F.col("length"))
    span_cols = {
        "place": start - block_start,
        "first_word": start - F.col("offset"),
        "n_words": end - start,
    }
    segments = (
        _pack_documents(sizes, config)
        .join(slots, ["origin", "block"])
        .filter(end > start)
        .withColumns({name: value.cast("int") for name, value in span_cols.items()})
    )
    return Mix(docs, sizes, sources, segments.drop("offset", "length"))


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, count)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and
    works for any ``count``: each round pairs up the indices and swaps each pair based on a hash bit.
    """

    def apply_round(current: Column, round_no: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(key, round_no), 1) - current, count
        )
        return F.when(
            F.xxhash64(key, round_no, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.lit(list(range(SHUFFLE_ROUNDS))), index.cast("long"), apply_round
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _count_blocks(num_words: Column, config: Recipe) -> Column:
    return integer_divide(num_words + (config.block_words - 1), config.block_words)


def _compute_source_targets(
    sizes: DataFrame, weight: Column, config: Recipe
) -> DataFrame:
    """Compute each source's word ``target``, rounded ``quota`` and number of block ``draws``."""
    totals = materialize(
        sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    with_sort_keys = totals.selectExpr(
        "*", "origin.source", "origin.source IS NULL AS unnamed"
    )
    sliced, window = slice_by_range(with_sort_keys, [], ["unnamed", "source"])
    sources = materialize(
        window.row_number(sliced, "source_no", start=0)
        .drop("unnamed", "range_no")
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    max_words = (F.col("source_size") * config.max_passes).cast("double")
    uncapped_target = F.col("weight") * _solve_words_per_weight(
        sources, max_words, config.volume
    )
    quota = F.col("quota")
    size = F.greatest("source_size", F.lit(1))
    full_epoch_draws = integer_divide(quota, size) * _count_blocks(size, config)
    return (
        sources.withColumn("target", F.least(uncapped_target, max_words))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("draws", full_epoch_draws + _count_blocks(quota % size, config))
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, volume: float
) -> float:
    """Solve for words per unit weight by water-filling, so uncapped sources absorb the excess."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= max_words
        remaining = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _pack_documents(sizes: DataFrame, config: Recipe) -> DataFrame:
    """Compute each document's word ``offset`` in its source, with one row per ``block`` spanned."""
    slice_bits = get_shuffle_partitions(sizes.sparkSession).bit_length()
    window = SlicedWindow(
        ["origin"], ["lot", "key"], F.shiftright("lot", 64 - slice_bits)
    )
    hashed_docs = sizes.filter("size > 0").withColumn(
        "lot", F.xxhash64(F.lit(config.seed), "key")
    )
    offset = F.col("end") - F.col("size")
    first_block, last_block = (
        integer_divide(pos, config.block_words) for pos in (offset, F.col("end") - 1)
    )
    return window.running_sum(hashed_docs, "size", "end").select(
        *sizes.columns,
        offset.alias("offset"),
        F.explode(F.sequence(first_block, last_block)).alias("block"),
    )


def _count_slots_per_shard(sources: DataFrame, config: Recipe) -> DataFrame:
    """Return the assigned ``slots`` and their ``count`` for each shard and source.

    Each draw from a source gets a global index (``ticket``). Permuting these indices onto the slots
    gives every shard a multinomial sample, conditioned on each draw being used exactly once.
    """
    total_draws = sources.agg(F.sum("draws")).first()[0] or 0
    window = SlicedWindow(
        [], ["source_no"], integer_divide("source_no", ROWS_PER_SLICE)
    )
    draw_ranges = window.running_sum(sources.filter("draws > 0"), "draws", "end")
    last_draw = F.col("end") - 1
    slice_starts = F.sequence(
        F.col("end") - F.col("draws"), last_draw, F.lit(ROWS_PER_SLICE)
    )
    draw_ranges = repartition_for_explode(
        draw_ranges.select("origin", "end", F.explode(slice_starts).alias("first")),
        "first",
    )
    draw_indices = F.sequence(
        "first", F.least(F.col("first") + (ROWS_PER_SLICE - 1), last_draw)
    )
    slot = permute_index(
        F.col("ticket"), F.lit(max(total_draws, 1)), F.lit(config.seed)
    )
    return materialize(
        draw_ranges.select("origin", F.explode(draw_indices).alias("ticket"))
        .select("origin", slot.alias("slot"))
        .groupBy("origin", integer_divide("slot", config.shard_blocks).alias("shard"))
        .agg(
            F.count("*").alias("count"),
            F.sort_array(F.collect_list("slot")).alias("slots"),
        )
    )


def _assign_blocks_to_slots(
    slot_counts: DataFrame, sources: DataFrame, config: Recipe
) -> DataFrame:
    """Assign each slot a ``block`` from its source and the number of words to use (``length``)."""
    window = SlicedWindow(
        ["origin"], ["shard"], integer_divide("shard", ROWS_PER_SLICE)
    )
    slots = (
        repartition_for_explode(
            window.running_sum(slot_counts, "count", "end").join(sources, "origin"),
            "shard",
        )
        .select("*", F.posexplode("slots").alias("nth", "slot"))
        .withColumn("draw", F.col("end") - F.col("count") + F.col("nth"))
    )
    size = F.col("source_size")
    block_words = config.block_words
    position = F.col("turn")
    blocks_per_epoch = _count_blocks(size, config)
    full_blocks = integer_divide(size, block_words)
    # A partial final block stays last in every epoch, so the number of words preceding a draw can
    # be derived from its position in the epoch.
    block = F.when(
        position < full_blocks, permute_index(position, full_blocks, F.col("order"))
    ).otherwise(position)
    remaining_words = (
        F.least(size, F.col("quota") - F.col("epoch") * size) - position * block_words
    )
    return materialize(
        slots.withColumn("epoch", integer_divide("draw", blocks_per_epoch))
        .withColumn("turn", F.col("draw") % blocks_per_epoch)
        .withColumn("order", F.xxhash64(F.lit(config.seed), "source_no", "epoch"))
        .withColumns(
            {"block": block, "length": F.least(remaining_words, F.lit(block_words))}
        )
        .select("origin", "shard", "slot", "epoch", "block", "length")
    )
