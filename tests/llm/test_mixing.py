"""Test source mixing: targets against a Python reference, and blocks against the input words."""

from __future__ import annotations

from collections import Counter
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from signalbox.llm.jobs import plan_weighted_mix
from signalbox.llm.mixing import Recipe, permute_index, plan_mix
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import documents, split_words

SOURCES = ["hot"] * 6 + ["B", "a", "é", "\uffff", "🚉", "", None]
ROWS = [
    (
        n,
        "\t".join(f"{n}:{position}" for position in range(n * 7 % 90)),
        "en",
        SOURCES[n % len(SOURCES)],
    )
    for n in range(200)
]
ROWS += [
    (200, None, None, "silent"),
    (201, " ".join(f"201:{n}" for n in range(9000)), None, "a"),
]
ROWS += [(None, "None:0\xa0 None:1", None, None)]


def reference_mixing_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        rate = (1.5 * source_sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if rate * weights[source] > 2 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2.0 * source_sizes[source]
            del weights[source]


def test_sources_meet_targets_regardless_of_partitioning(spark, settings):
    source_sizes = Counter()
    for _, text, _, source in ROWS:
        source_sizes[source] += len(split_words(text))
    targets = reference_mixing_targets(source_sizes)
    usage = plan_weighted_mix(documents(spark, ROWS + ROWS[:9])).usage().toArrow()
    expected = [
        (doc_id, len(split_words(text)), source_sizes[s], targets[s], s)
        for doc_id, text, _, s in ROWS
    ]
    assert_rows_equal(usage.drop_columns("taken"), expected)
    sampled_by_source = Counter()
    for row in usage.to_pylist():
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_by_source[row["source"]] += row["taken"]
    assert sampled_by_source == pytest.approx(targets, abs=0.5)

    settings("spark.sql.shuffle.partitions", "3")
    assert_rows_equal(
        plan_weighted_mix(documents(spark, ROWS[::-1])).usage(),
        collect_sorted_rows(usage),
    )


def test_blocks_contain_exactly_the_sampled_words(spark):
    config = Recipe(volume=1.5, block_words=32, shard_blocks=50)
    mix = plan_mix(documents(spark, ROWS + ROWS[:9]), F.length("source") + 1, config)
    blocks = mix.blocks().collect()
    assert sorted(block.slot for block in blocks) == list(range(len(blocks)))
    for block in blocks:
        words = split_words(block.text)
        assert len(words) == block.n_words <= 32 and block.shard == block.slot // 50
        assert (
            list(dict.fromkeys(int(word.split(":")[0]) for word in words))
            == block.doc_ids
        )
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if block.n_words < 32
    )
    epoch_word_counts = Counter(
        (block.epoch, word) for block in blocks for word in split_words(block.text)
    )
    assert max(partial_block_counts.values()) == max(epoch_word_counts.values()) == 1
    sampled_by_doc = Counter(int(word.split(":")[0]) for _, word in epoch_word_counts)
    assert_rows_equal(
        mix.usage().filter("taken > 0").select("doc_id", "taken"),
        sampled_by_doc.items(),
    )


def test_shard_counts_have_multinomial_mean_and_variance(spark):
    docs_df = documents(spark, [(n, "w " * 200, None, str(n % 2)) for n in range(200)])
    config = Recipe(volume=0.5, block_words=1, shard_blocks=100)
    pieces_df = plan_mix(docs_df, 1 + 2 * F.col("source_no"), config).pieces
    counts = [
        n
        for _, n in pieces_df.filter("origin.source = '0'")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert mean(counts) == 25 and variance(counts) == pytest.approx(
        100 * 0.25 * 0.75, rel=0.3
    )


def test_permutations_are_bijective_and_key_dependent(spark):
    def collect_permutation(count: int, key: int) -> list[int]:
        permuted_df = spark.range(count).select(
            permute_index(F.col("id"), F.lit(count), F.lit(key))
        )
        return [index for (index,) in permuted_df.collect()]

    permutations = {
        case: collect_permutation(*case) for case in [(1, 0), (2, 0), (97, 0), (97, 1)]
    }
    assert all(
        sorted(indices) == list(range(count))
        for (count, _), indices in permutations.items()
    )
    assert list(range(97)) != permutations[97, 0] != permutations[97, 1]


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = plan_weighted_mix(documents(spark, rows))
    assert mix.blocks().collect() == []
    assert_rows_equal(mix.usage(), [(1, 0, 0, 0.0, 0, None)] * len(rows))
