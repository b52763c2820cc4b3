"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from signalbox.llm import sql
from signalbox.llm.jaccard_join import (
    BlockSize,
    cluster_near_duplicates,
    deduplicate_by_jaccard,
)
from signalbox.llm.jobs import near_duplicate_classes
from signalbox.llm.minhash import MinHashSimilarity
from tests.compare import assert_matches_sql, assert_rows_equal, sample_folder
from tests.llm.corpus import documents, random_text, split_words


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def brute_force_jaccard_join(texts: list[str | None]) -> list[tuple]:
    tokenized = [split_words((text or "").lower()) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if left and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for left in shingle_sets
    ]
    cluster_ids = list(range(len(texts)))
    for _ in texts:
        cluster_ids = [
            min(cluster_ids[j] for j in (i, *neighbours))
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (i, cluster_ids[i], max(len(neighbours) - 1, 0), 1)
        for i, neighbours in enumerate(adjacency)
    ]


@pytest.mark.parametrize("block", [BlockSize(), BlockSize(rows=24, bytes=20_000)])
def test_clusters_and_neighbour_counts_match_brute_force(spark, block):
    rng = random.Random(4)
    base_text = random_text("hot", 150)
    texts = [base_text] * 40 + [
        apply_random_edits(base_text, rng.randrange(6), rng) for _ in range(120)
    ]
    chain_words = random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(random_text("edge", 54).split()[:size]) for size in (54, 44, 35)]
    texts += [f"{random_text('shared', 40)} {random_text(n, 12)}" for n in range(60)]
    texts += [None, None, "", " ", "one", "ONE\n", "one two", "a " * 9, "a " * 900]
    texts += [
        random_text("long", 30_000),
        apply_random_edits(random_text("long", 30_000), 50, rng),
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), block=block
    )
    assert_rows_equal(clusters_df, brute_force_jaccard_join(texts))


def test_posteriors_match_numerical_integration():
    similarity = np.linspace(0, 1, 200_001)
    for matches in (10, 24, 31):
        density = similarity**matches * (1 - similarity) ** (32 - matches)
        tail_probability = density[similarity >= 0.8].sum() / density.sum()
        assert MinHashSimilarity().posteriors(32)[matches] == pytest.approx(
            tail_probability, rel=1e-2
        )


def test_bayesian_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = MinHashSimilarity()
    indices = np.arange(500)
    texts = [
        " ".join(random_text(n, 104).split()[:size])
        for size in (104, 84, 44)
        for n in indices
    ]
    signatures = similarity.matrix(similarity.signatures(pa.array(texts)))
    assert len(similarity.survivors(signatures, indices, indices + 500)) == 500
    assert len(similarity.survivors(signatures, indices, indices + 1000)) == 0


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    rows = [
        (5, text_a),
        (3, f"{text_a} more"),
        (7, text_b),
        (7, text_b),
        (8, text_b),
        (None, text_a),
        (9, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate_by_jaccard(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[2], *rows[5:]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark):
    data_dir = sample_folder("sf0.01")
    assert_matches_sql(
        near_duplicate_classes(spark, data_dir), sql.NEAR_DUPLICATE_CLASSES, data_dir
    )
