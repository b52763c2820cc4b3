"""Test cross-entropy difference scoring against a pure-Python reference implementation."""

from __future__ import annotations

from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from signalbox.llm.cross_entropy import cross_entropy_difference
from signalbox.llm.jobs import cross_entropy_scores, read_corpus
from tests.compare import assert_rows_equal, sample_folder
from tests.llm.corpus import documents, random_text, split_words

ROWS = [(n, random_text(n, 3 * n, "abc" if n % 2 else "abd")) for n in range(40)]
ROWS += [
    (41, None),
    (42, " \n"),
    (None, "Ab AB ab"),
    (43, "the " * 30_000),
    ROWS[7],
    ROWS[8],
]


def reference_cross_entropy(rows: list[tuple], prior_strength: float) -> list[tuple]:
    def extract_bigrams(text):
        words = split_words((text or "").lower())
        return list(zip([None, *words], [*words, None]))

    docs = [
        (doc_id, doc_id is not None and doc_id % 2 == 1, extract_bigrams(text))
        for doc_id, text in rows
    ]
    target_counts = Counter(
        g
        for _, in_target, bigrams in docs
        if in_target
        for b in bigrams
        for g in (b, b[1])
    )
    background_counts = Counter(
        g for _, _, bigrams in docs for b in bigrams for g in (b, b[1])
    )
    vocabulary = {word for _, _, bigrams in docs for _, word in bigrams}
    target_size = sum(target_counts[word] for word in vocabulary)

    def cross_entropy(bigrams, counts, leave_out):
        scale = target_size / sum(counts[word] for word in vocabulary)
        total_bits = 0.0
        for prev_word, word in bigrams:
            ngrams = (prev_word, word), prev_word, word
            bigram_count, prev_count, word_count = (
                (counts[ngram] - leave_out) * scale for ngram in ngrams
            )
            unigram_prob = (word_count + 1) / (
                target_size - leave_out * scale + len(vocabulary)
            )
            total_bits -= log2(
                (bigram_count + prior_strength * unigram_prob)
                / (prev_count + prior_strength)
            )
        return total_bits / len(bigrams)

    losses = [
        (
            doc_id,
            in_target,
            len(bigrams),
            cross_entropy(bigrams, target_counts, in_target),
            cross_entropy(bigrams, background_counts, 1),
        )
        for doc_id, in_target, bigrams in docs
    ]
    return [(*row, row[-2] - row[-1]) for row in losses]


@pytest.mark.parametrize("tasks", [{}, {"tokens_per_chunk": 700, "fan_out": 4}])
def test_scores_match_reference_regardless_of_chunk_size_and_fan_out(spark, tasks):
    docs_df = documents(spark, ROWS)
    scores_df = cross_entropy_difference(
        docs_df, docs_df.filter("nvl(doc_id, 1) % 2 = 1"), 5, **tasks
    )
    assert_rows_equal(scores_df, reference_cross_entropy(ROWS, 5))


def test_empty_target_gives_zero_scores(spark):
    scores_df = cross_entropy_difference(
        documents(spark, ROWS[:3]), documents(spark, [])
    )
    assert_rows_equal(scores_df.select("doc_id", "score"), [(n, 0.0) for n in range(3)])


def test_empty_input_returns_no_scores(spark):
    assert (
        cross_entropy_difference(documents(spark, []), documents(spark, ROWS)).collect()
        == []
    )


def test_low_quality_documents_have_much_higher_median_score(spark):
    data_dir = sample_folder("sf0.01")
    labels_df = read_corpus(spark, data_dir, "labels")
    scored_df = cross_entropy_scores(spark, data_dir).join(labels_df, "doc_id")
    median_by_quality = dict(
        scored_df.groupBy("quality").agg(F.median("score")).collect()
    )
    assert median_by_quality[0] > median_by_quality[1] + 3
