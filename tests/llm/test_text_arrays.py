"""Tests for word and shingle hashing against a pure-Python reference."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from signalbox.llm import text_arrays
from tests.llm.corpus import split_words

TEXT_STRATEGY = (
    st.none() | st.text("aA \t\néÉжЖ語🚉\x00", max_size=40) | st.just("ab" * 30)
)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1)


def same_equivalence_classes(hashes: list[int], values: list) -> bool:
    return len({*hashes}) == len({*values}) == len({*zip(hashes, values, strict=True)})


@settings(deadline=None, database=None, derandomize=True)
@given(TEXT_LIST_STRATEGY)
def test_word_hashes_match_iff_lowercased_words_match(texts):
    actual = text_arrays.hash_words(pa.array(texts, pa.string()))
    expected = [split_words((text or "").lower()) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert same_equivalence_classes(actual.values.tolist(), sum(expected, []))


@settings(deadline=None, database=None, derandomize=True)
@given(TEXT_LIST_STRATEGY)
def test_shingles_do_not_cross_text_boundaries(texts):
    actual = text_arrays.hash_shingles(pa.array(texts, pa.string()), 3)
    expected = [
        tuple(words[start : start + 3])
        for words in (split_words((text or "").lower()) for text in texts)
        for start in range(max(len(words) - 2, bool(words)))
    ]
    assert same_equivalence_classes(actual.values.tolist(), expected)


def test_splitting_batches_keeps_rows_intact():
    texts = [None, "x" * 3_000_000, "", *["y" * 400_000] * 5]
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in ([], texts)
    ]
    actual = [
        sub_batch["text"].to_pylist() for sub_batch in text_arrays.pieces(batches)
    ]
    assert sum(actual, []) == texts and len(actual) > 2
