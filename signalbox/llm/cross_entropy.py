"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target model is trained on the in-domain documents, and a background model on all documents. Both
are word bigram models that differ only in their training data: they share the corpus vocabulary and
the same smoothing, and background counts are scaled to the size of the target set.

    P(w | v) = (count(v, w) + strength * P(w)) / (count(v) + strength)
    P(w)     = (count(w) + 1) / (tokens + vocabulary)

Neither model is pruned, broadcast or collected. The corpus is stored as dictionary-encoded chunks,
and each chunk fetches global counts for only its own unigrams and bigrams. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.columns import doc_id
from signalbox.llm.count_exchange import (
    FAN_OUT,
    COUNTS_SCHEMA,
    aggregate_global_counts,
    compress_matrix,
    decode_totals,
    decompress_matrix,
)
from signalbox.llm.text_arrays import sizes_to_offsets, hash_tuples, pieces, hash_words
from signalbox.session import materialize

_CHUNK_SCHEMA = (
    "doc_id array<long>, n_tokens array<long>, vocabulary array<long>, codes binary"
)
_LOSS_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long, target double, background double"
)
# End-of-document token. It also serves as the context for the next document's first word.
_BOUNDARY_TOKEN = 0
# N-grams are keyed by 56 bits of their hash. With a trillion n-grams, one in 70,000 collides.
_KEY_MASK = np.uint64(2**64 - 2**8)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    strength: float = 500.0,
    tokens_per_chunk: int = 1_000_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id, text``). Lower scores are closer to the target domain.

    ``target`` contains the ``doc_id`` of each in-domain document. Returns ``doc_id, in_target,
    n_tokens``, the bits per token under each model as ``target_bits`` and ``background_bits``, and
    their difference as ``score``. Tokens are the lowercased words of the full text plus an
    end-of-document token. Counts are leave-one-out: the token being scored is excluded, so target
    membership alone does not improve a document's score.

    Every row is counted and scored, including rows with a null or duplicate id. A null or empty
    text has only the end-of-document token, and a null id is never in the target. If the target is
    empty, both models are uniform and all scores are 0. Empty input gives an empty result. Other
    columns are ignored. ``tokens_per_chunk`` and ``fan_out`` control task size and do not affect
    the result.
    """
    chunks = docs.select(doc_id(), "text").mapInArrow(
        partial(_tokenize_into_chunks, tokens_per_chunk), _CHUNK_SCHEMA
    )
    chunks = materialize(chunks.withColumn("asker", F.monotonically_increasing_id()))
    chunk_docs = chunks.select("asker", F.inline(F.arrays_zip("doc_id", "n_tokens")))
    target_docs = materialize(
        chunk_docs.join(target.select(doc_id()), "doc_id", "left_semi")
    )
    total_tokens, target_tokens = (
        df.agg(F.sum("n_tokens")).first()[0] for df in (chunk_docs, target_docs)
    )
    vocabulary_size = chunks.select(F.explode("vocabulary")).distinct().count()
    models = _BigramModels(
        total_tokens or 1, target_tokens or 0, vocabulary_size, strength
    )

    target_ids = target_docs.groupBy("asker").agg(
        F.collect_set("doc_id").alias("target_ids")
    )
    chunks = chunks.join(target_ids, "asker", "left")
    n_shards = math.ceil(models.tokens / tokens_per_chunk)
    global_counts = aggregate_global_counts(
        chunks.mapInArrow(_compute_local_counts, COUNTS_SCHEMA), n_shards, fan_out
    )

    def score_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        return models.score(chunk, decode_totals(totals))

    cogrouped = (
        chunks.toDF(*chunks.columns)
        .groupBy("asker")
        .cogroup(global_counts.groupBy("asker"))
    )
    return cogrouped.applyInArrow(score_chunk, _LOSS_SCHEMA).selectExpr(
        "doc_id",
        "in_target",
        "n_tokens",
        "target / n_tokens AS target_bits",
        "background / n_tokens AS background_bits",
        "(target - background) / n_tokens AS score",
    )


def _tokenize_into_chunks(
    tokens_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, tokens, n_buffered = [], [], 0
    for batch in pieces(batches):
        word_hashes = hash_words(batch["text"])
        metadata = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(word_hashes.sizes + 1)
        )
        # Copy the rows so the chunk does not keep the whole text batch in memory.
        rows.append(metadata.take(np.arange(batch.num_rows)))
        tokens.append(
            np.insert(word_hashes.values, word_hashes.bounds[1:], _BOUNDARY_TOKEN)
        )
        n_buffered += len(tokens[-1])
        if n_buffered >= tokens_per_chunk:
            yield _encode_chunk(pa.concat_batches(rows), np.concatenate(tokens))
            rows, tokens, n_buffered = [], [], 0
    if rows:
        yield _encode_chunk(pa.concat_batches(rows), np.concatenate(tokens))


def _encode_chunk(rows: pa.RecordBatch, tokens: np.ndarray) -> pa.RecordBatch:
    encoded = pa.array(tokens.view(np.int64)).dictionary_encode()
    # Assign the lowest codes to the most frequent words, since low codes compress best.
    codes = encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(codes))
    vocabulary = encoded.dictionary.take(frequency_order)
    list_columns = dict(zip(rows.column_names, rows.columns), vocabulary=vocabulary)
    return pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays([0, len(v)], v)
                for name, v in list_columns.items()
            },
            "codes": [compress_matrix(np.argsort(frequency_order)[None, codes])],
        }
    )


class _ChunkNgrams(NamedTuple):
    """A chunk's distinct n-gram keys, with each token's unigram and bigram index into them."""

    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    in_target: np.ndarray


def _get_document_columns(chunk: pa.Table | pa.RecordBatch) -> dict[str, pa.Array]:
    ids = chunk["doc_id"][0].values
    n_tokens = chunk["n_tokens"][0].values
    in_target = pc.is_in(ids, pc.list_flatten(chunk["target_ids"]))
    return {"doc_id": ids, "in_target": in_target, "n_tokens": n_tokens}


def _extract_ngrams(chunk: pa.Table | pa.RecordBatch) -> _ChunkNgrams:
    vocabulary = chunk["vocabulary"][0].values.to_numpy().view(np.uint64)
    codes = decompress_matrix(chunk["codes"][0].as_py())[0].view(np.int64)
    hashes = hash_tuples(vocabulary[np.roll(codes, 1)], vocabulary[codes])
    hashes = np.concatenate([vocabulary, hashes]) & _KEY_MASK
    keys, key_indices = np.unique(hashes, return_inverse=True)
    doc_columns = _get_document_columns(chunk)
    in_target = np.repeat(np.asarray(doc_columns["in_target"]), doc_columns["n_tokens"])
    return _ChunkNgrams(
        keys, key_indices[codes], key_indices[len(vocabulary) :], in_target
    )


def _compute_local_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        compressed_counts = compress_matrix(_count_ngrams(_extract_ngrams(chunk)))
        yield pa.record_batch({"asker": chunk["asker"], "counted": [compressed_counts]})


def _count_ngrams(ngrams: _ChunkNgrams) -> np.ndarray:
    """Return a matrix with three rows: n-gram keys, target counts and total counts."""
    counts = np.zeros((3, len(ngrams.keys)), np.int64)
    counts[0] = ngrams.keys.view(np.int64)
    for key_indices in (ngrams.word, ngrams.pair):
        counts[1] += np.bincount(
            key_indices[ngrams.in_target], minlength=len(ngrams.keys)
        )
        counts[2] += np.bincount(key_indices, minlength=len(ngrams.keys))
    return counts.view(np.uint64)


@dataclass(frozen=True)
class _BigramModels:
    tokens: int
    target_tokens: int
    vocabulary: int
    strength: float

    def score(self, chunk: pa.Table, totals: np.ndarray) -> pa.Table:
        """Return the total loss in bits for each document in the chunk, under both models."""
        ngrams = _extract_ngrams(chunk)
        doc_columns = _get_document_columns(chunk)
        doc_offsets = sizes_to_offsets(doc_columns["n_tokens"].to_numpy())[:-1]
        for name, counts, held_out, scale in (
            ("target", totals[0], ngrams.in_target, 1.0),
            ("background", totals[1], 1, self.target_tokens / self.tokens),
        ):
            doc_columns[name] = np.add.reduceat(
                self._bits(ngrams, counts * scale, held_out * scale), doc_offsets
            )
        return pa.table(doc_columns)

    def _bits(
        self, ngrams: _ChunkNgrams, counts: np.ndarray, held_out: np.ndarray | float
    ) -> np.ndarray:
        unigram_counts = counts[ngrams.word]
        unigram_probs = (unigram_counts - held_out + 1) / (
            self.target_tokens - held_out + self.vocabulary
        )
        context_counts = np.roll(unigram_counts, 1) - held_out + self.strength
        return -np.log2(
            (counts[ngrams.pair] - held_out + self.strength * unigram_probs)
            / context_counts
        )
