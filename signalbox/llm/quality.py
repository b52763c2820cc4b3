"""Train a `byte_network` quality classifier on labelled documents and score a corpus with it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.byte_network import CHUNK_BYTES, ByteCNN, chunk_texts, train
from signalbox.llm.columns import doc_id
from signalbox.llm.text_arrays import RaggedArray, sizes_to_offsets, pieces


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to ``max_documents`` labelled documents are sampled by hash, each with
    up to ``chunks_per_document`` evenly spaced chunks. The defaults cap the sample at 8 MB.
    """

    max_documents: int = 8000
    chunks_per_document: int = 4
    steps: int = 500
    batch: int = 32
    seed: int = 0


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ByteCNN:
    """Fit a network to the ``text`` of the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1.

    Other labels, including nulls, are skipped. Documents are deduplicated, keeping the lowest label.
    With no training examples, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64(F.lit(training.seed), "doc_id"))
        .limit(training.max_documents)
    )
    sample = (
        docs.select(doc_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(
            partial(_sample_chunks, training.chunks_per_document),
            "doc_id long, label double, chunks binary",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    packed_chunks = sample["chunks"].to_pylist()
    texts = RaggedArray(
        np.frombuffer(b"".join(packed_chunks), np.uint8).reshape(-1, CHUNK_BYTES),
        sizes_to_offsets(
            np.array([len(chunks) // CHUNK_BYTES for chunks in packed_chunks])
        ),
    )
    return train(
        texts, sample["label"].to_numpy(), training.steps, training.batch, training.seed
    )


def _sample_chunks(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    midpoints = (np.arange(limit) + 0.5) / limit
    for batch in pieces(batches):
        sampled_chunks = [
            chunks[np.unique((midpoints * len(chunks)).astype(int))].tobytes()
            for chunks in chunk_texts(batch["text"]).lists()
        ]
        yield batch.drop_columns("text").append_column(
            "chunks", pa.array(sampled_chunks)
        )


def score_quality(docs: DataFrame, model: ByteCNN) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full ``text`` is of good quality.

    No shuffle is needed, and the model has a fixed size of about 130 KB. A null text is scored like
    an empty one, as a single chunk of padding. Each input row yields one output row, even with a
    null or duplicate id, and empty input gives an empty result. Other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores = model.probabilities(chunk_texts(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return docs.select(doc_id(), "text").mapInArrow(
        score_batches, "doc_id long, score double"
    )
