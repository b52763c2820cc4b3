"""Tests for the byte-level CNN quality model: gradients, text coverage and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalbox import Sources
from signalbox.llm.byte_network import FILTER_WIDTH, PADDING_BYTE, ByteCNN, chunk_texts
from signalbox.llm.jobs import quality_scores, read_corpus
from signalbox.llm.quality import TrainingConfig, fit_quality_model, score_quality
from tests.compare import assert_rows_equal, collect_sorted_rows, sample_folder
from tests.llm.corpus import documents, random_text, table

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("size", [0, 3, 255, 256, 257, 496, 497, 5000])
def test_chunks_contain_exactly_the_sliding_windows_of_the_text(size):
    def sliding_windows(data: bytes) -> set[bytes]:
        return {
            data[start : start + FILTER_WIDTH]
            for start in range(len(data) - FILTER_WIDTH + 1)
        }

    text = random_text(size, 1000)[:size]
    _, chunks, _ = chunk_texts(pa.array(["BEFORE", text, "AFTER"])).lists()
    chunk_windows = set().union(
        *(sliding_windows(chunk[chunk != PADDING_BYTE].tobytes()) for chunk in chunks)
    )
    assert len(chunks) and chunk_windows == sliding_windows(text.encode())


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(
        *(w + rng.normal(0, 0.1, w.shape) for w in ByteCNN.untrained(rng))
    )
    texts = chunk_texts(pa.array([random_text(1, 90), "é!", ""]))
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss(param_name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(
            **{param_name: getattr(network, param_name) + delta}
        )
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()

    for param_name, grad in network.gradient(texts, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, grad.shape)
        assert compute_loss(param_name, delta) - compute_loss(
            param_name, -delta
        ) == pytest.approx(2 * (grad * delta).sum(), 1e-4)


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark):
    texts = [random_text(n, 60, "abcdef" if n % 2 else "#$%|") for n in range(40)]
    labels = [(n, n % 2) for n in range(40)] + [(1, None), (3, 1), (None, 1), (99, 0)]
    docs_df = documents(spark, [*enumerate(texts), (0, None)])
    model = fit_quality_model(
        docs_df, table(spark, labels, LABEL_SCHEMA), TrainingConfig(steps=60)
    )
    rows = [(1, texts[1] * 300), (2, texts[1] * 300 + texts[0] * 3000)]
    rows += [(3, ""), (None, None), (3, "")]
    scores = score_quality(documents(spark, rows), model).collect()
    score_by_id = dict(scores)
    assert len(scores) == 5 and score_by_id[1] > 0.9 > 0.1 > score_by_id[2]
    assert 0 <= score_by_id[3] <= 1 and score_by_id[3] == pytest.approx(
        score_by_id[None]
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert_rows_equal(score_quality(documents(spark, [(1, "a")]), model), [(1, 0.5)])
    assert score_quality(documents(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = sample_folder("sf0.1")
    labels_df = read_corpus(spark, data_dir, "labels")
    scores_df = quality_scores(spark, data_dir)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    recalls = (
        held_out_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)

    rows = collect_sorted_rows(scores_df)
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out, _, _ in rows
    )
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels")
    )
    assert_rows_equal(
        quality_scores(spark, Sources(data_dir, {"labels": str(tmp_path / "labels")})),
        rows,
    )
