"""Test top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from signalbox.llm import sql
from signalbox.llm.inner_products import search, top_inner_products
from signalbox.llm.jobs import nearest_embeddings
from tests.compare import assert_matches_sql, assert_rows_equal, sample_folder
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (
                max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank + 1, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k)
        ]
    return results


def skewed_vectors(count: int) -> list[list[int]]:
    rng = np.random.default_rng(3)
    scales = rng.lognormal(3, 1, (count, 1)) * 0.8 ** np.arange(16)
    return (rng.normal(size=(count, 16)) * scales).astype(int).tolist()


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_top_k_matches_brute_force(spark, block_rows):
    vectors = (
        skewed_vectors(600)
        + [[90] * 16] * 300
        + [[], [0, 0], [-5], [2**40] * 3, [2**41]]
    )
    rows = [(index * 37 % 907, vector) for index, vector in enumerate(vectors)]
    queries = rows[::15] + rows[-5:]
    candidates_df = table(
        spark, [*rows, rows[0], (None, [9999]), (2000, None)], VECTOR_SCHEMA
    )
    result_df = top_inner_products(
        table(spark, queries, VECTOR_SCHEMA), candidates_df, 10, block_rows
    )
    assert_rows_equal(result_df, brute_force_top_k(dict(queries).items(), rows, 10))


def test_search_prunes_most_inner_products():
    vectors = skewed_vectors(8000)
    block = pa.table({"vec_id": range(8000), "vector": vectors})
    queries = block[:50].append_column("floor", [[-math.inf] * 50])
    results, num_products = search(queries, block, 10)
    assert results.num_rows == 500 and num_products < 0.1 * 50 * 8000


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    assert top_inner_products(empty_df, single_row_df).collect() == []
    assert top_inner_products(single_row_df, empty_df).collect() == []


def test_job_matches_reference_sql(spark, tmp_path):
    invalid_vectors = [None, [math.nan, 1.0], [-math.inf, 1.0], [None, 1.0]]
    rows = [
        (100 * n, v)
        for n, v in enumerate(
            [*invalid_vectors, [0.5, -0.0001], [0.0, 0.0], [-1.0, 2.0]]
        )
    ]
    edge_cases_df = table(spark, rows, "vec_id long, embedding array<float>")
    edge_cases_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    for data_dir in (str(tmp_path), sample_folder("sf0.1")):
        assert_matches_sql(
            nearest_embeddings(spark, data_dir), sql.NEAREST_EMBEDDINGS, data_dir
        )
