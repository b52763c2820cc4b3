"""Exact top-k inner product search, based on LEMP (Teflioudi et al., 2015) and FEXIPRO (Li et al.,
2017).

Vectors are sorted by descending norm and partitioned into blocks. Each query first searches the
highest-norm block to get a score threshold, then searches only the blocks whose maximum norm could
reach it. Within a block, vectors are rotated onto their singular vectors, so that the leading
components account for most of an inner product and Cauchy-Schwarz bounds the remainder. Exact
integer products are computed only for pairs whose upper bound reaches the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.keyed import top_n_by_key
from signalbox.session import materialize, repartition_for_explode

# Fraction of a block's energy (sum of squared norms) that its leading components must capture.
LEADING_ENERGY_RATIO = 0.85
# Bounds are widened by this fraction of the product of the two norms, well above rounding error.
BOUND_TOLERANCE = 1e-9
_ROW_BATCH_SIZE = 256
_MAX_CELLS_PER_BATCH = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``vec_id``'s ``embedding`` to an integer ``vector`` of ``floor(scale * x)``.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform(values, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 8192
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches the candidate with
    the same id. Each task processes about ``block_rows`` rows from each input.

    Ties are broken by the lower id, and a query with fewer than ``k`` candidates returns them all.
    Rows with a null id or vector are dropped, and rows sharing an id are deduplicated to the
    lexicographically smallest vector. Vectors with fewer dimensions, including empty ones, are
    zero-padded. Scores saturate at the int64 limits. If either input is empty, so is the result.
    Other columns are ignored.
    """
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    n_groups, n_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )
    queries = queries.withColumn("group", F.pmod(F.hash("vec_id"), F.lit(n_groups)))
    partitioned_by_norm = candidates.repartitionByRange(
        n_blocks, F.desc("norm"), "vec_id"
    )
    candidates = materialize(
        partitioned_by_norm.withColumn("block", F.spark_partition_id())
    )
    max_norms = materialize(
        candidates.groupBy("block").agg(F.max("norm").alias("longest"))
    )
    first_block, last_block = (
        block_id or 0
        for block_id in max_norms.agg(F.min("block"), F.max("block")).first()
    )

    initial_probes = queries.withColumns(
        {"block": F.lit(first_block), "floor": F.lit(-math.inf)}
    )
    matches = materialize(_search_blocks(initial_probes, candidates, k))
    kth_score = F.when(F.count("*") == k, F.min("score").cast("double"))
    thresholds = matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    remaining_probes = (
        repartition_for_explode(
            queries.join(thresholds, "vec_id", "left").fillna({"floor": -math.inf}),
            "vec_id",
        )
        .withColumn(
            "block", F.explode(F.sequence(F.lit(first_block), F.lit(last_block)))
        )
        .join(max_norms.filter(F.col("block") > first_block), "block")
        .filter(
            F.col("norm") * F.col("longest") * (1 + BOUND_TOLERANCE) >= F.col("floor")
        )
    )
    matches = matches.union(_search_blocks(remaining_probes, candidates, k))
    top_k = top_n_by_key(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return materialize(
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .dropna()
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("norm", F.sqrt(squared_norm))
    )


def _search_blocks(probes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Cogroup each query group with every candidate block it probes, and search that block."""

    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        return search(queries, block, k)[0]

    tile_keys = ["group", "block"]
    tile_candidates = candidates.join(probes.select(*tile_keys).distinct(), "block")
    tile_queries = probes.selectExpr(
        "group AS asking", "block AS asked", "vec_id", "vector", "floor"
    )
    cogrouped = tile_queries.groupBy("asking", "asked").cogroup(
        tile_candidates.groupBy(*tile_keys)
    )
    return cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )


def search(queries: pa.Table, block: pa.Table, k: int) -> tuple[pa.Table, int]:
    """Find each query's top ``k`` matches in one block that score at least its ``floor``.

    Returns the matches and the number of exact inner products computed.
    """
    n_dims = max(
        pc.max(pc.list_value_length(t["vector"])).as_py() or 1 for t in (queries, block)
    )
    query_matrix = _to_matrix(queries["vector"], n_dims)
    block_matrix = _to_matrix(block["vector"], n_dims)
    order = np.argsort(-np.linalg.norm(block_matrix, axis=1), kind="stable")
    block_matrix = block_matrix[order]
    candidate_ids = block["vec_id"].to_numpy()[order]
    query_ids = queries["vec_id"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    query_sketch, block_sketch = _build_upper_bound_sketches(query_matrix, block_matrix)
    query_norms = np.linalg.norm(query_matrix, axis=1)
    block_norms = np.linalg.norm(block_matrix, axis=1)

    top_k, n_products = np.empty((3, 0), np.int64), 0
    for start in range(0, len(block_matrix), _ROW_BATCH_SIZE):
        active = np.flatnonzero(
            query_norms * block_norms[start] * (1 + BOUND_TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        upper_bounds = (
            query_sketch[active] @ block_sketch[start : start + _ROW_BATCH_SIZE].T
        )
        rows, columns = np.nonzero(upper_bounds >= thresholds[active, None])
        rows, columns = active[rows], start + columns
        scores = _compute_exact_products(
            query_matrix,
            block_matrix,
            rows,
            columns,
            query_norms[rows] * block_norms[columns],
        )
        n_products += len(scores)
        is_eligible = (scores >= thresholds[rows]) & (
            candidate_ids[columns] != query_ids[rows]
        )
        top_k = np.hstack(
            [top_k, np.stack([rows, candidate_ids[columns], scores])[:, is_eligible]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    return (
        pa.table(
            {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        ),
        n_products,
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    has_value = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix


def _build_upper_bound_sketches(
    query_matrix: np.ndarray, block_matrix: np.ndarray
) -> list[np.ndarray]:
    """Build low-dimensional sketches whose inner products are upper bounds on the exact ones.

    Each bound sums the product over the leading components, the product of the residual norms, and
    a rounding tolerance.
    """
    float_block = block_matrix.astype(float)
    rotation, energies, _ = np.linalg.svd(float_block.T @ float_block, hermitian=True)
    n_leading = 1 + np.searchsorted(
        np.cumsum(energies), LEADING_ENERGY_RATIO * energies.sum()
    )
    return [
        np.column_stack(
            [
                rotated[:, :n_leading],
                np.linalg.norm(rotated[:, n_leading:], axis=1),
                np.linalg.norm(rotated, axis=1) * math.sqrt(BOUND_TOLERANCE),
            ]
        )
        for rotated in (query_matrix @ rotation, float_block @ rotation)
    ]


def _compute_exact_products(
    query_matrix: np.ndarray,
    block_matrix: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    norm_products: np.ndarray,
) -> np.ndarray:
    """Compute the exact inner product of each pair.

    Pairs that might overflow int64 are recomputed with arbitrary precision and clamped.
    """
    scores = np.empty(len(rows), np.int64)
    batch_size = 1 + _MAX_CELLS_PER_BATCH // block_matrix.shape[1]
    for i in range(0, len(rows), batch_size):
        batch = slice(i, i + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", query_matrix[rows[batch]], block_matrix[columns[batch]]
        )
    for i in np.flatnonzero(norm_products > _INT64_INFO.max / 2):
        exact_score = math.sumprod(
            query_matrix[rows[i]].tolist(), block_matrix[columns[i]].tolist()
        )
        scores[i] = min(max(exact_score, _INT64_INFO.min), _INT64_INFO.max)
    return scores
