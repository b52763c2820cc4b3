"""Exact connected components and shortest paths.

Traversing one edge per shuffle would need as many shuffles as the longest path has edges, and rail
lines are long paths. Instead, edges are partitioned into blocks of bounded size. Each task solves
its block in memory, and only cross-block results carry over to the next iteration. Each iteration
is materialized, which truncates the lineage and limits the cost of executor loss to one iteration.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.keyed import first_by_key, stack
from signalbox.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 1_000_000
PASSES_PER_FOLD = 16


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each distinct ``node`` with its ``component`` (minimum node ID) and component ``size``.

    ``edges`` is undirected. Its ``source`` and ``target`` values must both appear in ``nodes``.
    """
    nodes = nodes.select("node", F.col("node").alias("component"))
    labels = _relabel(nodes, components_from_edges(edges, edges_per_block))
    sizes = materialize(labels.groupBy("component").agg(F.count("*").alias("size")))
    return labels.join(sizes, "component").select("node", "component", "size")


def components_from_edges(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` connected to another node, with its ``component`` (minimum node ID)."""
    labels = None
    for merges in reversed(list(_contract_graph(edges, edges_per_block))):
        labels = merges if labels is None else _relabel(merges, labels)
    if labels is None:
        return edges.selectExpr("source AS node", "target AS component").limit(0)
    return labels


def _contract_graph(edges: DataFrame, edges_per_block: int) -> Iterator[DataFrame]:
    """Contract the graph until no edges remain, yielding each iteration's node-to-component map."""
    node_type = edges.schema["source"].dataType.simpleString()
    min_blocks = edges.sparkSession.sparkContext.defaultParallelism
    endpoints = [
        "greatest(source, target) AS source",
        "least(source, target) AS target",
    ]
    edges = materialize(
        edges.where("source != target").selectExpr(*endpoints).distinct()
    )
    while num_edges := edges.count():
        num_blocks = max(min_blocks, math.ceil(num_edges / edges_per_block))
        block_labels = materialize(
            edges.repartitionByRange(num_blocks, "source", "target").mapInPandas(
                _find_block_components, f"node {node_type}, component {node_type}"
            )
        )
        if num_blocks == 1:
            yield block_labels
            return
        merges = materialize(
            block_labels.groupBy("node").agg(F.min("component").alias("component"))
        )
        yield merges
        # A node that appears in several blocks connects its components from those blocks.
        links = block_labels.toDF("node", "source").join(
            merges.toDF("node", "target"), "node"
        )
        edges = materialize(
            links.where("source != target").select("source", "target").distinct()
        )
        min_blocks = 1


def _relabel(labels: DataFrame, merges: DataFrame) -> DataFrame:
    joined_df = labels.join(
        merges.toDF("component", "merged_into"), "component", "left"
    )
    return materialize(
        joined_df.selectExpr("node", "coalesce(merged_into, component) AS component")
    )


def _find_block_components(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find one block's components using vectorized union-find with path compression."""
    if not (chunks := list(chunks)):
        return
    block = pd.concat(chunks)
    codes, nodes = pd.factorize(
        pd.concat([block["source"], block["target"]]), sort=True
    )
    sources, targets = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[sources] != root[targets]).any():
        endpoint_roots = np.stack([root[sources], root[targets]])
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})


def shortest_paths(
    origins: DataFrame, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the minimum ``cost`` from ``origins`` to each reachable ``node``, with its ``hops``.

    Ties on cost go to the path with the fewest hops. ``edges`` has ``source``, ``target``, a
    non-negative integer ``cost`` and a sortable ``locality``. Locality does not affect the result,
    but fewer iterations are needed when it colocates the consecutive edges of a path. The number of
    blocks depends only on the edge count, so a larger cluster needs no extra iterations. Each
    iteration materializes only the nodes whose path improved.
    """
    edges = materialize(edges)
    num_blocks = max(1, math.ceil(edges.count() / edges_per_block))
    edges = materialize(
        edges.repartitionByRange(num_blocks, "locality", "source", "target").select(
            F.spark_partition_id().alias("block"), "source", "target", "cost"
        )
    )
    block_sources = materialize(edges.selectExpr("block", "source AS node").distinct())
    path_updates = [materialize(origins.selectExpr("node", "0L AS cost", "0 AS hops"))]
    while True:
        frontier = path_updates[-1].join(block_sources, "node")
        active_blocks = [
            row.block for row in frontier.select("block").distinct().collect()
        ]
        best_paths = first_by_key(stack(*path_updates), ["node"], ["cost", "hops"])
        if not active_blocks:
            return best_paths
        if len(path_updates) > PASSES_PER_FOLD:
            path_updates = [materialize(best_paths)]
        new_paths = (
            frontier.groupBy("block")
            .cogroup(edges.where(F.col("block").isin(active_blocks)).groupBy("block"))
            .applyInPandas(_run_block_dijkstra, best_paths.schema)
        )
        # Nulls sort first, so an existing path wins a tie with a new one.
        candidates = stack(*path_updates, new_paths.withColumn("offered", F.lit(True)))
        best_candidates = first_by_key(
            candidates, ["node"], ["cost", "hops", "offered"]
        )
        path_updates.append(
            materialize(best_candidates.where("offered").drop("offered"))
        )


def _run_block_dijkstra(starts: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm on one block, starting from the nodes whose path just improved."""
    columns = ["cost", "hops", "node"]
    adjacency = defaultdict(list)
    for source, target, cost in block[["source", "target", "cost"]].itertuples(
        index=False
    ):
        adjacency[source].append((target, cost))
    queue = sorted(starts[columns].itertuples(index=False, name=None))
    visited = {}
    while queue:
        cost, hops, node = path = heapq.heappop(queue)
        if node not in visited:
            visited[node] = path
            for target, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    return pd.DataFrame(visited.values(), columns=columns)
