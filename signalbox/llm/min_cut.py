"""Optimal binary labeling of a sparse graph via max-flow/min-cut (Greig et al., 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximize total gain minus the weight of the cut edges.

    A positive gain is the capacity from the source to a node, and a negative gain is the capacity
    from the node to the sink. ``edges`` are undirected ``(node, node, weight)`` tuples. Ties are
    broken in favor of the smallest node set.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    in_source_set = [False] * len(gains)
    for start in range(len(gains)):
        while excess[start] > 0 and not in_source_set[start]:
            parents, end = _find_augmenting_path(start, excess, residual, in_source_set)
            if end is None:
                # These nodes cannot reach the sink, so no later flow can pass through them.
                for node in parents:
                    in_source_set[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return in_source_set


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    in_source_set: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in parents and not in_source_set[neighbor]:
                parents[neighbor] = node
                if excess[neighbor] < 0:
                    return parents, neighbor
                queue.append(neighbor)
    return parents, None
