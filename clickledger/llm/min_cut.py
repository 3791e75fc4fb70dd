"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections import Counter
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises total ``gains`` minus the weight of the cut edges.

    A positive gain is a source-to-node capacity, and a negative gain is a node-to-sink capacity. Each node's excess
    is pushed along shortest augmenting paths to the nearest deficit. If a breadth-first search finds no deficit, its
    nodes can never reach the sink again, so they are assigned to the source side and skipped in later searches.
    """
    excess = list(gains)
    source_side = [False] * len(gains)
    residual = [Counter() for _ in gains]
    for u, v, weight in edges:
        residual[u][v] += weight
        residual[v][u] += weight

    for start in range(len(gains)):
        while excess[start] > 0 and not source_side[start]:
            parents, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment(excess, residual, parents, start, node)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity > 0
                        and neighbour not in parents
                        and not source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    source_side[node] = True
    return source_side


def _augment(
    excess: list[int],
    residual: list[Counter],
    parents: dict[int, int],
    start: int,
    end: int,
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
