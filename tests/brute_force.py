"""Brute-force reference implementations used to verify the distributed iterative algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping


def components(groups: Iterable[Iterable[int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, treating each group as a clique."""
    groups = [set(group) for group in groups]
    component_ids = {node: node for group in groups for node in group}
    while unconverged_groups := [
        group for group in groups if len({component_ids[node] for node in group}) > 1
    ]:
        for group in unconverged_groups:
            component_ids |= dict.fromkeys(
                group, min(component_ids[node] for node in group)
            )
    return component_ids


def page_rank(
    edges: Mapping[tuple[Hashable, Hashable], int], iterations: int
) -> dict[Hashable, tuple[int, float]]:
    """Return the weighted degree and PageRank score of each node in an undirected graph."""
    directed_edges = [
        (src, dst, weight)
        for pair, weight in edges.items()
        for src, dst in (pair, pair[::-1])
    ]
    degrees = Counter()
    for node, _, weight in directed_edges:
        degrees[node] += weight
    scores = {node: 1 / len(degrees) for node in degrees}
    for _ in range(iterations):
        previous_scores, scores = scores, {
            node: 0.15 / len(degrees) for node in degrees
        }
        for src, dst, weight in directed_edges:
            scores[dst] += 0.85 * previous_scores[src] * weight / degrees[src]
    return {node: (degrees[node], scores[node]) for node in degrees}


def seasonal_strengths(
    clicks: Iterable[tuple[int, Hashable]], iterations: int
) -> list[tuple]:
    """Return (publisher, click count, span in weeks, seasonally adjusted strength) for each publisher.

    ``clicks`` contains one (publisher, week) pair per click.
    """
    weeks_by_publisher = defaultdict(list)
    clicks_by_week = Counter()
    for publisher, week in clicks:
        weeks_by_publisher[publisher].append(week)
        clicks_by_week[week] += 1
    bounds = {
        publisher: (min(weeks), max(weeks))
        for publisher, weeks in weeks_by_publisher.items()
    }
    spans = {
        publisher: {week for week in clicks_by_week if first <= week <= last}
        for publisher, (first, last) in bounds.items()
    }
    seasonal_index, strengths = dict.fromkeys(clicks_by_week, 1.0), {}
    for _ in range(iterations):
        strengths = {
            publisher: len(weeks_by_publisher[publisher])
            / sum(seasonal_index[week] for week in span)
            for publisher, span in spans.items()
        }
        seasonal_index = {
            week: count
            / sum(
                strengths[publisher] for publisher in spans if week in spans[publisher]
            )
            for week, count in clicks_by_week.items()
        }
    return [
        (
            publisher,
            len(weeks_by_publisher[publisher]),
            len(spans[publisher]),
            strengths[publisher],
        )
        for publisher in spans
    ]
