"""Brute-force reference implementations for testing the distributed graph algorithms."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable


def _compute_reachability(edges: Iterable[tuple]) -> dict:
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for source in list(successors):
        visited, frontier = {source}, {source}
        while (
            frontier := set().union(*(successors[node] for node in frontier)) - visited
        ):
            visited |= frontier
        reachable[source] = visited
    return reachable


def find_strongly_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to its strongly connected component, excluding single-node components."""
    reachable = _compute_reachability(edges)
    components = {
        node: {other for other in visited if node in reachable.get(other, ())}
        for node, visited in reachable.items()
    }
    return {
        node: component for node, component in components.items() if len(component) > 1
    }


def find_connected_components(edges: list[tuple]) -> list[tuple]:
    components = find_strongly_connected_components(
        edges + [(dst, src) for src, dst in edges]
    )
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def page_rank(edges: set[tuple], iterations: int) -> list[tuple]:
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    nodes = {*out_degree, *in_degree}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass, contributions = (
            sum(scores[node] for node in nodes if not out_degree[node]),
            Counter(),
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes]


def compute_earliest_arrivals(edges: list[tuple], sources: Iterable) -> dict:
    arrival_times = dict.fromkeys(sources, -math.inf)
    changed = True
    while changed:
        changed = False
        for src, dst, time in edges:
            if (
                arrival_times.get(src, math.inf)
                <= time
                < arrival_times.get(dst, math.inf)
            ):
                arrival_times[dst], changed = time, True
    return arrival_times
