"""In-memory reference implementations used to verify the distributed graph algorithms."""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node = {}
    for start in neighbours:
        if start not in component_by_node:
            members, frontier = set(), {start}
            while frontier:
                members |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - members
                )
            component_by_node |= dict.fromkeys(members, members)
    return component_by_node


def pagerank(weights: dict[tuple, int], damping: float = 0.85) -> list[tuple]:
    """Return (node, PageRank score) pairs by solving the linear system directly."""
    node_index = {
        node: index
        for index, node in enumerate({node for edge in weights for node in edge})
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for (src, dst), weight in weights.items():
        transitions[node_index[dst], node_index[src]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * transitions,
        np.full(len(node_index), (1 - damping) / len(node_index)),
    )
    return list(zip(node_index, scores.tolist()))


def shortest_paths(graph: dict[str, dict], source: str) -> dict[str, tuple]:
    """Return the minimum (distance, hops) from ``source`` to each node, where ``graph[a][b]`` is an edge length."""
    settled, queue = {}, [(0, 0, source)]
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = distance, hops
            for neighbour, edge_length in graph.get(node, {}).items():
                heapq.heappush(queue, (distance + edge_length, hops + 1, neighbour))
    return settled


def modularity(weights: dict[tuple, int], community: dict) -> float:
    """Return the fraction of edge weight within communities minus the fraction expected at random."""
    total_weight = sum(weights.values())
    internal_weight = sum(
        weight
        for (src, dst), weight in weights.items()
        if community[src] == community[dst]
    )
    volumes = Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[community[node]] += weight
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def greedy_modularity(weights: dict[tuple, int]) -> float:
    """Return the modularity reached by greedily merging the highest-gain community pair (Clauset et al., 2004)."""
    node_index = {
        node: index
        for index, node in enumerate(
            sorted({node for edge in weights for node in edge})
        )
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (src, dst), weight in weights.items():
        adjacency[node_index[src], node_index[dst]] = weight
    adjacency = (adjacency + adjacency.T) / adjacency.sum() / 2
    gains = adjacency - np.outer(adjacency.sum(axis=0), adjacency.sum(axis=0))
    while (pair_gains := np.triu(gains, 1)).max() > 0:
        target, source = np.unravel_index(pair_gains.argmax(), pair_gains.shape)
        gains[target] += gains[source]
        gains[:, target] += gains[:, source]
        gains[source] = gains[:, source] = 0
    return gains.trace()


def great_circle_km(origin: dict, destination: dict) -> Decimal:
    """Return the great-circle distance between two airports, using the angle between their position vectors."""

    def to_unit_vector(airport: dict) -> tuple[float, float, float]:
        latitude = math.radians(airport["latitude"])
        longitude = math.radians(airport["longitude"])
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    src_vector = to_unit_vector(origin)
    dst_vector = to_unit_vector(destination)
    angle = 2 * math.atan2(
        math.dist(src_vector, dst_vector),
        math.dist(src_vector, [-coord for coord in dst_vector]),
    )
    return Decimal(6371 * angle).quantize(Decimal("0.001"), ROUND_HALF_UP)
