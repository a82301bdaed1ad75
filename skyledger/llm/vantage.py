"""Vantage-point trees over 64-bit fingerprints using Hamming distance (Yianilos 1993)."""

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 2**13


class VantageTree:
    """Index of distinct fingerprints, recursively partitioned at the median distance from a vantage point.

    A node is either a leaf index or a (vantage point, radius, inside, outside) tuple, where inside
    holds the points within the radius. ``leaves`` stores the point indices of each leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = _LEAF_SIZE):
        self.points = points.view(np.uint64)
        self.leaves: list[np.ndarray] = []
        self._root = self._build(
            np.arange(len(points)), leaf_size, np.random.default_rng(0)
        )

    def _build(
        self, indices: np.ndarray, leaf_size: int, rng: np.random.Generator
    ) -> tuple | int:
        if len(indices) <= leaf_size:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        vantage = self.points[rng.choice(indices)]
        distances = np.bitwise_count(self.points[indices] ^ vantage)
        # Distances are integers, so pick the radius that gives the most balanced split.
        radius = int(
            np.abs(np.cumsum(np.bincount(distances))[:-1] - len(indices) / 2).argmin()
        )
        subsets = indices[distances <= radius], indices[distances > radius]
        return (
            vantage,
            radius,
            *(self._build(subset, leaf_size, rng) for subset in subsets),
        )

    def visits(
        self, queries: np.ndarray, max_dist: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf with the indices of the queries that may be within ``max_dist`` of its region.

        By the triangle inequality, a query at distance d from a vantage point has no neighbour
        inside if d - max_dist > radius, and none outside if d + max_dist <= radius.
        """
        stack = [(self._root, queries.view(np.uint64), np.arange(len(queries)))]
        while stack:
            node, values, indices = stack.pop()
            if isinstance(node, int):
                yield node, indices
                continue
            vantage, radius, inside, outside = node
            distances = np.bitwise_count(values ^ vantage).astype(np.int16)
            for child, mask in (
                (outside, distances + max_dist > radius),
                (inside, distances - max_dist <= radius),
            ):
                if mask.any():
                    stack.append((child, values[mask], indices[mask]))

    def neighbours(
        self, queries: np.ndarray, max_dist: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, point indices) for all pairs within Hamming distance ``max_dist``."""
        for leaf, query_idx in self.visits(queries, max_dist):
            point_idx = self.leaves[leaf]
            for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
                batch_idx = query_idx[start : start + _QUERY_BATCH_SIZE]
                mask = (
                    np.bitwise_count(
                        queries.view(np.uint64)[batch_idx, None]
                        ^ self.points[point_idx]
                    )
                    <= max_dist
                )
                if mask.any():
                    rows, columns = np.nonzero(mask)
                    yield batch_idx[rows], point_idx[columns]


def spanning_links(
    points: np.ndarray, query_batches: Iterable[np.ndarray], max_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield spanning forest edges, at most one per fingerprint.

    The edges form the same connected components as all pairs within ``max_dist`` that include one of ``points``.
    """
    tree = VantageTree(points)
    parents = np.arange(len(points))
    for queries in itertools.chain([points], query_batches):
        matches = np.full(len(queries), -1)
        for query_idx, point_idx in tree.neighbours(queries, max_dist):
            unmatched = matches[query_idx] < 0
            matches[query_idx[unmatched]] = point_idx[unmatched]
            _union(parents, matches[query_idx], point_idx)
        if queries is not points:
            yield queries[matches >= 0], points[matches[matches >= 0]]
    roots = points[_find_roots(parents, np.arange(len(points)))]
    yield points[roots != points], roots[roots != points]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return parents[nodes]


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (unmerged := left != right).any():
        left = _find_roots(parents, left[unmerged])
        right = _find_roots(parents, right[unmerged])
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
