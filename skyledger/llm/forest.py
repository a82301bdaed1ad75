"""Random-projection forest index for a single shard of vectors."""

import math
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Large enough to amortize NumPy call overhead, small enough for the batch's priorities to fit in the CPU cache.
_QUERY_BATCH_SIZE = 16


class Forest(NamedTuple):
    """A set of complete binary trees over the same ``vectors``, sorted by ``ids`` in ascending order.

    The root of each tree is node 1, and node n has children 2n and 2n + 1. A node splits its vectors at the
    median ``thresholds[tree, n]`` along ``directions[tree, n]``, so trees stay balanced even with duplicates.
    ``orders[tree]`` holds the vector indices in leaf order.
    """

    ids: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray
    thresholds: np.ndarray
    orders: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> "Forest":
        """Build a forest from nonzero vectors, splitting each node along the difference of two random members."""
        id_order = (
            np.lexsort([*vectors.T, ids])
            if len(np.unique(ids)) < len(ids)
            else np.argsort(ids)
        )
        ids, vectors = ids[id_order], vectors[id_order]
        points = _augment_to_unit_sphere(vectors)
        rng = np.random.default_rng(seed)
        n_leaves = 2 ** math.ceil(math.log2(max(1, len(ids) / leaf_size)))
        directions = np.zeros((trees, n_leaves, points.shape[1]), np.float32)
        thresholds = np.zeros((trees, n_leaves), np.float32)
        orders = np.tile(np.arange(len(ids), dtype=np.int32), (trees, 1))
        for tree, order in enumerate(orders):
            for node in range(1, n_leaves):
                (start, middle), (_, end) = _node_range(
                    2 * node, len(ids)
                ), _node_range(2 * node + 1, len(ids))
                node_points = points[order[start:end]]
                direction = np.subtract(
                    *node_points[rng.integers(len(node_points), size=2)]
                )
                if not direction.any():
                    direction = rng.standard_normal(len(direction))
                directions[tree, node] = _normalize(direction)
                projections = node_points @ directions[tree, node]
                sort_order = np.argsort(projections, kind="stable")
                order[start:end] = order[start:end][sort_order]
                thresholds[tree, node] = projections[sort_order[middle - start]]
        return cls(ids, vectors, directions, thresholds, orders)

    def candidates(
        self, queries: np.ndarray, n_candidates: int
    ) -> Iterator[np.ndarray]:
        """Yield vector indices per query, best leaves first, until ``n_candidates`` is reached (duplicates count)."""
        n_vectors = len(self.ids)
        n_leaves = self.thresholds.shape[1]
        starts, ends = np.transpose(
            [_node_range(leaf, n_vectors) for leaf in range(n_leaves, 2 * n_leaves)]
        )
        n_probes = min(
            math.ceil(n_candidates / (n_vectors // n_leaves)), self.thresholds.size
        )
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            for trees, leaves in zip(
                *self._queues(
                    queries[batch_start : batch_start + _QUERY_BATCH_SIZE], n_probes
                )
            ):
                lengths = ends[leaves] - starts[leaves]
                offsets = lengths.cumsum() - lengths
                shifts = (trees * n_vectors + starts[leaves] - offsets).repeat(
                    np.where(offsets < n_candidates, lengths, 0)
                )
                yield self.orders.take(shifts + np.arange(len(shifts)))

    def _queues(
        self, queries: np.ndarray, n_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree and leaf indices of the first ``n_probes`` leaves in each query's priority queue.

        All trees share one queue. A node's priority is its penalty: the sum of squared margins at the
        ancestor splits where the query falls on the opposite side. Ties are broken by tree index, then by
        the last opposite-side node on the path. All trees are traversed together, one level at a time.
        """
        margins = [
            self.directions[:, :, :-1] @ _normalize(query).astype(np.float32)
            - self.thresholds
            for query in queries
        ]
        margins = np.array(margins, float)
        penalties = np.zeros((len(queries), len(self.orders), 1))
        last_opposite_nodes = np.ones(penalties.shape, np.int32)
        for depth in range(1, self.thresholds.shape[1].bit_length()):
            nodes = np.arange(2**depth, 2 ** (depth + 1), dtype=np.int32)
            parents = np.arange(len(nodes)) // 2
            margin = margins[:, :, nodes // 2]
            is_opposite_side = (margin < 0) == (nodes % 2 == 1)
            penalties = penalties[:, :, parents] + is_opposite_side * margin**2
            last_opposite_nodes = np.maximum(
                last_opposite_nodes[:, :, parents], is_opposite_side * nodes
            )

        cutoffs = np.partition(penalties.reshape(len(queries), -1), n_probes - 1)[
            :, n_probes - 1
        ]
        query_indices, trees, leaves = selected = np.nonzero(
            penalties <= cutoffs[:, None, None]
        )
        sort_order = np.lexsort(
            [last_opposite_nodes[selected], trees, penalties[selected], query_indices]
        )
        best = sort_order[
            query_indices.searchsorted(np.arange(len(queries)))[:, None]
            + np.arange(n_probes)
        ]
        return trees[best], leaves[best]

    def rerank(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        candidates: Iterable[np.ndarray],
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices and scores of each query's top ``k`` candidates by inner product. Ties go to the smaller id."""
        scale = float(max(self.vectors.max(), -self.vectors.min()))
        vectors_f32 = (self.vectors / scale).astype(np.float32)
        for query_id, query, query_candidates in zip(query_ids, queries, candidates):
            is_candidate = np.zeros(len(self.ids), bool)
            is_candidate[query_candidates] = True
            indices = np.flatnonzero(is_candidate & (self.ids != query_id))
            # Skip the float32 prefilter if scores may overflow or underflow, since very different vectors can then tie.
            if len(indices) > k and 1e-290 < scale * float(np.abs(query).max()) < 1e290:
                indices = indices[
                    _top_k_candidates(vectors_f32.take(indices, axis=0), query, k)
                ]
            # Unlike a matrix product, einsum scores identical vectors identically regardless of row position.
            scores = np.einsum("ij,j->i", self.vectors[indices], query)
            if len(indices) > k:
                meets_cutoff = scores >= np.partition(scores, -k)[-k]
                indices = indices[meets_cutoff]
                scores = scores[meets_cutoff]
            top_k = np.argsort(-scores, kind="stable")[:k]
            yield indices[top_k], scores[top_k]

    def calibrate(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> int:
        """Return the number of candidates needed to reach the target ``recall`` on these queries."""
        all_indices = np.arange(len(self.ids))
        search_depths = [[0]]
        ground_truth = self.rerank(query_ids, queries, [all_indices] * len(queries), k)
        for (true_neighbours, _), candidates in zip(
            ground_truth, self.candidates(queries, self.orders.size)
        ):
            positions = np.flatnonzero(
                np.isin(all_indices, true_neighbours).take(candidates)
            )
            search_depths.append(
                positions[np.unique(candidates[positions], return_index=True)[1]]
            )
        # A vector appears once per tree, so the lower bound leaves k vectors besides the query even if all trees agree.
        return max(
            int(np.quantile(np.concatenate(search_depths), recall, method="higher"))
            + 1,
            (k + 1) * len(self.orders),
        )


def _top_k_candidates(vectors_f32: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of vectors scoring within rounding error of the top ``k``, using float32 to halve memory reads.

    No component of ``vectors_f32`` exceeds 1, so ``error_bound`` is twice the dot product's worst-case error.
    """
    scaled = query / np.abs(query).max()
    error_bound = (len(query) + 2) * np.finfo(np.float32).eps * np.abs(scaled).sum()
    scores = vectors_f32 @ scaled.astype(np.float32)
    return scores >= np.partition(scores, -k)[-k] - 2 * error_bound


def _node_range(node: int, n_vectors: int) -> tuple[int, int]:
    """Return the start and end offsets of the subtree rooted at ``node`` in a tree's order array."""
    depth = node.bit_length() - 1
    position = node - (1 << depth)
    return position * n_vectors >> depth, (position + 1) * n_vectors >> depth


def _normalize(vector: np.ndarray) -> np.ndarray:
    scaled = vector / (np.abs(vector).max() or 1)
    return scaled / (np.linalg.norm(scaled) or 1)


def _augment_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Append a component that gives every vector unit norm, reducing maximum inner product search to angular search.

    Uses the transformation from Neyshabur and Srebro (2015); a query's extra component is zero.
    """
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    extra_component = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    return np.column_stack([scaled, extra_component]).astype(np.float32)
