"""Tests for the forest-based approximate nearest neighbour search, checked against brute force."""

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import neighbours, queries
from skyledger.llm.forest import Forest, _normalize
from skyledger.llm.neighbours import build_index, search
from tests.compare import assert_rows
from tests.llm.corpus import write_table

EMBEDDING_SCHEMA = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}


def compute_recall(rows, vectors, k):
    """Validate scores and ranking, then return recall@k. IDs are row indices into ``vectors``."""
    results_by_query = {}
    for row in sorted(rows):
        results_by_query.setdefault(row.query_id, []).append(row)
    hits = 0
    for query_id, results in results_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in results] == list(range(1, k + 1))
        assert [row.score for row in results] == pytest.approx(
            [scores[row.vec_id] for row in results], rel=1e-12
        )
        assert results == sorted(results, key=lambda row: (-row.score, row.vec_id))
        hits += sum(row.score >= np.sort(scores)[-k] - 1e-12 for row in results)
    return hits / (k * len(results_by_query))


def test_recall_on_the_dataset(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    rows = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert {row.query_id for row in rows} == set(range(0, len(table), 20))
    assert compute_recall(rows, np.array(table["embedding"].to_pylist()), 20) >= 0.93


def test_recall_across_shards_and_blocks_with_varying_norms_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 60)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.7, (3000, 1))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(3000), "embedding": list(vectors)})
    )
    index = build_index(df, leaf_size=16, shard_vectors=1000)
    assert (
        compute_recall(
            search(index, df.filter("vec_id % 20 = 0"), 10).collect(), vectors, 10
        )
        >= 0.93
    )


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((100, 32)), 80, axis=0
    ) + 0.1 * rng.standard_normal((8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.grow(np.arange(8000), vectors, trees=8, leaf_size=32, seed=0)
    assert forest.calibrate(np.arange(0, 8000, 250), vectors[::250], 10, 0.97) < 400


def reference_search_candidates(forest, query, min_candidates):
    """Return the candidates from a best-first search that pops one node at a time from a priority queue."""
    (n_trees, n_leaves), size = forest.thresholds.shape, len(forest.ids)
    margins = (
        forest.directions[:, :, :-1] @ _normalize(query).astype(np.float32)
        - forest.thresholds
    )
    queue = [(0.0, tree, 1) for tree in range(n_trees)]
    candidates = []
    while queue and len(candidates) < min_candidates:
        cost, tree, node = heapq.heappop(queue)
        while node < n_leaves:
            margin = margins.item(tree, node)
            node = 2 * node + (margin >= 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        candidates += forest.orders[
            tree,
            (node - n_leaves)
            * size
            // n_leaves : (node - n_leaves + 1)
            * size
            // n_leaves,
        ].tolist()
    return candidates


# Synthetic vectors whose priorities or scores are tied or indistinguishable in single precision.
VECTOR_EDGE_CASES = {
    "plain": lambda vectors: vectors,
    "one leaf": lambda vectors: vectors[:7],
    "signs": np.sign,
    "copies": lambda vectors: vectors[np.arange(len(vectors)) % 3],
    "near copies": lambda vectors: vectors[0] + 1e-7 * vectors,
    "one outlier": lambda vectors: np.vstack([1e60 * vectors[:1], vectors]),
    "scores underflow": lambda vectors: 1e-170 * vectors,
}


@pytest.fixture(params=VECTOR_EDGE_CASES)
def forest(request):
    vectors = VECTOR_EDGE_CASES[request.param](
        np.random.default_rng(0).standard_normal((333, 6))
    )
    return Forest.grow(
        np.arange(len(vectors)) // 2, vectors, trees=4, leaf_size=8, seed=0
    )


@pytest.mark.parametrize("wanted", [1, 100, 5000])
def test_leaf_order_matches_best_first_search(forest, wanted):
    points = np.vstack([forest.vectors[:40], np.zeros(6)])
    actual = [indices.tolist() for indices in forest.candidates(points, wanted)]
    assert actual == [
        reference_search_candidates(forest, point, wanted) for point in points
    ]


def test_reranking_is_bit_exact(forest):
    ids, points = forest.ids[:40], forest.vectors[:40]
    reranked = forest.rerank(ids, points, [np.arange(len(forest.ids))] * len(ids), 10)
    for query_id, point, (indices, scores) in zip(ids, points, reranked, strict=True):
        exact_scores = np.einsum("ij,j->i", forest.vectors, point)
        top_k = [
            i
            for i in np.argsort(-exact_scores, kind="stable")
            if forest.ids[i] != query_id
        ][:10]
        assert (indices.tolist(), scores.tolist()) == (
            top_k,
            exact_scores[top_k].tolist(),
        )


def test_only_top_candidates_are_scored_in_double_precision(monkeypatch):
    vectors = np.random.default_rng(0).standard_normal((2000, 16))
    scored_counts = []
    original_einsum = np.einsum

    def einsum_spy(subscripts, rows, query):
        scored_counts.append(len(rows))
        return original_einsum(subscripts, rows, query)

    monkeypatch.setattr(np, "einsum", einsum_spy)
    Forest.grow(np.arange(2000), vectors, trees=4, leaf_size=32, seed=0).calibrate(
        np.arange(8), vectors[:8], 10, 0.97
    )
    assert len(scored_counts) == 8 and max(scored_counts) < 20


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    rows = [
        (0, [1, 1]),
        (3, [2, 0]),
        (2, [0, 2]),
        (2, [0, 2]),
        (1, [-1]),
        (None, [9, 9]),
    ]
    rows += [
        (20, None),
        (40, [0, 0]),
        (60, [1, None]),
        (80, [math.nan, 1]),
        (100, [-math.inf, 1]),
        (120, []),
    ]
    result = queries.nearest_embeddings(
        spark, write_table(tmp_path, "embeddings", rows, **EMBEDDING_SCHEMA)
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_rows(result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates_returns_no_rows(spark, tmp_path, rows):
    assert (
        queries.nearest_embeddings(
            spark, write_table(tmp_path, "embeddings", rows, **EMBEDDING_SCHEMA)
        ).collect()
        == []
    )
