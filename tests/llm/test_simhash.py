"""Tests for SimHash fingerprints and groups, checked against per-bit majority voting and an all-pairs comparison."""

import numpy as np
import pytest
import xxhash

from skyledger.llm import queries
from skyledger.llm.simhash import (
    deduplicate_by_group,
    link_fingerprints,
    near_duplicate_groups,
)
from skyledger.llm.vantage import VantageTree
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    generate_text,
    with_edge_case_rows,
    split_words,
    write_table,
)


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(values, max_distance):
    return [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def test_query_matches_brute_force(spark, tmp_path):
    originals = [generate_text(i, 400) for i in range(6)]
    texts = (
        originals
        + [f"{text.upper()} plus{i}" for text in originals for i in range(4)]
        + [generate_text(9, 40_000)]
    )
    rows = [
        (doc_id, reference_simhash(text)) for doc_id, text in with_edge_case_rows(texts)
    ]
    fingerprints = {value for _, value in rows}
    components = reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )
    assert max(map(len, components.values())) > 1

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    result = queries.simhash_groups(
        spark, write_table(tmp_path, "documents", with_edge_case_rows(texts))
    )
    assert_rows(
        result,
        [(doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in rows],
    )


@pytest.mark.parametrize(
    "distance, shard_fingerprints", [(3, 40), (3, 2**20), (1, 100)]
)
def test_connected_components_match_brute_force(
    spark, configure, distance, shard_fingerprints
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rng = np.random.default_rng(distance)
    fingerprints = set()
    for walk in range(100):
        value = int(rng.integers(2**64, dtype=np.uint64))
        for _ in range(10 if walk else 500):
            for bit in rng.integers(64 if walk else 12, size=rng.integers(1, 5)):
                value ^= 1 << int(bit)
            fingerprints.add(value - 2**63)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = link_fingerprints(df, distance, shard_fingerprints).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.unique(np.random.default_rng(0).integers(2**63, size=100_000))
    tree = VantageTree(points)
    leaf_visits = sum(
        len(leaf_queries) for _, leaf_queries in tree.visits(points[::1000], 3)
    )
    assert leaf_visits < 0.15 * 100 * len(tree.leaves)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 300)
    other = generate_text(2, 300)
    docs = make_documents_df(
        spark,
        [
            (3, text),
            (2, text.upper()),
            (4, other),
            (4, other),
            (5, None),
            (6, ""),
            (None, text),
        ],
    )
    deduplicated_df = deduplicate_by_group(docs, near_duplicate_groups(docs))
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, text.upper()), (4, other), (5, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
