"""Tests for graph operators on synthetic graphs, with small blocks to force many tasks and iterations."""

import itertools
import random
import subprocess
import sys
from collections import defaultdict

import pytest
from pyspark import cloudpickle

from skyledger.operators.graph import kernels
from skyledger.operators.graph.communities import detect_communities
from skyledger.operators.graph.components import connected_components
from skyledger.operators.graph.pagerank import pagerank
from skyledger.operators.graph.paths import shortest_path_costs
from tests import brute_force
from tests.compare import assert_rows
from tests.rows import make_df_from_tuples


def generate_random_edges(
    nodes: int, links: int, seed: int
) -> dict[tuple[str, str], int]:
    rng = random.Random(seed)
    return {
        (f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}"): rng.randint(1, 9)
        for _ in range(links)
    }


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    graphs = {
        "mixed": [(f"c{n}", f"c{n + 1}") for n in range(150)]
        + [("hub", f"s{n}") for n in range(100)]
        + [("", "")],
        "scattered": list(generate_random_edges(nodes=200, links=120, seed=1)),
    }
    edge_rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
    result_df = connected_components(
        make_df_from_tuples(
            spark, edge_rows, graph="string", src="string", dst="string"
        ),
        edges_per_block=30,
    )
    expected = [
        (graph, node, min(members), len(members))
        for graph, edges in graphs.items()
        for node, members in brute_force.components(edges).items()
    ]
    assert_rows(result_df, expected)


def test_shortest_path_costs_with_searches_split_across_tasks(spark):
    edges = generate_random_edges(nodes=70, links=400, seed=2) | {
        ("n1", "n2"): 0,
        ("n2", "n1"): 0,
        ("island", "n1"): 1,
    }
    adjacency = defaultdict(dict)
    for (src, dst), length in edges.items():
        adjacency[src][dst] = length
    edge_rows = [("g", *edge, length) for edge, length in edges.items()]
    source_rows = [("g", node, node, 0) for node in adjacency]
    result_df = shortest_path_costs(
        make_df_from_tuples(
            spark,
            edge_rows,
            graph="string",
            src="string",
            dst="string",
            length="bigint",
        ),
        make_df_from_tuples(
            spark,
            source_rows,
            graph="string",
            search="string",
            node="string",
            cost="bigint",
        ),
        edges_per_block=150,
    )
    expected = [
        ("g", source, node, length)
        for source in adjacency
        for node, (length, _) in brute_force.shortest_paths(adjacency, source).items()
    ]
    assert_rows(result_df, expected)


def test_pagerank_with_dangling_and_source_nodes(spark):
    edges = generate_random_edges(nodes=20, links=60, seed=3) | {
        ("n1", "dead end"): 5,
        ("source", "n1"): 1,
    }
    edges_df = make_df_from_tuples(
        spark,
        [(*edge, weight) for edge, weight in edges.items()],
        src="string",
        dst="string",
        weight="bigint",
    )
    result_df = pagerank(edges_df, damping=0.3, tolerance=1e-5)
    assert dict(result_df.collect()) == pytest.approx(
        dict(brute_force.pagerank(edges, damping=0.3)), abs=1e-6
    )


def test_detect_communities_finds_cliques_joined_by_low_weight_edges(spark, configure):
    cliques = [[f"{name}{n}" for n in range(5)] for name in "abcd"]
    edges = [
        (*pair, 10) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges += [("a0", "b0", 1), ("b1", "c0", 1), ("c1", "d0", 1), ("alone", "alone", 1)]
    members = defaultdict(list)
    edges_df = make_df_from_tuples(
        spark, edges, src="string", dst="string", weight="bigint"
    )
    assignments = sorted(detect_communities(edges_df).collect())
    for node, label in assignments:
        members[label].append(node)
    assert sorted(members.values()) == sorted([*cliques, ["alone"]])
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    assert_rows(detect_communities(edges_df.repartition(5)), assignments)


def test_kernels_unpickle_without_importing_package(tmp_path):
    pickled_kernels = cloudpickle.dumps([kernels.link_to_roots, kernels.lower_costs])
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'skyledger' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernels, cwd=tmp_path, check=True
    )
