"""Modularity-based community detection using the Louvain method (Blondel et al. 2008).

Candidate moves for all nodes are evaluated in parallel with a join and two aggregations. The arithmetic
is exact and every choice is made by value or by hash, so the result doesn't depend on the partitioning.
"""

import itertools
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from skyledger.operators.graph.blocks import hash_to_block, rename_nodes
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import CheckpointFn, materialize, workspace

# Move only a fraction of the nodes per iteration so that neighbours don't oscillate between communities.
_MOVE_FRACTION = 0.6


class _CandidateMoves(NamedTuple):
    """The ``best`` community per node, the scaled modularity, and the node with the largest modularity gain."""

    nodes: DataFrame
    modularity: Decimal | None
    keenest: str | None


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign a ``community`` label to each ``node`` of ``edges`` (src, dst, integer weight).

    Edges are treated as undirected. At each level, nodes move to the neighbouring community with the
    largest modularity gain until no move improves it, then each community is contracted into one node of
    the next level. Early merges can leave a node in a suboptimal community, so each level is refined
    during uncoarsening (Rotta and Noack 2011).
    """
    with workspace(edges.sparkSession) as checkpoint:
        undirected = checkpoint(
            _sum_edge_weights(edges.union(edges.select("dst", "src", "weight")))
        )
        total_weight = undirected.agg(zeroifnull(F.sum("weight"))).first()[0]
        labels = _merge_level_by_level(undirected, total_weight, checkpoint)
        return materialize(
            (_singleton_communities(undirected) if labels is None else labels).select(
                "node", "community"
            )
        )


def _merge_level_by_level(
    edges: DataFrame, total_weight: int, checkpoint: CheckpointFn
) -> DataFrame | None:
    """Return each node's ``degree`` and ``community``, or None if no move improves on singleton communities."""
    singletons = _singleton_communities(edges)
    labels = _run_local_moves(edges, singletons, total_weight, checkpoint)
    if labels is singletons:
        return None
    contracted = rename_nodes(
        edges, labels.selectExpr("node", "community AS joins"), "src", "dst"
    )
    coarse_labels = _merge_level_by_level(
        checkpoint(_sum_edge_weights(contracted)), total_weight, checkpoint
    )
    if coarse_labels is None:
        return labels
    projected_labels = rename_nodes(
        labels, coarse_labels.selectExpr("node", "community AS joins"), "community"
    )
    return _run_local_moves(
        edges, checkpoint(projected_labels), total_weight, checkpoint
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _singleton_communities(edges: DataFrame) -> DataFrame:
    """Assign each node to its own community and compute its weighted ``degree``."""
    degrees = edges.groupBy("src").agg(F.sum("weight").alias("degree"))
    return degrees.selectExpr("src AS node", "degree", "src AS community")


def _run_local_moves(
    edges: DataFrame, labels: DataFrame, total_weight: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Move nodes until no move improves modularity. Return the same ``labels`` object if no node moves.

    Simultaneous moves can conflict. An iteration that fails to increase modularity is discarded and
    retried with fewer nodes, down to just the node with the largest gain, which guarantees termination.
    """
    current = _evaluate_moves(edges, labels, total_weight, checkpoint)
    retries = 0
    for iteration in map(lit, itertools.count()):
        if current.keenest is None:
            return labels
        is_sampled = (
            hash_to_block(2**62, iteration, "node")
            < 2**62 * _MOVE_FRACTION / 4**retries
        )
        should_move = is_sampled | (col("node") == current.keenest)
        moved = current.nodes.withColumn(
            "community", when(should_move, col("best")).otherwise(col("community"))
        )
        proposed = _evaluate_moves(edges, moved, total_weight, checkpoint)
        if proposed.modularity > current.modularity:
            labels, current, retries = moved, proposed, 0
        else:
            retries += 1


def _evaluate_moves(
    edges: DataFrame, labels: DataFrame, total_weight: int, checkpoint: CheckpointFn
) -> _CandidateMoves:
    labels = labels.select("node", "degree", "community")
    dst_labels = broadcast_if_small(
        labels.selectExpr("node AS dst", "community AS option")
    )
    outgoing = (
        edges.filter("src != dst")
        .join(dst_labels, "dst")
        .selectExpr("src AS node", "option", "weight")
    )
    # A node's current community is always a candidate, even if the node has no edge into it.
    by_candidate = outgoing.union(labels.selectExpr("node", "community", "0")).groupBy(
        "node", "option"
    )
    volumes = labels.groupBy(col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    candidates = by_candidate.agg(F.sum("weight").alias("ties")).join(
        broadcast_if_small(labels), "node"
    )
    gain_expr = (
        f"CAST(ties AS DECIMAL(18)) * CAST({total_weight} AS DECIMAL(18))"
        " - CAST(degree AS DECIMAL(18)) * CAST(volume - if(option = community, degree, 0) AS DECIMAL(18))"
    )
    scored = candidates.join(broadcast_if_small(volumes), "option").withColumn(
        "appeal", expr(gain_expr)
    )
    nodes = checkpoint(
        scored.groupBy(*labels.columns).agg(
            expr("max_by(option, struct(appeal, option = community, option)) AS best"),
            expr("max(appeal) AS best_appeal"),
            expr("max(if(option = community, appeal, NULL)) AS own_appeal"),
        )
    )
    max_gain_node_expr = "max_by(node, if(best != community, struct(best_appeal - own_appeal, node), NULL))"
    return _CandidateMoves(
        nodes, *nodes.selectExpr("sum(own_appeal)", max_gain_node_expr).first()
    )
