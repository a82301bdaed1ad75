"""Shortest paths and earliest arrivals from many sources in parallel."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from skyledger.operators.graph.blocks import (
    EDGES_PER_BLOCK,
    hash_to_block,
    count_blocks,
)
from skyledger.operators.graph.kernels import lower_costs
from skyledger.scratch import materialize

SEARCHES_PER_TASK = 64
_LABEL = ("graph", "search", "node")


def shortest_path_costs(
    edges: DataFrame,
    sources: DataFrame,
    prune_edges: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Compute the minimum ``cost`` at which each search reaches each node, over paths of any length.

    ``sources`` and the result have string columns ``graph``, ``search`` and ``node`` and a bigint ``cost``;
    unreachable nodes are omitted. ``edges`` has ``graph``, ``src``, ``dst`` and either

    * ``length``, a non-negative weight added to the cost when the edge is traversed, or
    * ``departs`` and ``ready`` for a timetable, where cost is time: the edge can be traversed at a cost
      of at most ``departs`` and reaches ``dst`` at cost ``ready``.

    ``prune_edges(edges, costs)`` may drop edges that can't improve the current costs. Both input
    DataFrames are read several times, so materialize them first.
    """
    costs = frontier = sources
    num_batches = count_blocks(sources, SEARCHES_PER_TASK)
    num_blocks = count_blocks(edges, edges_per_block)
    while num_blocks > 1:
        merged = materialize(
            _relax_costs(
                costs, _search_blocks(edges, frontier, num_blocks, num_batches)
            )
        )
        costs = merged.drop("has_fallen")
        frontier = merged.where("has_fallen").drop("has_fallen")
        if frontier.isEmpty():
            return costs
        if prune_edges is not None:
            edges = materialize(prune_edges(edges, costs))
            num_blocks = count_blocks(edges, edges_per_block)
    return _relax_costs(
        costs, _search_blocks(edges, frontier, num_blocks, num_batches)
    ).drop("has_fallen")


def _relax_costs(costs: DataFrame, candidate_costs: DataFrame) -> DataFrame:
    """Keep the minimum of the current and candidate costs, flagging improvements in ``has_fallen``."""
    merged = costs.withColumn("known", col("cost")).unionByName(
        candidate_costs, allowMissingColumns=True
    )
    minimum = F.min("cost")
    return merged.groupBy(*_LABEL).agg(
        minimum.alias("cost"), (~minimum.eqNullSafe(F.min("known"))).alias("has_fallen")
    )


def _search_blocks(
    edges: DataFrame, costs: DataFrame, num_blocks: int, num_batches: int
) -> DataFrame:
    """Relax edges per edge block and search batch, sending each cost to every block with an edge out of its node."""
    edges = edges.withColumn("block", hash_to_block(num_blocks, *edges.columns))
    if num_blocks == 1:
        costs = costs.withColumn("block", hash_to_block(num_blocks, "node"))
    else:
        costs = costs.join(
            edges.selectExpr("graph", "src AS node", "block").distinct(),
            ["graph", "node"],
        )
    costs = costs.withColumn("team", hash_to_block(num_batches, "search"))
    # Re-alias the columns to avoid ambiguous references, since the costs share lineage with these edges.
    edges = edges.toDF(*edges.columns).withColumn(
        "team", explode(expr(f"sequence(0L, {num_batches - 1}L)"))
    )

    # This stage is compute-heavy for its data size, so fix the partition count rather than let AQE coalesce it.
    keys = ("graph", "block", "team")
    num_tasks = max(
        num_blocks * num_batches, edges.sparkSession.sparkContext.defaultParallelism
    )
    cogrouped = (
        costs.repartition(num_tasks, *keys)
        .groupBy(*keys)
        .cogroup(edges.repartition(num_tasks, *keys).groupBy(*keys))
    )
    return cogrouped.applyInPandas(
        lower_costs, "graph string, search string, node string, cost bigint"
    )
