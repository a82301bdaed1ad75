"""Connected components by iterative graph contraction."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, xxhash64

from skyledger.operators.graph.blocks import (
    EDGES_PER_BLOCK,
    hash_to_block,
    count_blocks,
    rename_nodes,
)
from skyledger.operators.graph.kernels import link_to_roots
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import materialize


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Find the connected component of each node in undirected ``edges`` (string columns graph, src, dst).

    Returns ``graph``, ``node``, ``component`` (its smallest node) and ``component_size``. To include
    an isolated node, give it a self-loop.

    Each iteration merges every node into a node it is connected to within some block. Priorities are
    rehashed per iteration, which shrinks even a long chain by a constant factor, so the iteration count
    grows with the logarithm of the graph's size rather than with its diameter.
    """
    mappings = []
    for iteration in itertools.count():
        edges = materialize(edges)
        num_blocks = count_blocks(edges, edges_per_block)
        priorities = {
            f"{endpoint}_priority": xxhash64(endpoint, lit(iteration))
            for endpoint in ("src", "dst")
        }
        by_block = edges.withColumns(priorities).groupBy(
            "graph", hash_to_block(num_blocks, "src", "dst")
        )
        local_roots = materialize(
            by_block.applyInPandas(
                link_to_roots, "graph string, node string, root string, priority bigint"
            )
        )
        if num_blocks == 1:
            break
        mapping = materialize(
            local_roots.groupBy("graph", "node").agg(
                min_by("root", "priority").alias("joins")
            )
        )
        mappings.append(mapping)
        contracted = rename_nodes(local_roots, mapping, "node", "root").where(
            col("node") != col("root")
        )
        edges = contracted.selectExpr(
            "graph", "least(node, root) AS src", "greatest(node, root) AS dst"
        ).distinct()

    labels = local_roots.selectExpr("graph", "node", "root AS joins")
    for mapping in reversed(mappings):
        labels = materialize(rename_nodes(mapping, labels, "joins"))
    components = labels.groupBy("graph", "joins").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    labelled = labels.join(
        broadcast_if_small(materialize(components) if mappings else components),
        ["graph", "joins"],
    )
    return labelled.select("graph", "node", "component", "component_size")
