"""Partition edges into blocks for per-task processing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from skyledger.operators.joins import broadcast_if_small

# Large blocks mean fewer iterations on route graphs, which stay small regardless of flight volume.
EDGES_PER_BLOCK = 500_000
# Graphs that scale with flight volume shrink quickly each iteration, so they benefit more from parallelism.
GROWING_EDGES_PER_BLOCK = 50_000


def count_blocks(df: DataFrame, rows_per_block: int) -> int:
    """Return the number of blocks needed for ``df``, or for its largest graph if it has a ``graph`` column."""
    if "graph" in df.columns:
        row_count = df.groupBy("graph").count().agg(F.max("count")).first()[0] or 0
    else:
        row_count = df.count()
    return max(1, math.ceil(row_count / rows_per_block))


def hash_to_block(num_blocks: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a block id. The assignment is deterministic, so it is stable if a task is recomputed."""
    return pmod(xxhash64(*columns), lit(num_blocks))


def rename_nodes(df: DataFrame, node_mapping: DataFrame, *columns: str) -> DataFrame:
    """Relabel ``columns`` using ``node_mapping`` (``node`` to ``joins``), leaving unmapped nodes unchanged."""
    graph_keys = [name for name in node_mapping.columns if name == "graph"]
    node_mapping = broadcast_if_small(node_mapping)
    for column in columns:
        lookup = node_mapping.selectExpr(
            *graph_keys, f"node AS {column}", "joins AS _joins"
        )
        df = df.join(lookup, [*graph_keys, column], "left")
        df = df.withColumn(column, coalesce("_joins", column)).drop("_joins")
    return df
