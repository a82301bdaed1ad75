"""Approximate nearest neighbour search by inner product, using random-projection forests.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, so duplicates and
dense regions can't cause task skew. Queries are replicated to every shard in blocks, and the top
results from each shard are merged.
"""

import io
import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    sequence,
    size,
)

from skyledger.llm.forest import Forest
from skyledger.operators.graph.blocks import hash_to_block
from skyledger.operators.windows import top_n_per_group
from skyledger.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREES = 16
LEAF_SIZE = 64
SHARD_VECTORS = 2**13
RECALL = 0.97

_BLOCK_QUERIES = 2**11
_CALIBRATION_QUERIES = 32
# Above this many (shard, block) pairs, each task processes several pairs sequentially.
_MAX_TASKS = 2**17


@dataclass(frozen=True)
class ForestIndex:
    """A sharded index of ``width``-dimensional vectors. ``forests`` holds one serialized ``forest`` per ``shard``."""

    forests: DataFrame
    shards: int
    width: int


def build_index(
    vectors: DataFrame,
    trees: int = TREES,
    leaf_size: int = LEAF_SIZE,
    shard_vectors: int = SHARD_VECTORS,
) -> ForestIndex:
    """Index every valid row of ``vectors`` (``vec_id``, ``embedding``); other columns are ignored.

    A row is skipped if its id is null, or if its vector is null, zero or has a null or non-finite
    component. Rows are deduplicated, and shorter vectors are zero-padded.
    """
    if trees < 1 or leaf_size < 2:
        raise ValueError("A forest needs a tree, and leaves of at least two vectors.")
    valid_vectors = _filter_valid_vectors(vectors)
    n_vectors, width = valid_vectors.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    n_shards = max(1, math.ceil(n_vectors / shard_vectors))

    def build_forest(key: tuple, rows: pa.Table) -> pa.Table:
        forest = Forest.grow(
            rows["vec_id"].to_numpy(),
            _to_matrix(rows, width),
            trees,
            leaf_size,
            seed=key[0].as_py(),
        )
        buffer = io.BytesIO()
        np.savez(buffer, **forest._asdict())
        return pa.table({"shard": [key[0]], "forest": [buffer.getvalue()]})

    by_shard = (
        valid_vectors.distinct()
        .withColumn("shard", hash_to_block(n_shards, "vec_id", "embedding"))
        .groupBy("shard")
    )
    return ForestIndex(
        materialize(by_shard.applyInArrow(build_forest, "shard long, forest binary")),
        n_shards,
        width,
    )


def search(
    index: ForestIndex, queries: DataFrame, k: int, recall: float = RECALL
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    ``queries`` has ``vec_id`` and ``embedding`` and follows the same rules as in ``build_index``. Queries
    with the same id share one result list, and a query's own id is excluded from its results. Scores are
    exact inner products in double precision, and ties go to the smaller id.

    The required search depth depends on the data, so each task calibrates it: it compares 32 of its queries
    against a brute-force search and uses as many candidates as they need to reach ``recall``.
    """
    width = index.width
    # Truncate queries to the index width, since extra components don't affect any score.
    valid_queries = _filter_valid_vectors(queries).withColumn(
        "embedding", F.slice("embedding", 1, width)
    )
    n_blocks = max(1, math.ceil(valid_queries.count() / _BLOCK_QUERIES))

    def search_shard(forest_rows: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(forest_rows) and len(query_block):
            forest = Forest(**np.load(io.BytesIO(forest_rows["forest"][0].as_py())))
            query_block = query_block.sort_by("draw")
            query_ids = query_block["vec_id"].to_numpy()
            query_vectors = _to_matrix(query_block, width)
            n_candidates = forest.calibrate(
                query_ids[:_CALIBRATION_QUERIES],
                query_vectors[:_CALIBRATION_QUERIES],
                k,
                recall,
            )
            top_k = forest.rerank(
                query_ids,
                query_vectors,
                forest.candidates(query_vectors, n_candidates),
                k,
            )
            for query_id, (indices, scores) in zip(query_ids, top_k):
                results.append(
                    (np.full(len(indices), query_id), forest.ids[indices], scores)
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    def replicate_and_group(rows: DataFrame, replica_column: str, n_replicas: int):
        replicated = rows.withColumn(
            replica_column, explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        )
        return replicated.repartition(
            min(index.shards * n_blocks, _MAX_TASKS), "shard", "block"
        ).groupBy("shard", "block")

    valid_queries = valid_queries.distinct().withColumns(
        {
            "block": hash_to_block(n_blocks, "vec_id"),
            "draw": F.hash("vec_id", "embedding"),
        }
    )
    cogrouped = replicate_and_group(index.forests, "block", n_blocks).cogroup(
        replicate_and_group(valid_queries, "shard", index.shards)
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    ranked = top_n_per_group(
        shard_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # NaN compares as larger than infinity, and a null component makes the condition null.
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    return typed.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    vectors = rows["embedding"].combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
