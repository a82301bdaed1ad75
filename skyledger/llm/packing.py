"""Bin-pack document chunks into as few training sequences as possible, without splitting them further.

Only the length histogram, at most ``capacity`` rows, is collected to the driver. It is used to build
a packing plan for the whole corpus (see ``configurations``) that assigns a fixed position to the n-th
chunk of each length. The executors then rank the chunks within each length and join them to the plan.
"""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)

from skyledger.llm.configurations import Run, plan_runs
from skyledger.operators.graph.blocks import hash_to_block
from skyledger.operators.windows import add_running_aggregates
from skyledger.scratch import materialize

GROUPS = 256
SMALL_SHARE = 1 / 4


def pack(
    pieces: DataFrame,
    capacity: int,
    groups: int = GROUPS,
    small_share: float = SMALL_SHARE,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the chunks produced by ``cut_into_pieces``.

    Every row, including duplicates, gets a unique position. Sequences are numbered from 0, hold at most
    ``capacity`` tokens and have no gaps. Chunks of equal length are ordered by a hash of their id, so
    the result doesn't depend on how the input is partitioned.
    """
    pieces = materialize(pieces)
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
    placements = _build_placements(
        pieces.sparkSession, plan_runs(histogram, capacity, groups, small_share)
    )

    key_cols = ["doc_id", "piece", "ids_crc32"]
    # Lengths are skewed (a third of all chunks may share one), so each length is ranked in hash buckets.
    # The fourth root keeps both the buckets and the table of bucket sizes small.
    n_buckets = 8 * math.ceil(max(histogram.values(), default=1) ** 0.25)
    bucketed = pieces.withColumn("part", hash_to_block(n_buckets, *key_cols))
    ranked = add_running_aggregates(
        bucketed,
        ["length"],
        ["part", *key_cols],
        sums={"rank": lit(1)},
        split_by=col("part"),
    )
    # The plan is safe to broadcast: it has a few rows per length, regardless of the number of chunks.
    assigned = ranked.join(broadcast(placements), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        *pieces.columns,
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' concatenated token ``ids`` and start ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def _build_placements(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """Build a lookup table with the rank range, first sequence and first offset for each length in each run."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for run in runs:
        offset = 0
        for length, count in run.contents:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * run.sequences,
                    sequence_id,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * run.sequences
            offset += count * length
        sequence_id += run.sequences
    names = [
        "length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "per_sequence",
        "first_offset",
    ]
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(names)
    }
    return spark.createDataFrame(pa.table(columns))
