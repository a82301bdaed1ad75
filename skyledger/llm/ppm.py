"""Score documents with a pretrained byte-level prediction by partial matching (PPM) model.

The model is PPMC (Moffat 1990). A byte is predicted by the longest context in which it was observed.
Each longer context first codes an *escape*, whose count is that context's number of distinct bytes, and
those bytes are then *excluded* from the shorter contexts. The final fallback is a uniform distribution.

A context's bytes are a subset of those of the next shorter context, so exclusion only rescales the
shorter context's probabilities. That factor is included in the escape weight when the trie is built, so
a byte's code length becomes a sum over its contexts, which a join can compute for a trie of any size.

Text is normalized by lowercasing A to Z, joining words with single spaces and appending an end marker.
"""

import functools
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log10,
    map_from_entries,
    max_by,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from skyledger.llm.units import BROADCAST_UNITS, Splitter, sum_unit_weights, count_units
from skyledger.scratch import materialize, workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = 4

# This byte never occurs in UTF-8. It terminates every text and pads the context of the first bytes.
END = b"\xff"

_ALPHABET = 256
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class PpmModel:
    """A byte-context trie and the training ``counts`` of the highest-order n-grams.

    ``trie`` has one row per node: its ``depth``, the ``context`` bytes packed into an integer, a map of
    ``symbols`` to their log10 probabilities, and the log10 ``escape`` weight, adjusted for exclusion.
    """

    order: int
    counts: DataFrame
    trie: DataFrame


def train_ppm(docs: DataFrame, order: int = ORDER) -> PpmModel:
    """Build an unpruned trie of contexts of up to ``order`` bytes from all rows of ``docs``.

    Duplicate rows are counted each time. Empty input gives a uniform distribution over all 256 bytes.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "The order must lie between 0 and 6, so that an n-gram fits a 64-bit number."
        )
    counts = count_units(docs, _ngram_splitter(order))
    with workspace(docs.sparkSession) as save:
        edges = (
            _with_contexts(counts, order)
            .groupBy("depth", "context", "symbol")
            .agg(F.sum("count").alias("count"))
        )
        # A node's mass is the sum of its byte counts and its escape count.
        edges = save(
            edges.withColumn(
                "mass",
                F.sum(col("count") + 1).over(Window.partitionBy("depth", "context")),
            )
        )
        return PpmModel(order, counts, materialize(_build_trie_nodes(edges)))


def score_ppm(
    docs: DataFrame, model: PpmModel, broadcast_units: int = BROADCAST_UNITS
) -> DataFrame:
    """Compute each distinct document's ``score`` (log10 probability), ``code_bits`` and ``bits_per_byte``.

    Rows are keyed by ``doc_id`` and ``text_hash``, and ``n_rows`` is the number of occurrences. A null or
    empty text consists of only the end marker, which counts as one byte.
    """
    weight_fn = functools.partial(_score_ngrams, model)
    totals = sum_unit_weights(
        docs, _ngram_splitter(model.order), model.counts, weight_fn, broadcast_units
    )
    bits = -col("weight") * math.log2(10)
    return totals.select(
        "doc_id",
        "text_hash",
        "n_rows",
        col("weight").alias("score"),
        bits.alias("code_bits"),
        (bits / col("n_units")).alias("bits_per_byte"),
    )


def _last_bytes(value: Column, n_bytes: Column) -> Column:
    return value.bitwiseAND(
        call_function("shiftleft", lit(1).cast("long"), n_bytes * 8) - 1
    )


def _with_contexts(grams: DataFrame, order: int) -> DataFrame:
    """Explode n-grams by ``depth``, with the last byte as ``symbol`` and the ``depth`` bytes before it as ``context``."""
    exploded = grams.withColumn("depth", explode(sequence(lit(0), lit(order))))
    return exploded.withColumns(
        {
            "context": _last_bytes(shiftright("unit", 8), col("depth")),
            "symbol": col("unit").bitwiseAND(255),
        }
    )


def _build_trie_nodes(edges: DataFrame) -> DataFrame:
    suffix_edges = edges.selectExpr(
        "depth + 1 AS depth",
        "context AS suffix",
        "symbol",
        "count AS shorter_count",
        "mass AS shorter_mass",
    )
    suffix = _last_bytes(col("context"), col("depth") - 1)
    joined = edges.withColumn("suffix", suffix).join(
        suffix_edges, ["depth", "suffix", "symbol"], "left"
    )
    joined = joined.fillna({"shorter_count": 1, "shorter_mass": _ALPHABET})
    exclusion = try_divide(
        F.max("shorter_mass"), F.max("shorter_mass") - F.sum("shorter_count")
    )
    log_probs = collect_list(struct("symbol", log10(col("count") / col("mass"))))
    return joined.groupBy("depth", "context").agg(
        map_from_entries(log_probs).alias("symbols"),
        log10(count("*") / F.max("mass") * exclusion).alias("escape"),
    )


def _score_ngrams(model: PpmModel, grams: DataFrame) -> DataFrame:
    """Add the log10 probability of each n-gram's last byte, and whether that byte occurred in training."""
    lookups = _with_contexts(grams.select("unit").distinct(), model.order)
    join_keys = ["depth", "context"]
    # Broadcast the top two levels: every lookup hits them, and they have at most 257 nodes.
    top_levels = lookups.filter("depth < 2").join(
        broadcast(model.trie.filter("depth < 2")), join_keys, "left"
    )
    deep_levels = lookups.filter("depth >= 2").join(model.trie, join_keys)
    visited = top_levels.unionByName(deep_levels).withColumn(
        "chance", try_element_at("symbols", col("symbol"))
    )
    deepest_log_prob = max_by("chance", when(col("chance").isNotNull(), col("depth")))
    escape_weight = zeroifnull(F.sum(when(col("chance").isNull(), col("escape"))))
    weights = visited.groupBy("unit").agg(
        (coalesce(deepest_log_prob, lit(-math.log10(_ALPHABET))) + escape_weight).alias(
            "weight"
        ),
        deepest_log_prob.isNotNull().alias("known"),
    )
    # AQE can split a skewed n-gram partition only if the other side of the join is a table, not an aggregation.
    return grams.join(materialize(weights), "unit")


def _ngram_splitter(order: int) -> Splitter:
    return Splitter("long", functools.partial(_split_ngrams, order=order))


def _split_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    segments, row_indices, buffered_bytes = [], [], 0
    for row_index, text in enumerate(texts):
        padded = (
            END * order + b" ".join(text.as_buffer().to_pybytes().lower().split()) + END
        )
        for start in range(0, len(padded) - order, _CHUNK_BYTES):
            segments.append(padded[start : start + _CHUNK_BYTES + order])
            row_indices.append(row_index)
            buffered_bytes += len(segments[-1])
            if buffered_bytes >= _CHUNK_BYTES:
                yield _segment_ngrams(segments, row_indices, order)
                segments, row_indices, buffered_bytes = [], [], 0
    if segments:
        yield _segment_ngrams(segments, row_indices, order)


def _segment_ngrams(
    segments: list[bytes], row_indices: list[int], order: int
) -> tuple[pa.Array, np.ndarray]:
    """Encode every n-gram of ``order + 1`` bytes as an integer, using sliding eight-byte windows."""
    windows = [
        np.ndarray(len(segment) - order, ">u8", segment + bytes(7), strides=1)
        for segment in segments
    ]
    grams = np.concatenate(windows, dtype=np.uint64) >> np.uint64(8 * (7 - order))
    return pa.array(grams.view(np.int64)), np.repeat(
        row_indices, list(map(len, windows))
    )
