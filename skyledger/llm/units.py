"""Count text units, such as words or byte n-grams, and sum their weights per document.

A corpus has far too many distinct units to broadcast, but a few frequent ones account for most
occurrences. Tasks score those map-side from a bounded lookup table, and only the remaining units
are shuffled and joined. Document text is never shuffled, and no frequent unit becomes a hot key.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log2, octet_length

from skyledger.llm.text import document_text, text_hash
from skyledger.scratch import materialize, workspace
from skyledger.session import changed_setting

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BROADCAST_UNITS = 2**20

_BROADCAST_UNIT_BYTES = 32
_COUNTS_PER_TASK = 2**19
# Both the JVM and the Python worker retain the memory allocated for their largest batch.
_SMALL_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


class Splitter(NamedTuple):
    """Splits texts into units. ``split(texts)`` yields bounded chunks of units with each unit's source text index."""

    unit_type: str
    split: Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]


def count_units(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """Return a materialized table of each distinct ``unit`` and its ``count``."""

    def merge_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        merged = (
            pa.Table.from_batches(buffer)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return (
            merged.select(["values", "counts_sum"])
            .rename_columns(["unit", "count"])
            .to_batches()
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for units, _ in splitter.split(batch["text"]):
                buffer.append(pa.RecordBatch.from_struct_array(units.value_counts()))
                if sum(map(len, buffer)) >= _COUNTS_PER_TASK:
                    yield from merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partials = docs.select(document_text().alias("text")).mapInArrow(
        count, f"unit {splitter.unit_type}, count long"
    )
    with workspace(docs.sparkSession), changed_setting(
        docs.sparkSession, *_SMALL_BATCHES
    ):
        return materialize(partials.groupBy("unit").agg(F.sum("count").alias("count")))


def sum_unit_weights(
    docs: DataFrame,
    splitter: Splitter,
    counts: DataFrame,
    add_weights: Callable[[DataFrame], DataFrame],
    broadcast_units: int = BROADCAST_UNITS,
) -> DataFrame:
    """Sum the unit weights of each distinct document.

    Returns ``doc_id``, ``text_hash``, ``n_rows``, ``n_units``, ``n_known`` and the total ``weight``.

    ``add_weights`` adds ``weight`` and ``known`` to rows that have a ``unit``. ``counts`` is only used to find
    frequent units; at most ``broadcast_units`` of them, up to 32 bytes each, are broadcast.
    """
    spark = docs.sparkSession
    with workspace(spark) as save, changed_setting(spark, *_SMALL_BATCHES):
        frequent_units = add_weights(_most_frequent(counts, broadcast_units)).select(
            "unit", "weight", "known"
        )
        lookup = spark.sparkContext.broadcast(frequent_units.toArrow())

        def score_frequent_units(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            unit_index = pd.Index(lookup.value["unit"].to_numpy())
            weights = lookup.value["weight"].to_numpy()
            known = lookup.value["known"].to_numpy()
            for batch in batches:
                yield from _score_batch(batch, splitter, unit_index, weights, known)

        keyed_docs = docs.select(
            col("doc_id").cast("long"), text_hash(), document_text().alias("text")
        )
        schema = f"doc_id long, text_hash long, unit {splitter.unit_type}, n_units long, n_known long, subtotal double"
        partials = save(keyed_docs.mapInArrow(score_frequent_units, schema))
        frequent_scores = partials.where("unit IS NULL").selectExpr(
            "doc_id", "text_hash", "1 AS n_rows", "n_units", "n_known", "subtotal"
        )
        remaining_scores = add_weights(partials.where("unit IS NOT NULL")).selectExpr(
            "doc_id",
            "text_hash",
            "0",
            "n_units",
            "if(known, n_units, 0)",
            "n_units * weight",
        )
        grouped_scores = frequent_scores.union(remaining_scores).groupBy(
            "doc_id", "text_hash"
        )
        return materialize(
            grouped_scores.agg(
                expr("sum(n_rows) AS n_rows"),
                expr("sum(n_units) div sum(n_rows) AS n_units"),
                expr("sum(n_known) div sum(n_rows) AS n_known"),
                expr("sum(subtotal) / sum(n_rows) AS weight"),
            )
        )


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return frequent short units. The count threshold is the lowest power of two > 1 that keeps at most ``limit``."""
    short_units = counts.where(
        octet_length(col("unit").cast("string")) <= _BROADCAST_UNIT_BYTES
    )
    binned_units = short_units.withColumn("level", floor(log2("count")))
    histogram = dict(binned_units.groupBy("level").count().collect())
    min_level = next(
        low
        for low in range(1, 65)
        if sum(n for level, n in histogram.items() if level >= low) <= limit
    )
    return binned_units.where(col("level") >= min_level).select("unit")


def _score_batch(
    batch: pa.RecordBatch,
    splitter: Splitter,
    unit_index: pd.Index,
    weights: np.ndarray,
    known: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield, per document, a subtotal row (null unit) for units in ``unit_index`` and a row per unmatched unit."""
    keys = batch.select(["doc_id", "text_hash"])
    totals = np.zeros((3, len(batch)))

    def to_batch(
        doc_keys: pa.RecordBatch, units: pa.Array, n_units, n_known, subtotals
    ) -> pa.RecordBatch:
        count_columns = [
            pa.array(values.astype(np.int64)) for values in (n_units, n_known)
        ]
        names = [*keys.schema.names, "unit", "n_units", "n_known", "subtotal"]
        return pa.record_batch(
            [*doc_keys.columns, units, *count_columns, pa.array(subtotals)], names
        )

    for units, doc_indices in splitter.split(batch["text"]):
        dict_encoded = units.dictionary_encode()
        distinct = dict_encoded.dictionary
        codes = dict_encoded.indices.to_numpy()
        positions = unit_index.get_indexer(distinct.to_numpy(zero_copy_only=False))[
            codes
        ]
        matched = positions >= 0
        hits, hit_doc_indices = positions[matched], doc_indices[matched]
        totals += [
            np.bincount(hit_doc_indices, values, len(batch))
            for values in (None, known[hits], weights[hits])
        ]
        misses, counts = np.unique(
            doc_indices[~matched] * len(distinct) + codes[~matched], return_counts=True
        )
        zeros = np.zeros(len(misses))
        yield to_batch(
            keys.take(misses // len(distinct)),
            distinct.take(misses % len(distinct)),
            counts,
            zeros,
            zeros,
        )
    if len(batch):
        yield to_batch(keys, pa.nulls(len(batch), units.type), *totals)
