"""Word unigram model with add-one (Laplace) smoothing, used as the baseline for other language models.

Text is tokenized into words with ASCII letters lowercased, followed by a single end token.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10, zeroifnull

from skyledger.llm.units import BROADCAST_UNITS, Splitter, sum_unit_weights, count_units

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class UnigramModel:
    """Training token ``counts``, total token count and vocabulary size. The end token is the empty string."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_unigram(docs: DataFrame) -> UnigramModel:
    """Count tokens across all rows of ``docs``. Null or empty text counts as a single end token."""
    counts = count_units(docs, _TOKENS)
    return UnigramModel(
        counts, *counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    )


def score_unigram(
    docs: DataFrame, model: UnigramModel, broadcast_units: int = BROADCAST_UNITS
) -> DataFrame:
    """Compute the log10 probability of each distinct document.

    Returns ``doc_id``, ``text_hash``, ``n_rows``, ``n_tokens``, ``n_known`` and ``score``. ``n_rows`` is the
    number of times the document occurs. All out-of-vocabulary words share one extra vocabulary entry.
    """

    def add_weights(tokens: DataFrame) -> DataFrame:
        probability = (zeroifnull("count") + 1) / (
            model.n_tokens + model.n_distinct + 1
        )
        with_counts = tokens.join(model.counts, "unit", "left")
        return with_counts.withColumns(
            {"weight": log10(probability), "known": col("count").isNotNull()}
        )

    totals = sum_unit_weights(docs, _TOKENS, model.counts, add_weights, broadcast_units)
    return totals.withColumnsRenamed({"n_units": "n_tokens", "weight": "score"})


def _split_tokens(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    for start, size in zip(
        *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
    ):
        # Trailing whitespace makes the split yield exactly one empty string, which is the end token.
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts.slice(start, size)).cast(pa.string()), "", " "
        )
        tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
        yield tokens.flatten(), start + pc.list_parent_indices(tokens).to_numpy()


_TOKENS = Splitter("string", _split_tokens)
