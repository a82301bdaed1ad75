"""Deduplication and duplicate detection. Rows are reduced map-side, so hot keys don't skew the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    count,
    desc_nulls_last,
)

from skyledger.operators.windows import top_n_per_group


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    sort_columns = [
        *order,
        *(name for name in df.columns if name not in (*keys, *order)),
    ]
    return top_n_per_group(
        df, keys, list(map(direction, sort_columns)), 1, "_place"
    ).drop("_place")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. The remaining columns break ties; nulls sort lowest."""
    return _deduplicate_by_key(df, keys, order, asc_nulls_first)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. The remaining columns break ties; nulls sort lowest."""
    return _deduplicate_by_key(df, keys, order, desc_nulls_last)


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``key_text``, ``row_count`` and ``variants`` for each duplicate key, ignoring keys containing nulls.

    ``variants`` is the number of distinct rows: 1 means exact duplicates and more means conflicting values.
    """
    variants = count_row_occurrences(df.dropna(subset=list(keys)))
    return (
        variants.groupBy(concat_ws("|", *keys).alias("key_text"))
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )
