"""Ordered window calculations that scale to heavily skewed groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import materialize

SKEW_THRESHOLD_ROWS = 20_000

# Expected number of sampled rows for a group whose size equals the skew threshold.
_EXPECTED_SAMPLE_HITS = 100


def apply_with_skew_handling(
    df: DataFrame,
    keys: list[str],
    transform: Callable[[DataFrame, Column | None], DataFrame],
    split_by: Column,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Apply ``transform(df, split_by)`` to skewed groups and ``transform(df, None)`` to the rest.

    A group is skewed if it has more than ``skew_threshold`` rows. Only skewed groups incur the cost of
    bucketing (see ``add_running_aggregates``); the rest are shuffled once, by ``keys``. Every row takes
    exactly one path and both give the same result, so estimated group sizes are sufficient.
    """
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / skew_threshold)
    sample_counts = (
        df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    )
    skewed_keys = materialize(
        sample_counts.filter(col("count") > skew_threshold * fraction).select(*keys)
    )
    if skewed_keys.isEmpty():
        return transform(df.repartition(*keys), None)
    skewed_keys = broadcast_if_small(skewed_keys)
    non_skewed_df = transform(
        df.join(skewed_keys, keys, "left_anti").repartition(*keys), None
    )
    return non_skewed_df.unionByName(
        transform(df.join(skewed_keys, keys, "left_semi"), split_by)
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: dict[str, Column] | None = None,
    latest: dict[str, Column] | None = None,
    split_by: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group. ``order`` must have no ties.

    Each entry in ``sums`` adds the sum over the preceding rows (0 for the first row). Each entry in
    ``latest`` adds the last non-null value among them.

    A plain window sorts a whole group in one task. ``split_by``, which must be non-null and
    non-decreasing along ``order``, splits groups into buckets that are sorted independently. Each
    bucket is aggregated to one row, and a window over those rows gives each bucket its starting values.
    """
    sums, latest = sums or {}, latest or {}
    if split_by is None:
        return df.withColumns(
            _preceding_window_exprs(
                sums, latest, Window.partitionBy(*keys).orderBy(*order)
            )
        )

    bucket_keys = [*keys, "_piece"]
    df = df.withColumn("_piece", split_by)
    prefix_columns = {name: col(f"_before_{name}") for name in (*sums, *latest)}
    bucket_aggregates = df.groupBy(*bucket_keys).agg(
        *(F.sum(value).alias(f"_before_{name}") for name, value in sums.items()),
        *(
            max_by(value, when(value.isNotNull(), struct(*order))).alias(
                f"_before_{name}"
            )
            for name, value in latest.items()
        ),
    )
    prefix_df = add_running_aggregates(
        bucket_aggregates,
        keys,
        ["_piece"],
        sums={f"_before_{name}": prefix_columns[name] for name in sums},
        latest={f"_before_{name}": prefix_columns[name] for name in latest},
    )
    merge_exprs = {
        **{name: col(name) + prefix_columns[name] for name in sums},
        **{name: coalesce(name, prefix_columns[name]) for name in latest},
    }
    partial_df = add_running_aggregates(
        df, bucket_keys, order, sums=sums, latest=latest
    )
    return (
        partial_df.join(prefix_df, bucket_keys)
        .withColumns(merge_exprs)
        .select(*partial_df.columns)
        .drop("_piece")
    )


def _preceding_window_exprs(
    sums: dict[str, Column], latest: dict[str, Column], window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: zeroifnull(F.sum(value).over(preceding_window))
            for name, value in sums.items()
        },
        **{
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in latest.items()
        },
    }


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_column) <= limit)


def fill_missing_dates(
    daily_df: DataFrame, key: str, date_column: str, count_columns: Sequence[str]
) -> DataFrame:
    """Fill the gaps between each key's first and last date, using 0 for ``count_columns``.

    ``daily_df`` must have one row per key and date. Each row is exploded to cover the missing dates
    that follow it, which avoids a join and leaves the result partitioned by key.
    """
    gap_days = zeroifnull(
        datediff(
            lead(date_column).over(Window.partitionBy(key).orderBy(date_column)),
            date_column,
        )
        - 1
    )
    exploded_df = daily_df.withColumn("quiet_days", gap_days).withColumn(
        "step", explode(sequence(lit(0), "quiet_days"))
    )
    return exploded_df.select(
        key,
        date_add(date_column, "step").alias(date_column),
        *(
            when(col("step") == 0, col(name)).otherwise(0).alias(name)
            for name in count_columns
        ),
    )
