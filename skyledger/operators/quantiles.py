"""Exact order statistics from a histogram, so that no task has to buffer or sort a group's raw rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

from skyledger.operators.windows import add_running_aggregates

Position = Callable[[Column], Column]


def percentile_position(percent: int) -> Position:
    """Return a function computing the nearest rank, ``ceil(percent * n / 100)``, in exact integer arithmetic."""
    return lambda n: call_function("div", n * percent + 99, lit(100))


def values_at(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: dict[str, Position],
    split_by: Column | None = None,
) -> DataFrame:
    """Return each group's total ``count`` and the values at the given positions in ascending order.

    ``histogram`` has one row per group and ``value_col``, with its ``count``. Each position is a function
    from the group's total to a 1-based rank. For high-cardinality groups, pass ``split_by`` as
    described in ``add_running_aggregates``.
    """
    ranked = add_running_aggregates(
        histogram, keys, [value_col], sums={"below": col("count")}, split_by=split_by
    )
    if split_by is None:
        ranked = ranked.withColumn(
            "size", F.sum("count").over(Window.partitionBy(*keys))
        )
    else:
        ranked = ranked.join(
            histogram.groupBy(*keys).agg(F.sum("count").alias("size")), list(keys)
        )
    order_statistics = (
        F.max(when(col("below") < position(col("size")), col(value_col))).alias(name)
        for name, position in positions.items()
    )
    return ranked.groupBy(*keys).agg(F.sum("count").alias("count"), *order_statistics)
