"""Data profiling: row counts and column statistics."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, length, lit, when

from skyledger.functions.measures import total


def union_labelled(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with the name of each row's source."""
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )


def compare_row_counts(key: str, *sum_columns: str, **tables: DataFrame) -> DataFrame:
    """Count rows per ``key`` found in any table, with one count column named after each table.

    ``sum_columns`` are summed in the same pass, across the tables that have them.
    """
    tagged = (
        df.select(
            key,
            lit(index).alias("source"),
            *(name for name in sum_columns if name in df.columns)
        )
        for index, df in enumerate(tables.values())
    )
    counts = (
        count_if(col("source") == index).alias(name)
        for index, name in enumerate(tables)
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    return combined.groupBy(key).agg(
        *counts, *(F.sum(name).alias(name) for name in sum_columns)
    )


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Compute row, missing and exact distinct counts, plus min and max, for each other column per ``by`` group.

    Columns must be string or numeric; min and max of strings are lengths. Each column is read once and
    pre-aggregated by value, so a frequent value shuffles only one row per task.
    """
    string_columns = [
        name for name, sql_type in df.dtypes if name != by and sql_type == "string"
    ]
    numeric_columns = [name for name in df.columns if name not in (by, *string_columns)]
    value = col("value")
    histograms = (
        df.unpivot(by, columns, "column_name", "value")
        .groupBy(by, "column_name", "value")
        .count()
        .withColumn("value", measure.cast("double"))
        for columns, measure in (
            (string_columns, length(value)),
            (numeric_columns, when(~isnan(value), value)),
        )
        if columns
    )
    return (
        reduce(DataFrame.union, histograms)
        .groupBy(by, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            total(when(value.isNull(), col("count"))).alias("missing"),
            count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
