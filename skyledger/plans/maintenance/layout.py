"""Physical table layout: partitioning, file sizing and compaction."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, trunc

from skyledger.functions.measures import totals
from skyledger.functions.schedule import flight_month
from skyledger.operators.duplicates import count_row_occurrences
from skyledger.schemas import Table
from skyledger.scratch import materialize_in_small_tasks
from skyledger.session import changed_setting
from skyledger.sources.files import FileSystem
from skyledger.sources.store import Months, Replace, Store

TARGET_FILE_BYTES = 128 * 2**20


def repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance rows into evenly sized partitions, clustered by month for monthly tables.

    Large months are split across tasks. After a shuffle on any other key, every task would write
    a small file into every month's folder.
    """
    if not table.monthly_by:
        return df.hint("rebalance")
    return (
        df.withColumn("month", trunc(table.monthly_by, "month"))
        .hint("rebalance", "month")
        .drop("month")
    )


def rewrite_table(store: Store, table: Table, months: Months = None) -> None:
    """Rewrite a table, or the given monthly partitions, into well-sized files.

    Attached data is always included, so it is partitioned by month as well.
    """
    store.commit(
        Replace(table, repartition_for_write(store.read(table, months), table), months)
    )


def compact(store: Store, max_folders: int = 16) -> None:
    """Compact partitions or small tables that loads and late-arriving rows have fragmented beyond ``max_folders``."""
    for table in store.tables.values():
        folder_counts = store.folders_per_month(table)
        fragmented_months = {
            month for month, count in folder_counts.items() if count > max_folders
        }
        if fragmented_months or (table.monthly_by and None in folder_counts):
            rewrite_table(store, table, fragmented_months - {None})


def get_file_sizes(store: Store, table: Table) -> dict[str, list[int]]:
    """Return the Parquet file sizes, in bytes, for each monthly partition of a table."""
    fs = FileSystem(store.spark, store.root)
    attached_folders = set(store.folders(table, months=()))
    return {
        month: [
            size
            for folder in set(store.folders(table, [month])) - attached_folders
            for name, size in fs.list_files(folder).items()
            if name.endswith(".parquet")
        ]
        for month in filter(None, store.folders_per_month(table))
    }


def compact_small_files(
    store: Store, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact only the monthly partitions whose average file size is under half of ``target_bytes``.

    Each task coalesces files from one month into a single file, avoiding a shuffle or sort.
    If there is anything to compact, attached data is partitioned by month first.
    """
    file_sizes = get_file_sizes(store, table)
    months = [
        month
        for month, sizes in file_sizes.items()
        if len(sizes) > math.ceil(2 * sum(sizes) / target_bytes)
    ]
    if not months:
        return
    if store.folders(table, months=()):
        rewrite_table(store, table, months=())
        file_sizes = get_file_sizes(store, table)
    coalesced_dfs = (
        store.read(table, [month]).coalesce(
            math.ceil(sum(file_sizes[month]) / target_bytes)
        )
        for month in months
    )
    with (
        # Small input splits weighted only by byte size coalesce into evenly sized files.
        changed_setting(
            store.spark,
            "spark.sql.files.maxPartitionBytes",
            str(math.ceil(target_bytes / 4)),
        ),
        changed_setting(store.spark, "spark.sql.files.openCostInBytes", "1"),
        # Prevent a union of single-partition DataFrames from collapsing into one task.
        changed_setting(store.spark, "spark.sql.unionOutputPartitioning", "false"),
    ):
        store.commit(Replace(table, reduce(DataFrame.union, coalesced_dfs), months))


def build_compaction_report(
    flights: DataFrame,
    sizes_before: dict[str, list[int]],
    sizes_after: dict[str, list[int]],
) -> DataFrame:
    """Return monthly control totals for the compacted flights, with file counts before and after compaction."""
    occurrences = col("copies")
    report_df = (
        count_row_occurrences(flights)
        .groupBy(flight_month())
        .agg(
            F.sum(occurrences).alias("n_flights"),
            F.count("*").alias("distinct_rows"),
            F.sum(occurrences * col("distance"))
            .cast("decimal(28,3)")
            .alias("total_distance"),
            F.sum(occurrences * col("departure_delay")).alias("delay_minutes"),
        )
    )
    for name, file_sizes in {
        "files_before": sizes_before,
        "files_after": sizes_after,
    }.items():
        file_counts = {month: len(sizes) for month, sizes in file_sizes.items()}
        report_df = report_df.withColumn(
            name, _lookup_by_month(file_counts, col("flight_month"))
        )
    return materialize_in_small_tasks(report_df)


def _lookup_by_month(counts: dict[str, int], month: Column) -> Column:
    lookup = map_from_arrays(lit(list(counts)), lit(list(counts.values()))).cast(
        "map<string, bigint>"
    )
    return lookup[month.cast("string")]


def compute_monthly_growth(
    before_df: DataFrame, added_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return monthly row counts (before, added and after) for an append, plus the resulting total distance."""
    df = after_df.selectExpr("flight_date", "distance", "1 AS rows_after")
    for name, flights in {"rows_before": before_df, "rows_added": added_df}.items():
        df = df.unionByName(
            flights.selectExpr("flight_date", f"1 AS {name}"), allowMissingColumns=True
        )
    total_distance = F.sum(col("distance").cast("decimal(18,3)")).alias(
        "total_distance"
    )
    return df.groupBy(flight_month()).agg(
        *totals("rows_before", "rows_added", "rows_after"), total_distance
    )
