"""Readers that prepare the raw data in a dataset folder as job input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from skyledger.operators.cleaning import clean
from skyledger.operators.dimensions import find_rows_to_insert
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.routing import filter_routed_to, route_flights
from skyledger.plans.load.staging import Batch
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    FLIGHT_FIELDS,
    RAW_AIRLINES,
    RAW_AIRPORTS,
    RAW_FLIGHTS,
    Table,
)
from skyledger.scratch import materialize
from skyledger.sources.dataset import get_load_date, read_table

RAW_TABLE_BY_DIMENSION = {AIRPORTS: RAW_AIRPORTS, AIRLINES: RAW_AIRLINES}


def read_raw_batch(spark: SparkSession, data_dir: str) -> Batch:
    """Read the dataset's raw flights, airports and airlines as a single batch."""
    return Batch(
        *(
            read_table(spark, data_dir, table)
            for table in (RAW_FLIGHTS, RAW_AIRPORTS, RAW_AIRLINES)
        )
    )


def read_flights_with_batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flights and add a ``batch_id`` built from the source file's name and content hash."""
    flights = read_table(spark, data_dir, RAW_FLIGHTS).withColumn(
        "file", col("_metadata.file_name")
    )
    content_hash = F.sum(xxhash64(*RAW_FLIGHTS.columns).cast("decimal(20,0)")).cast(
        "string"
    )
    batch_ids = materialize(
        flights.groupBy("file").agg(
            concat_ws(":", "file", content_hash).alias("batch_id")
        )
    )
    return flights.join(broadcast_if_small(batch_ids), "file").drop("file")


def read_merged_dimension(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Return the airports or airlines dimension as it would be after loading the full batch."""
    stored_df = read_table(spark, data_dir, table)
    new_df = find_rows_to_insert(
        read_table(spark, data_dir, RAW_TABLE_BY_DIMENSION[table]), stored_df, table
    )
    return stored_df.union(new_df.select(*table.columns))


def read_flights_routed_to(
    spark: SparkSession,
    data_dir: str,
    target_table: Table,
    raw_df: DataFrame | None = None,
) -> DataFrame:
    """Return the flights, with ``drop_date``, that loading the full batch would route to ``target_table``.

    If given, ``raw_df`` replaces the dataset's raw flights, and its extra columns are passed through.
    """
    raw_df = read_table(spark, data_dir, RAW_FLIGHTS) if raw_df is None else raw_df
    flights = clean(
        raw_df, keep=[name for name in raw_df.columns if name not in FLIGHT_FIELDS]
    )
    dimensions = (
        read_merged_dimension(spark, data_dir, table)
        for table in RAW_TABLE_BY_DIMENSION
    )
    return filter_routed_to(
        target_table,
        route_flights(flights, *dimensions, load_date=lit(get_load_date(spark))),
    )
