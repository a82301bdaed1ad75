"""Entry points for running the full load or individual steps on a dataset folder, using a working store."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from skyledger.functions.measures import total
from skyledger.operators.cleaning import clean
from skyledger.operators.dimensions import (
    find_rows_to_insert,
    airports_to_quarantine,
    conflict_statistics,
    new_cities,
)
from skyledger.operators.duplicates import count_row_occurrences
from skyledger.operators.profiling import compare_row_counts, union_labelled
from skyledger.operators.routing import filter_routed_to, get_rejected_flights
from skyledger.plans.load.catch_up import LOAD_LOG, load_drops, plan_drops
from skyledger.plans.load.commit import commit_batch
from skyledger.plans.load.deliveries import (
    RAW_TABLE_BY_DIMENSION,
    read_raw_batch,
    read_flights_routed_to,
)
from skyledger.plans.load.landing import load_new_files
from skyledger.plans.load.replay import release_quarantined, with_release_dates
from skyledger.plans.load.staging import stage_batch, write_batch_reports
from skyledger.plans.reports.flight_time import FLIGHT_TIME_CHART, hours_by_airline
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    AIRPORTS_QUARANTINE,
    CITIES,
    FLIGHT_KEY_COLUMNS,
    FLIGHTS,
    FLIGHTS_QUARANTINE,
    FLIGHTS_REJECTED,
    RAW_AIRPORTS,
    RAW_FLIGHTS,
    REJECTION_FIELDS,
    ROUTE_COLUMNS,
    ERROR_TABLES,
    STAGING_TABLES,
    Table,
)
from skyledger.scratch import materialize_in_small_tasks
from skyledger.sources.dataset import (
    is_in_place,
    get_load_date,
    read_table,
    create_landing_folder,
    open_working_store,
)
from skyledger.sources.store import Append, Store

logger = logging.getLogger(__name__)


def load_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder twice (the second run is a no-op) and return flights and hours per airline."""
    landing_root = create_landing_folder(spark, data_dir)
    store_root = open_working_store(
        spark, data_dir, FLIGHTS, AIRPORTS, AIRLINES, CITIES
    ).root
    first_run = load_new_files(spark, landing_root, store_root, get_load_date(spark))
    load_new_files(spark, landing_root, store_root, get_load_date(spark))
    store = Store(spark, store_root)
    if first_run.skipped:
        return hours_by_airline(store.read(FLIGHTS), store.read(AIRLINES))
    return store.read(FLIGHT_TIME_CHART).drop("label_x")


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable raw flights with typed columns, weekday code, day part and long-haul flag."""
    return clean(read_table(spark, data_dir, RAW_FLIGHTS))


def extract_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw batch, write its reports, and return total and distinct row counts for each output."""
    store = open_working_store(spark, data_dir)
    stage_batch(store, read_raw_batch(spark, data_dir))
    row_counts = (
        count_row_occurrences(store.read(table).drop("row_no", "drop_date")).agg(
            lit(table.name).alias("output_name"),
            total("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
        )
        for table in (*write_batch_reports(store), *STAGING_TABLES)
    )
    return materialize_in_small_tasks(reduce(DataFrame.union, row_counts))


def commit_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the staged batch and return each table's row count before and after."""
    store = _prepare_staged_store(spark, data_dir)
    store_before = Store(spark, store.root)
    commit_batch(store, get_load_date(spark))
    return _compare_row_counts(
        store_before,
        store,
        (FLIGHTS, AIRPORTS, AIRLINES, *ERROR_TABLES, *STAGING_TABLES),
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a commit after the flights step, restart it twice, and count rows per airline and target table."""
    store = _prepare_staged_store(spark, data_dir)
    commit_batch(store, get_load_date(spark), stop_after="flights")
    for _restart in range(2):
        store = Store(spark, store.root)
        commit_batch(store, get_load_date(spark))
    tables = {
        "n_stored": FLIGHTS,
        "n_rejected": FLIGHTS_REJECTED,
        "n_quarantined": FLIGHTS_QUARANTINE,
    }
    return compare_row_counts(
        "airline", **{name: store.read(table) for name, table in tables.items()}
    )


def load_drops_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all drops and return the load log, which accounts for every record."""
    store = open_working_store(spark, data_dir, FLIGHTS, AIRPORTS, AIRLINES)
    load_drops(store, read_raw_batch(spark, data_dir))
    return store.read(LOAD_LOG)


def replay_quarantined_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine flights per drop, release those whose codes arrive later, and return the release dates."""
    if is_in_place(spark):
        # This job loads only the quarantined subset of flights, which a full load would then duplicate.
        raise ValueError(
            "On a live store, load the drops and then run `maintain release-quarantine`."
        )
    store = open_working_store(spark, data_dir, FLIGHTS, AIRPORTS, AIRLINES)
    plan = plan_drops(store, read_raw_batch(spark, data_dir))
    store.commit(
        *plan.dimension_changes(),
        Append(FLIGHTS_QUARANTINE, filter_routed_to(FLIGHTS_QUARANTINE, plan.routed))
    )
    quarantined_df = store.read(FLIGHTS_QUARANTINE)
    release_quarantined(store)
    return with_release_dates(quarantined_df, plan.airports, plan.airlines).selectExpr(
        "rejected_at AS drop_date", *FLIGHT_KEY_COLUMNS, "reject_reason", "released_on"
    )


def upsert_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert raw airports with new codes and return the updated airports table."""
    return _insert_new_dimension_rows(spark, data_dir, AIRPORTS)


def upsert_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert raw airlines with new codes and return the updated airlines table."""
    return _insert_new_dimension_rows(spark, data_dir, AIRLINES)


def conflict_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw airports and airlines that would be inserted, and those skipped for each reason."""
    statistics = (
        conflict_statistics(
            read_table(spark, data_dir, raw_table),
            read_table(spark, data_dir, table),
            table,
        )
        for table, raw_table in RAW_TABLE_BY_DIMENSION.items()
    )
    return reduce(DataFrame.union, statistics)


def register_new_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new cities from the raw airports to the cities lookup and return it with an ``is_new`` flag."""
    store = open_working_store(spark, data_dir, CITIES)
    stored_df = store.read(CITIES)
    inserted_df = store.append(
        CITIES, new_cities(read_table(spark, data_dir, RAW_AIRPORTS), stored_df)
    )
    return stored_df.withColumn("is_new", lit(False)).union(
        inserted_df.withColumn("is_new", lit(True))
    )


def commit_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming flights that pass validation and return the written rows."""
    return open_working_store(spark, data_dir, FLIGHTS).append(
        FLIGHTS, read_flights_routed_to(spark, data_dir, FLIGHTS)
    )


def reject_invalid_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned flights that violate a column constraint to the reject table and return them."""
    rejected_df = get_rejected_flights(
        clean_flights(spark, data_dir), lit(get_load_date(spark))
    )
    written_df = open_working_store(spark, data_dir).append(
        FLIGHTS_REJECTED, rejected_df
    )
    id_columns = (
        "flight_date",
        "airline",
        "flight_number",
        "tail_number",
        *ROUTE_COLUMNS,
    )
    return written_df.selectExpr(
        *id_columns,
        "delivered_distance AS distance",
        "cancellation_reason",
        *REJECTION_FIELDS
    )


def quarantine_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine otherwise valid flights with an unknown airport or airline and return them."""
    unmatched_df = read_flights_routed_to(spark, data_dir, FLIGHTS_QUARANTINE)
    written_df = open_working_store(spark, data_dir).append(
        FLIGHTS_QUARANTINE, unmatched_df
    )
    return written_df.select(
        "flight_number", "airline", *ROUTE_COLUMNS, *REJECTION_FIELDS
    )


def quarantine_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw airports in unknown cities and return them."""
    raw_airports = read_table(spark, data_dir, RAW_AIRPORTS)
    cities = read_table(spark, data_dir, CITIES)
    unmatched_df = airports_to_quarantine(raw_airports, cities, get_load_date(spark))
    return open_working_store(spark, data_dir).append(AIRPORTS_QUARANTINE, unmatched_df)


def _prepare_staged_store(spark: SparkSession, data_dir: str) -> Store:
    store = open_working_store(spark, data_dir, FLIGHTS, AIRPORTS, AIRLINES, CITIES)
    stage_batch(store, read_raw_batch(spark, data_dir))
    return store


def _insert_new_dimension_rows(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    store = open_working_store(spark, data_dir, table)
    raw_df = read_table(spark, data_dir, RAW_TABLE_BY_DIMENSION[table])
    store.commit(Append(table, find_rows_to_insert(raw_df, store.read(table), table)))
    return store.read(table)


def _compare_row_counts(
    before: Store, after: Store, tables: Sequence[Table]
) -> DataFrame:
    def union_tables(store: Store) -> DataFrame:
        return union_labelled(
            "table_name", {table.name: store.read(table).select() for table in tables}
        )

    row_counts = compare_row_counts(
        "table_name", rows_before=union_tables(before), rows_after=union_tables(after)
    )
    table_names = after.spark.range(1).select(
        explode(lit([table.name for table in tables])).alias("table_name")
    )
    return table_names.join(row_counts, "table_name", "left").fillna(0)
