"""Maintenance jobs that read a dataset directory and write to a working store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from skyledger.functions.schedule import flight_hours
from skyledger.operators.dimensions import filter_unknown_city_airports, version_history
from skyledger.operators.profiling import compare_row_counts, union_labelled
from skyledger.plans.load.catch_up import load_drops
from skyledger.plans.load.deliveries import (
    read_raw_batch,
    read_flights_routed_to,
    read_flights_with_batch_id,
)
from skyledger.plans.maintenance.cascade import (
    update_codes,
    delete_codes,
    detect_code_changes,
    detect_name_changes,
)
from skyledger.plans.maintenance.layout import (
    build_compaction_report,
    get_file_sizes,
    compact_small_files,
    compute_monthly_growth,
    rewrite_table,
)
from skyledger.plans.maintenance.merging import (
    append_unseen,
    apply_corrections,
    remove_copies,
)
from skyledger.plans.maintenance.retraction import retract
from skyledger.plans.maintenance.totals import (
    AIRLINE_TOTALS,
    build_totals,
    merge_into_totals,
    read_totals,
)
from skyledger.plans.maintenance.units import convert_miles
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    CITIES,
    FLIGHTS,
    FLIGHTS_QUARANTINE,
    FLIGHTS_REJECTED,
    RAW_AIRLINES,
    RAW_AIRPORTS,
    Table,
)
from skyledger.scratch import materialize
from skyledger.sources.dataset import read_table, open_working_store
from skyledger.sources.store import Store


def merge_new_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the incoming flights whose key is not yet stored."""
    return append_unseen(
        open_working_store(spark, data_dir, FLIGHTS),
        read_flights_routed_to(spark, data_dir, FLIGHTS),
    )


def apply_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each incoming flight and return the updated flights table."""
    return apply_corrections(
        open_working_store(spark, data_dir, FLIGHTS),
        read_flights_routed_to(spark, data_dir, FLIGHTS),
    )


def dedupe_stored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the flights table and return it with occurrence and version counts."""
    return remove_copies(open_working_store(spark, data_dir, FLIGHTS))


def delete_airports_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete airports in unknown cities, cascade to their flights, and count deletions per airline."""
    store = open_working_store(spark, data_dir, FLIGHTS, AIRPORTS)
    before = store.read(FLIGHTS)
    delete_codes(
        store,
        AIRPORTS,
        filter_unknown_city_airports(
            store.read(AIRPORTS), read_table(spark, data_dir, CITIES)
        ),
    )
    counts = compare_row_counts(
        "airline", flights_before=before, flights_after=store.read(FLIGHTS)
    )
    deleted_count = (col("flights_before") - col("flights_after")).alias(
        "flights_deleted"
    )
    return counts.select("airline", "flights_before", deleted_count, "flights_after")


def delete_airlines_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete airlines renamed in the raw data, cascade to their flights, and compare before and after."""
    store = open_working_store(spark, data_dir, FLIGHTS, AIRLINES)
    airlines = store.read(AIRLINES)
    flights = store.read(FLIGHTS)
    delete_codes(
        store,
        AIRLINES,
        detect_name_changes(airlines, read_table(spark, data_dir, RAW_AIRLINES)),
    )
    counts = compare_row_counts(
        "airline",
        listed_before=airlines.selectExpr("iata AS airline"),
        listed_after=store.read(AIRLINES).selectExpr("iata AS airline"),
        flights_before=flights,
        flights_after=store.read(FLIGHTS),
    )
    return counts.withColumns(
        {name: col(name) > 0 for name in ("listed_before", "listed_after")}
    )


def retract_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all drops, roll back the earliest, and count the removed and remaining rows per airline."""
    store = open_working_store(spark, data_dir, FLIGHTS, AIRPORTS, AIRLINES)
    raw_batch = read_raw_batch(spark, data_dir)
    load_drops(store, raw_batch)
    tables = {
        "n_stored": FLIGHTS,
        "n_rejected": FLIGHTS_REJECTED,
        "n_quarantined": FLIGHTS_QUARANTINE,
    }
    before = Store(spark, store.root)
    if earliest_drop_date := raw_batch.flights.agg(F.min("drop_date")).first()[0]:
        retract(store, raw_batch.flights, earliest_drop_date)

    def read_snapshot_diff(snapshot: Store, other: Store) -> DataFrame:
        dfs_by_label = {
            name: snapshot.read_unshared(table, other).select("airline")
            for name, table in tables.items()
        }
        return union_labelled("table", dfs_by_label)

    # Directories untouched by the rollback lost no rows, so compare only those that changed.
    changed = {
        "n_replaced": read_snapshot_diff(before, store),
        "n_rewritten": read_snapshot_diff(store, before),
    }
    after = {name: store.read(table) for name, table in tables.items()}
    # As in the flight time report, flights with a null airline contribute no hours.
    after["n_stored"] = after["n_stored"].withColumn(
        "summary_time", when(isnotnull("airline"), flight_hours())
    )
    counts = compare_row_counts("airline", "summary_time", **changed, **after)
    removed_count = (col("n_replaced") - col("n_rewritten")).alias("n_removed")
    return counts.select("airline", removed_count, *tables, "summary_time")


def recode_airports_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply airport code changes from the raw data, cascade to flights, and count flights per airport."""
    store = open_working_store(spark, data_dir, FLIGHTS, AIRPORTS)
    changes = materialize(
        detect_code_changes(
            store.read(AIRPORTS), read_table(spark, data_dir, RAW_AIRPORTS)
        )
    )
    update_codes(store, AIRPORTS, changes)
    flights = store.read(FLIGHTS)
    traffic = compare_row_counts(
        "iata",
        departures=flights.selectExpr("origin_airport AS iata"),
        arrivals=flights.selectExpr("destination_airport AS iata"),
    )
    airports = store.read(AIRPORTS).select("iata").join(changes, "iata", "left")
    return airports.join(traffic, "iata", "left").fillna(0)


def convert_distances_to_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert distances stored in miles to km and count the affected flights per airline."""
    return convert_miles(open_working_store(spark, data_dir, FLIGHTS, AIRPORTS))


def append_to_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stored flights by month, append the incoming flights, and report growth per month."""
    store = open_working_store(spark, data_dir, FLIGHTS)
    rewrite_table(store, FLIGHTS, months=())
    before = store.read(FLIGHTS)
    appended = store.append(FLIGHTS, read_flights_routed_to(spark, data_dir, FLIGHTS))
    return compute_monthly_growth(before, appended, store.read(FLIGHTS))


def compact_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each drop to the monthly partitions, compact the resulting small files, and report monthly totals."""
    store = open_working_store(spark, data_dir, FLIGHTS)
    rewrite_table(store, FLIGHTS, months=())
    incoming = materialize(read_flights_routed_to(spark, data_dir, FLIGHTS))
    for (drop_date,) in sorted(incoming.select("drop_date").distinct().collect()):
        store.append(FLIGHTS, incoming.filter(col("drop_date") == drop_date))
    sizes_before = get_file_sizes(store, FLIGHTS)
    compact_small_files(store, FLIGHTS)
    return build_compaction_report(
        store.read(FLIGHTS), sizes_before, get_file_sizes(store, FLIGHTS)
    )


def refresh_airline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly airline totals, built once from stored flights and updated incrementally from new files."""
    store = open_working_store(spark, data_dir, FLIGHTS)
    if not store.folders(AIRLINE_TOTALS):
        build_totals(store)
    merge_into_totals(
        store,
        read_flights_routed_to(
            spark, data_dir, FLIGHTS, read_flights_with_batch_id(spark, data_dir)
        ),
        col("batch_id"),
    )
    return read_totals(store)


def airport_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of every airport, including the changes that loads ignore."""
    incoming = read_table(spark, data_dir, RAW_AIRPORTS)
    stored = read_table(spark, data_dir, AIRPORTS)
    history = version_history(incoming, stored, AIRPORTS)
    return open_working_store(spark, data_dir).replace(
        Table.like("airport_history", history), history
    )
