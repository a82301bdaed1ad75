"""Entry points that run the data quality checks and audits on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.cleaning import clean, drop_statistics
from skyledger.operators.constraints import apply_defaults
from skyledger.operators.profiling import profile_columns
from skyledger.plans.load.deliveries import (
    read_raw_batch,
    read_flights_routed_to,
    read_merged_dimension,
)
from skyledger.plans.quality import deliveries, senders, stored
from skyledger.plans.quality.csv_audit import audit_files
from skyledger.plans.quality.reconciliation import reconcile
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    FLIGHTS_QUARANTINE,
    FLIGHT_DEFAULTS,
    RAW_FLIGHTS,
)
from skyledger.sources.dataset import (
    read_table,
    create_landing_folder,
    open_working_store,
)


def cleaning_drop_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights removed by each cleaning rule and the flights retained, per drop date."""
    return drop_statistics(read_table(spark, data_dir, RAW_FLIGHTS))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the raw tables, with the distinct row count for each."""
    return deliveries.key_violations(read_raw_batch(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport and airline codes in incoming flights that are missing from the stored dimensions."""
    airports = read_table(spark, data_dir, AIRPORTS)
    airlines = read_table(spark, data_dir, AIRLINES)
    return deliveries.find_missing_codes(
        read_raw_batch(spark, data_dir), airports, airlines
    )


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming values that violate each of the store's not-null, length and decimal constraints."""
    return deliveries.count_constraint_violations(read_raw_batch(spark, data_dir))


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the raw, uncleaned flights with the store's column defaults."""
    return apply_defaults(read_table(spark, data_dir, RAW_FLIGHTS), FLIGHT_DEFAULTS)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw flights column per drop date to reveal upstream data drift."""
    return profile_columns(read_table(spark, data_dir, RAW_FLIGHTS), by="drop_date")


def late_rows_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving and resent flights per drop date and flight month."""
    incoming = clean(read_table(spark, data_dir, RAW_FLIGHTS), keep=["drop_date"])
    return deliveries.summarize_late_and_resent(
        incoming, read_table(spark, data_dir, FLIGHTS)
    )


def revised_columns_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions per column in resent flights to show which initial values are unreliable."""
    return senders.count_column_revisions(
        clean(read_table(spark, data_dir, RAW_FLIGHTS), keep=["drop_date"])
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming flights per airline and day, flagging low volumes that may indicate a missing file."""
    return senders.compute_daily_volumes(
        clean(read_table(spark, data_dir, RAW_FLIGHTS))
    )


def quarantine_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown codes in quarantined flights, each with a suggested fix and how many flights it would release."""
    dimensions = (
        read_merged_dimension(spark, data_dir, table) for table in (AIRPORTS, AIRLINES)
    )
    return senders.suggest_code_fixes(
        read_flights_routed_to(spark, data_dir, FLIGHTS_QUARANTINE), *dimensions
    )


def sql_distance_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL distance functions and compute the distance of each route in the raw flights."""
    return deliveries.compute_route_distances(
        read_table(spark, data_dir, RAW_FLIGHTS), read_table(spark, data_dir, AIRPORTS)
    )


def flight_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored flights that fail cross-column consistency checks, per airline."""
    return stored.count_inconsistencies(read_table(spark, data_dir, FLIGHTS))


def distance_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each airline's stored distance unit, since the same long-haul threshold is applied to miles and km."""
    return stored.infer_distance_units(
        read_table(spark, data_dir, FLIGHTS), read_table(spark, data_dir, AIRPORTS)
    )
