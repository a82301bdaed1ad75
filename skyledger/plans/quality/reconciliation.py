"""Reconcile the stored flights against the loaded source files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, current_date, least

from skyledger.functions.conditions import first_matching_condition
from skyledger.functions.measures import totals
from skyledger.operators.cleaning import clean
from skyledger.operators.profiling import union_labelled
from skyledger.operators.routing import filter_routed_to, route_flights
from skyledger.schemas import FLIGHT_KEY_COLUMNS, FLIGHTS


def reconcile(
    source_records: DataFrame,
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
) -> DataFrame:
    """Return the expected, stored and matched row counts per flight key, with a reconciliation ``status``.

    The status is ``no_file`` if loading ``source_records`` yields no row for the flight, ``ok`` if all rows match,
    ``missing`` if only expected rows are unmatched, ``surplus`` if only stored rows are, and ``differs`` if both are.
    Identical rows are counted rather than joined, so duplicates cause no fan-out.
    """
    expected = filter_routed_to(
        FLIGHTS,
        route_flights(clean(source_records), airports, airlines, current_date()),
    )
    sides = {
        "expected_rows": expected.select(*FLIGHTS.columns),
        "stored_rows": flights.select(*FLIGHTS.columns),
    }
    count_exprs = (count_if(col("side") == name).alias(name) for name in sides)
    row_counts = (
        union_labelled("side", sides).groupBy(*FLIGHTS.columns).agg(*count_exprs)
    )
    match_counts = row_counts.withColumn("matched_rows", least(*sides))
    all_expected_matched, all_stored_matched = (
        col("matched_rows") == col(name) for name in sides
    )
    status_conditions = {
        "no_file": col("expected_rows") == 0,
        "ok": all_expected_matched & all_stored_matched,
        "missing": all_stored_matched,
        "surplus": all_expected_matched,
    }
    per_flight = match_counts.groupBy(*FLIGHT_KEY_COLUMNS).agg(
        *totals(*sides, "matched_rows")
    )
    return per_flight.withColumn(
        "status", first_matching_condition(status_conditions).otherwise("differs")
    )
