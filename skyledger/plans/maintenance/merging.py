"""Key-based merge and deduplication of flights. A plain append ignores the flight key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_from_unix_date, lit

from skyledger.operators.duplicates import (
    count_row_occurrences,
    first_per_key,
    last_per_key,
)
from skyledger.operators.joins import broadcast_if_small
from skyledger.plans.maintenance.layout import repartition_for_write
from skyledger.schemas import FLIGHT_KEY_COLUMNS, FLIGHTS
from skyledger.scratch import materialize, materialize_in_small_tasks
from skyledger.sources.store import Replace, Store

_KEY_COLUMNS = list(FLIGHT_KEY_COLUMNS)


def find_new_flights(store: Store, candidates: DataFrame) -> DataFrame:
    """Return the earliest version of each flight whose key is not in the store, repartitioned by month.

    ``candidates`` must be validated flights with a ``drop_date`` column.
    """
    earliest = first_per_key(
        candidates.selectExpr(*FLIGHTS.columns, "drop_date"),
        _KEY_COLUMNS,
        ["drop_date"],
    )
    new_flights = earliest.join(
        _distinct_flight_keys(read_flights_on_matching_dates(store, candidates)),
        _KEY_COLUMNS,
        "left_anti",
    )
    return repartition_for_write(new_flights, FLIGHTS)


def read_flights_on_matching_dates(store: Store, flights: DataFrame) -> DataFrame:
    """Read the stored flights for the dates in ``flights``. Only these can have a matching key.

    Other monthly partitions are pruned. Attached data has no such partitions, so the date range is also pushed down.
    """
    dates = materialize(flights.select("flight_date").distinct())
    date_bounds = dates.selectExpr(
        "unix_date(min(flight_date))", "unix_date(max(flight_date))"
    ).first()
    in_range = col("flight_date").between(
        *(date_from_unix_date(lit(day)) for day in date_bounds)
    )
    stored = store.read(FLIGHTS, store.months_touched(FLIGHTS, dates)).filter(in_range)
    return stored.join(broadcast_if_small(dates), "flight_date", "left_semi")


def append_unseen(store: Store, candidates: DataFrame) -> DataFrame:
    """Append the result of ``find_new_flights`` and return the written rows. Reruns append nothing."""
    return store.append(FLIGHTS, find_new_flights(store, candidates))


def _distinct_flight_keys(flights: DataFrame) -> DataFrame:
    """Return the unique flight keys. Unlike ``distinct``, grouping keeps key order, so a join reuses its shuffle."""
    return flights.groupBy(*_KEY_COLUMNS).count().drop("count")


def apply_corrections(store: Store, candidates: DataFrame) -> DataFrame:
    """Upsert the latest version of each incoming flight, replacing all stored rows with the same key.

    ``candidates`` must be validated flights with a ``drop_date`` column. Returns the updated table
    with each row's ``outcome``: ``inserted``, ``updated`` or ``kept``.
    """
    latest = last_per_key(
        candidates.selectExpr(*FLIGHTS.columns, "drop_date"),
        _KEY_COLUMNS,
        ["drop_date"],
    )
    upserts = materialize(repartition_for_write(latest.drop("drop_date"), FLIGHTS))
    stored = store.read(FLIGHTS)
    stored_on_dates = read_flights_on_matching_dates(store, upserts)

    # Updates are rare, so match on the key columns alone and rewrite only the affected monthly partitions.
    matched_keys = materialize(
        _distinct_flight_keys(stored_on_dates).join(
            upserts.select(*_KEY_COLUMNS), _KEY_COLUMNS
        )
    )
    updated_keys = broadcast_if_small(matched_keys)
    months = store.months_touched(FLIGHTS, matched_keys)
    unmatched = store.read(FLIGHTS, months).join(
        updated_keys, _KEY_COLUMNS, "left_anti"
    )
    store.commit(Replace(FLIGHTS, unmatched.unionByName(upserts), months))

    unchanged = stored.join(updated_keys, _KEY_COLUMNS, "left_anti").withColumn(
        "outcome", lit("kept")
    )
    written = upserts.join(
        updated_keys.withColumn("outcome", lit("updated")), _KEY_COLUMNS, "left"
    )
    return unchanged.unionByName(written.fillna("inserted", "outcome")).selectExpr(
        *FLIGHTS.columns, "outcome"
    )


def remove_copies(store: Store) -> DataFrame:
    """Rewrite the flights table without exact duplicates.

    Returns the distinct rows with ``copies`` (original occurrences) and ``versions`` (distinct rows per key).
    Conflicting versions are all retained, because the stored data does not show which is correct.
    Only the keys and the few rows with duplicate keys are shuffled; the rest are written without a shuffle.
    """
    flights = store.read(FLIGHTS)
    duplicate_keys = (
        flights.groupBy(*_KEY_COLUMNS).count().filter("count > 1").drop("count")
    )
    duplicate_lookup = broadcast_if_small(materialize_in_small_tasks(duplicate_keys))
    deduplicated = materialize_in_small_tasks(
        count_row_occurrences(flights.join(duplicate_lookup, _KEY_COLUMNS, "left_semi"))
    )
    store.commit(
        Replace(
            FLIGHTS,
            flights.join(duplicate_lookup, _KEY_COLUMNS, "left_anti").unionByName(
                deduplicated.drop("copies")
            ),
        )
    )

    with_versions = deduplicated.join(
        deduplicated.groupBy(*_KEY_COLUMNS).agg(count("*").alias("versions")),
        _KEY_COLUMNS,
    )
    unique_rows = (
        store.read(FLIGHTS)
        .join(duplicate_lookup, _KEY_COLUMNS, "left_anti")
        .selectExpr("*", "1L AS copies", "1L AS versions")
    )
    return unique_rows.unionByName(with_versions).selectExpr(
        *FLIGHTS.columns, "copies", "versions"
    )
