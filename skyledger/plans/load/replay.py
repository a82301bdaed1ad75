"""Reprocess quarantined flights once their late-arriving dimension codes are available."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, when

from skyledger.operators.joins import broadcast_if_small, with_route_airports
from skyledger.operators.routing import filter_routed_to, route_flights
from skyledger.schemas import AIRLINES, AIRPORTS, FLIGHTS, FLIGHTS_QUARANTINE
from skyledger.sources.store import Append, Replace, Store


def release_quarantined(store: Store) -> None:
    """Move quarantined flights into ``flights`` if all their codes now exist in the dimensions.

    Both tables are updated atomically, so a flight is always in exactly one. Flights that remain
    quarantined keep their original rejection date and get an updated reject reason.
    """
    column_mapping = {"delivered_distance": "distance", "rejected_at": "held_since"}
    quarantined_df = (
        store.read(FLIGHTS_QUARANTINE)
        .drop("reject_reason")
        .withColumnsRenamed(column_mapping)
    )
    routed_df = route_flights(
        quarantined_df, store.read(AIRPORTS), store.read(AIRLINES), col("held_since")
    )
    store.commit(
        Append(FLIGHTS, filter_routed_to(FLIGHTS, routed_df)),
        Replace(FLIGHTS_QUARANTINE, filter_routed_to(FLIGHTS_QUARANTINE, routed_df)),
    )


def with_release_dates(
    quarantined_df: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Add ``released_on``: the date a flight's last missing code arrived, or null if any is still missing.

    ``airports`` and ``airlines`` must include the ``known_from`` column added by ``with_known_from``.
    """
    airline_lookup = airlines.selectExpr(
        "iata AS airline", "iata AS airline_iata", "known_from"
    )
    joined_df = with_route_airports(
        quarantined_df, airports, "iata", "known_from", how="left"
    )
    joined_df = joined_df.join(broadcast_if_small(airline_lookup), "airline", "left")
    all_codes_matched = (
        isnotnull("origin_iata")
        & isnotnull("destination_iata")
        & isnotnull("airline_iata")
    )
    latest_known_from = greatest(
        "origin_known_from", "destination_known_from", "known_from"
    )
    return joined_df.select(
        *quarantined_df.columns,
        when(all_codes_matched, latest_known_from).alias("released_on")
    )
