"""Normalize stored distances to kilometres.

Sources report miles or kilometres without specifying the unit, and loads impute missing distances in kilometres.
The same long-haul threshold applies to all of them, so flights on one route can differ in ``is_long_haul``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, try_divide, when

from skyledger.functions.geo import UNITS_PER_KM, great_circle, is_long_haul, unit_of
from skyledger.operators.joins import (
    DESTINATION,
    ORIGIN,
    broadcast_if_small,
    with_route_airports,
)
from skyledger.schemas import AIRPORTS, FLIGHTS, ROUTE_COLUMNS
from skyledger.scratch import materialize
from skyledger.sources.store import Replace, Store


def convert_miles(store: Store) -> DataFrame:
    """Convert to km every distance that matches its route's length in miles, and recompute ``is_long_haul``.

    Returns ``n_flights``, ``converted`` and ``newly_long_haul`` counts per airline. The conversion is
    idempotent, because a converted distance is no longer detected as miles.
    """
    routes = store.read(FLIGHTS).select(*ROUTE_COLUMNS).distinct()
    routes_with_coords = with_route_airports(
        routes, store.read(AIRPORTS), "latitude", "longitude"
    )
    route_km = great_circle(ORIGIN, DESTINATION).cast("double").alias("route_km")
    route_distances = broadcast_if_small(
        materialize(routes_with_coords.select(*ROUTE_COLUMNS, route_km))
    )

    def with_km(flights: DataFrame) -> DataFrame:
        distance = col("distance").cast("double")
        in_miles = unit_of(try_divide(distance, "route_km")) == "miles"
        converted = when(
            in_miles,
            (distance / UNITS_PER_KM["miles"]).cast(FLIGHTS.columns["distance"]),
        )
        return flights.join(route_distances, list(ROUTE_COLUMNS), "left").withColumn(
            "km", converted
        )

    before = with_km(store.read(FLIGHTS))
    months = store.months_touched(FLIGHTS, before.dropna(subset="km"))
    is_long_haul_in_km = is_long_haul(col("km"))
    column_updates = {
        "distance": coalesce("km", "distance"),
        "is_long_haul": coalesce(is_long_haul_in_km, "is_long_haul"),
    }
    store.commit(
        Replace(
            FLIGHTS,
            with_km(store.read(FLIGHTS, months)).withColumns(column_updates),
            months,
        )
    )
    return before.groupBy("airline").agg(
        count("*").alias("n_flights"),
        count("km").alias("converted"),
        count_if(is_long_haul_in_km & ~col("is_long_haul")).alias("newly_long_haul"),
    )
