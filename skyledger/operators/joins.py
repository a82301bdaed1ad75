"""Lookup joins that broadcast the lookup table only when it is known to be small enough."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from skyledger.functions.geo import Point

BROADCAST_LIMIT_BYTES = 10 * 2**20

ORIGIN: Point = ("origin_latitude", "origin_longitude")
DESTINATION: Point = ("destination_latitude", "destination_longitude")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, or a very large value if unknown. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its estimated size is at most ``limit_bytes``.

    Otherwise it is returned unchanged, and the join falls back to a shuffle join in which adaptive
    query execution splits skewed partitions.
    """
    return broadcast(lookup) if estimated_bytes(lookup) <= limit_bytes else lookup


def with_route_airports(
    df: DataFrame, airports: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given airport columns for both route endpoints, as ``origin_*`` and ``destination_*``."""
    airports = broadcast_if_small(airports)
    for prefix in ("origin", "destination"):
        lookup = airports.selectExpr(
            f"iata AS {prefix}_airport",
            *(f"{name} AS {prefix}_{name}" for name in columns),
        )
        df = df.join(lookup, f"{prefix}_airport", how)
    return df


def with_airline_names(
    df: DataFrame, airlines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``name`` of each row's ``airline``. ``airlines`` must be unique by IATA code."""
    return df.join(
        broadcast_if_small(airlines.selectExpr("iata AS airline", "name")),
        "airline",
        how,
    )
