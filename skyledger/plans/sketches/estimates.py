"""Approximate distinct counts, quantiles and frequent routes using Spark's built-in sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    inline,
    left,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    substr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from skyledger.functions.measures import is_completed, n_flights, totals
from skyledger.functions.schedule import flight_month
from skyledger.schemas import ROUTE_COLUMNS, Table

AIRCRAFT_SKETCHES = Table(
    "aircraft_sketches",
    {
        "origin_airport": "string",
        "flight_month": "date",
        "n_flights": "bigint",
        "sketch": "binary",
    },
)

# A sketch keeps the 2**12 smallest hashes: 32 KB, exact up to 4096 aircraft, 1.6% standard error above that.
_SKETCH_SIZE_LOG2 = 12
_MERGE_GROUPS = 256


def build_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Return the flight count and a theta sketch of tail numbers per origin and month."""
    # Sketches ignore empty strings, so add a prefix to count them like any other tail number.
    prefixed_tail_number = concat(lit("#"), "tail_number")
    sketch = theta_sketch_agg(prefixed_tail_number, _SKETCH_SIZE_LOG2).alias("sketch")
    return flights.groupBy("origin_airport", flight_month()).agg(n_flights(), sketch)


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``aircraft`` per origin and month, plus a rollup row per origin with a null month.

    ``sketches`` may contain several rows per origin and month, such as one from each load.
    """
    keys = ["origin_airport", "flight_month"]
    aircraft_count = theta_sketch_estimate(
        theta_union_agg("sketch", _SKETCH_SIZE_LOG2)
    ).alias("aircraft")
    return sketches.groupingSets([keys, keys[:1]], *keys).agg(
        *totals("n_flights"), aircraft_count
    )


def estimate_route_delay_quantiles(
    flights: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each route's p50, p90 and p99 arrival delay, with a relative rank error of at most ``rank_error``."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "arrival_delay", list(probabilities.values()), round(1 / rank_error)
    )
    return (
        flights.filter(is_completed())
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            n_flights(),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities))
        )
    )


def estimate_busiest_routes(
    flights: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return the routes with at least ``1 / inverse_support`` of all flights, with estimated flight counts.

    A frequent-items sketch with ``10 * inverse_support`` counters never undercounts, and overcounts by less
    than half that threshold. No qualifying route is missed, and none below half the threshold is returned.
    Each task builds one sketch, and they are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = 10 * inverse_support
    # Prefix the key with the origin's length so it can be split again, whatever characters the codes contain.
    route_key = concat(
        length("origin_airport").cast("string"), lit(":"), *ROUTE_COLUMNS
    )
    routes = flights.dropna(subset=list(ROUTE_COLUMNS)).select(
        route_key.alias("route"), spark_partition_id().alias("task")
    )
    partial_sketches = routes.groupBy(col("task") % _MERGE_GROUPS).agg(
        n_flights(),
        call_function("approx_top_k_accumulate", "route", lit(max_items_tracked)).alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail with no sketch to merge.
    merged = partial_sketches.groupBy(lit(True)).agg(
        *totals("n_flights"),
        call_function("approx_top_k_combine", "sketch", lit(max_items_tracked)).alias(
            "sketch"
        )
    )
    top_k = call_function("approx_top_k_estimate", "sketch", lit(2 * inverse_support))
    busiest = merged.select("n_flights", inline(top_k)).filter(
        col("count") * inverse_support >= col("n_flights")
    )
    key_parts = split("item", ":", 2)
    origin_length = key_parts[0].cast("int")
    codes = key_parts[1]
    return busiest.select(
        left(codes, origin_length).alias("origin_airport"),
        substr(codes, origin_length + 1).alias("destination_airport"),
        col("count").alias("estimated_flights"),
    )
