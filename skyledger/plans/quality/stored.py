"""Audits of stored flights for data quality issues that constraints do not catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dayofweek,
    floor,
    isnotnull,
    lit,
    log,
    try_divide,
)

from skyledger.functions.conditions import any_of
from skyledger.functions.geo import great_circle, unit_of
from skyledger.functions.measures import n_flights
from skyledger.functions.schedule import is_valid_hour
from skyledger.operators.joins import DESTINATION, ORIGIN, with_route_airports
from skyledger.operators.quantiles import percentile_position, values_at
from skyledger.schemas import CAUSE_COLUMNS, HOUR_COLUMNS, ROUTE_COLUMNS
from skyledger.scratch import materialize


def count_inconsistencies(flights: DataFrame) -> DataFrame:
    """Count the flights that fail each consistency check, per airline."""
    is_cancelled = col("cancelled")
    has_reason = isnotnull("cancellation_reason")
    cause_delays = [col(name).cast("bigint") for name in CAUSE_COLUMNS]
    has_cause_delay = any_of(minutes != 0 for minutes in cause_delays)
    checks = {
        "wrong_weekday": col("day_of_week") != dayofweek("flight_date") - 1,
        "cancelled_without_reason": is_cancelled & ~has_reason,
        "reason_without_cancellation": ~is_cancelled & has_reason,
        "cancelled_and_diverted": is_cancelled & col("diverted"),
        "causes_mismatch": has_cause_delay
        & (sum(cause_delays) != col("arrival_delay")),
        "bad_hours": any_of(~is_valid_hour(col(name)) for name in HOUR_COLUMNS),
        "bad_distance": col("distance") <= 0,
    }
    return flights.groupBy("airline").agg(
        n_flights(), *(count_if(cond).alias(name) for name, cond in checks.items())
    )


def infer_distance_units(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Infer whether each airline reports km or miles from the ratio of reported distance to great-circle km.

    Uses the exact median ratio, which is robust to imputed and mistyped distances.
    """
    distance_counts = (
        flights.filter(col("distance") > 0)
        .groupBy("airline", *ROUTE_COLUMNS, "distance")
        .count()
    )
    with_coordinates = with_route_airports(
        distance_counts, airports, "latitude", "longitude"
    )
    ratio = try_divide(
        col("distance").cast("double"), great_circle(ORIGIN, DESTINATION).cast("double")
    )
    histogram = with_coordinates.groupBy("airline", ratio.alias("ratio")).agg(
        F.sum("count").alias("count")
    )

    median_position = percentile_position(50)
    positions = {
        "min_ratio": lambda n: lit(1),
        "lower_middle": median_position,
        "upper_middle": lambda n: median_position(n + 1),
        "max_ratio": lambda n: n,
    }
    # Every distance may be distinct, so rank each airline's ratios in buckets 0.1% wide.
    bucket = floor(log("ratio") * 1000)
    ratio_stats = values_at(
        materialize(histogram).dropna(),
        ["airline"],
        "ratio",
        positions,
        split_by=bucket,
    )

    median = (col("lower_middle") + col("upper_middle")) / 2
    return ratio_stats.select(
        "airline",
        col("count").alias("n_flights"),
        "min_ratio",
        median.alias("median_ratio"),
        "max_ratio",
        unit_of(median).alias("unit"),
    )
