"""Turnarounds, utilization and delay propagation per aircraft, keyed by tail number.

A placeholder tail number can cause heavy data skew. Any aircraft with more than ``hot_rows`` flights
is therefore split into buckets that are sorted independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    btrim,
    col,
    count,
    expr,
    floor,
    isnotnull,
    length,
    lit,
    split,
    struct,
    when,
)

from skyledger.functions.conditions import is_true
from skyledger.functions.measures import is_operated, n_flights, total
from skyledger.functions.schedule import (
    arrival_clock,
    clock_time,
    departure_clock,
    flight_hours,
    flight_month,
    has_valid_hours,
)
from skyledger.operators.windows import (
    SKEW_THRESHOLD_ROWS,
    apply_with_skew_handling,
    add_running_aggregates,
)
from skyledger.schemas import ROUTE_COLUMNS

_AIRCRAFT_DAY_KEYS = ["tail_number", "flight_date"]
_LEG_ORDER_COLUMNS = ["departure_hour", "flight_number", "origin_airport"]
_FLIGHT_NUMBERS_PER_BUCKET = 256


def turnarounds(flights: DataFrame, hot_rows: int = SKEW_THRESHOLD_ROWS) -> DataFrame:
    """Sequence each aircraft's distinct legs and compute the ground hours before each.

    ``is_break`` flags a leg whose origin differs from the previous destination, indicating a missing leg.
    """
    valid_flights = flights.filter(is_operated() & has_valid_hours())
    legs = valid_flights.select(
        "tail_number",
        departure_clock().alias("departs"),
        arrival_clock().alias("arrives"),
        *ROUTE_COLUMNS,
    )
    return apply_with_skew_handling(
        legs, ["tail_number"], _with_previous_leg, col("departs"), hot_rows
    ).select(
        "tail_number",
        (col("earlier_legs") + 1).alias("leg_no"),
        clock_time(col("departs")).alias("departs_at"),
        clock_time(col("arrives")).alias("arrives_at"),
        *ROUTE_COLUMNS,
        (col("departs") - col("landed")).alias("ground_hours"),
        (col("origin_airport") != col("landed_at")).alias("is_break"),
    )


def _with_previous_leg(legs: DataFrame, split_by: Column | None) -> DataFrame:
    return add_running_aggregates(
        legs.distinct(),
        ["tail_number"],
        ["departs", "arrives", *ROUTE_COLUMNS],
        sums={"earlier_legs": lit(1)},
        latest={"landed": col("arrives"), "landed_at": col("destination_airport")},
        split_by=split_by,
    )


def compute_utilization(flights: DataFrame) -> DataFrame:
    """Compute flight count, active days, flight hours and longest idle period per aircraft and month.

    Active days are encoded as a bitmask so that a single aggregation is enough. Idle periods are the
    runs of zeros between set bits.
    """
    monthly = (
        flights.filter(is_operated())
        .groupBy("tail_number", flight_month())
        .agg(
            n_flights(),
            bit_or(expr("shiftleft(1L, day(flight_date))")).alias("days"),
            total(when(has_valid_hours(), flight_hours())).alias("flight_hours"),
        )
    )
    active_days = bit_count("days").cast("bigint")
    idle_periods = split(btrim(F.bin("days"), lit("0")), "1")
    return monthly.select(
        "tail_number",
        "flight_month",
        "n_flights",
        active_days.alias("active_days"),
        "flight_hours",
        (col("flight_hours") / active_days).alias("hours_per_active_day"),
        length(array_max(idle_periods)).alias("longest_idle_days"),
    )


def delay_chains(flights: DataFrame, hot_rows: int = SKEW_THRESHOLD_ROWS) -> DataFrame:
    """Find the root leg of each late-aircraft delay chain, with its downstream leg count and delay minutes.

    Within an aircraft's day, a leg inherits delay if it reports a late-aircraft delay and the previous
    leg arrived late. Every other leg is a candidate root.
    """
    operated_flights = flights.filter(is_operated() & isnotnull("departure_hour"))
    legs = operated_flights.select(
        *_AIRCRAFT_DAY_KEYS, *_LEG_ORDER_COLUMNS, "arrival_delay", "late_aircraft_delay"
    )
    bucket_key = struct(
        "departure_hour", floor(col("flight_number") / _FLIGHT_NUMBERS_PER_BUCKET)
    )
    return apply_with_skew_handling(
        legs, _AIRCRAFT_DAY_KEYS, _find_delay_chains, bucket_key, hot_rows
    )


def _find_delay_chains(rows: DataFrame, split_by: Column | None) -> DataFrame:
    def with_previous_values(df: DataFrame, **values: Column) -> DataFrame:
        return add_running_aggregates(
            df, _AIRCRAFT_DAY_KEYS, _LEG_ORDER_COLUMNS, latest=values, split_by=split_by
        )

    legs = rows.groupBy(*_AIRCRAFT_DAY_KEYS, *_LEG_ORDER_COLUMNS).agg(
        F.max("arrival_delay").alias("arrival_delay"),
        F.max("late_aircraft_delay").alias("inherited"),
    )
    inherits_delay = is_true((col("inherited") > 0) & (col("delay_before") > 0))
    candidate_root = when(
        ~inherits_delay,
        struct(*_LEG_ORDER_COLUMNS, col("arrival_delay").alias("root_delay")),
    )
    affected_legs = with_previous_values(
        with_previous_values(legs, delay_before=col("arrival_delay")),
        root=candidate_root,
    ).filter(inherits_delay)
    chains = affected_legs.groupBy(*_AIRCRAFT_DAY_KEYS, "root").agg(
        count("*").alias("legs_affected"), F.sum("inherited").alias("knock_on_minutes")
    )
    return chains.select(
        *_AIRCRAFT_DAY_KEYS, "root.*", "legs_affected", "knock_on_minutes"
    )
