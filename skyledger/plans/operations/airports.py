"""Airport performance metrics.

The data is heavily skewed towards one hub, so no window here runs over individual flights. Windows run
over an airport's distinct days or delay values, whose cardinality doesn't grow with its traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    stack,
    struct,
    trunc,
    try_divide,
    unix_date,
    zeroifnull,
)

from skyledger.functions.measures import (
    is_completed,
    is_disrupted,
    is_operated,
    n_flights,
    totals,
)
from skyledger.functions.schedule import (
    arrival_clock,
    clock_date,
    clock_time,
    departure_clock,
    flight_month,
    has_valid_hours,
)
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.operators.quantiles import percentile_position, values_at
from skyledger.operators.windows import fill_missing_dates
from skyledger.schemas import ROUTE_COLUMNS

CANCELLATION_REASONS = ("A", "B", "C", "D")


def count_cancellations_by_reason(flights: DataFrame) -> DataFrame:
    """Count departures and cancellations per airport and month, with one column per cancellation reason."""
    cancelled = col("cancelled")
    reason = col("cancellation_reason")
    reason_conditions = {code.lower(): reason == code for code in CANCELLATION_REASONS}
    reason_conditions |= {
        "missing": reason.isNull(),
        "other": ~reason.isin(*CANCELLATION_REASONS),
    }
    return flights.groupBy("origin_airport", flight_month()).agg(
        n_flights(),
        count_if(cancelled).alias("cancelled"),
        *(
            count_if(cancelled & condition).alias(f"reason_{label}")
            for label, condition in reason_conditions.items()
        ),
    )


def compute_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum departure delay per airport."""
    histogram = (
        flights.filter(is_operated())
        .groupBy("origin_airport", "departure_delay")
        .count()
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max_delay": 100}
    positions = {
        name: percentile_position(percentile)
        for name, percentile in percentiles.items()
    }
    percentile_values = values_at(
        histogram, ["origin_airport"], "departure_delay", positions
    )
    return percentile_values.withColumnRenamed("count", "n_flights")


def compute_rolling_cancellations(flights: DataFrame) -> DataFrame:
    """Compute daily and rolling seven-day cancellations per airport, filling gaps in its date range."""
    daily = flights.groupBy("origin_airport", "flight_date").agg(
        n_flights(), count_if("cancelled").alias("cancelled")
    )
    window_7d = (
        Window.partitionBy("origin_airport").orderBy("flight_date").rowsBetween(-6, 0)
    )
    rolling_totals = fill_missing_dates(
        daily, "origin_airport", "flight_date", ["n_flights", "cancelled"]
    ).withColumns(
        {
            "flights_7d": F.sum("n_flights").over(window_7d),
            "cancelled_7d": F.sum("cancelled").over(window_7d),
        }
    )
    return rolling_totals.withColumn(
        "percent_7d", zeroifnull(try_divide(col("cancelled_7d") * 100, "flights_7d"))
    )


def find_disruption_streaks(flights: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive days on which more than half of an airport's departures were disrupted."""
    daily = flights.groupBy("origin_airport", "flight_date").agg(
        n_flights(), count_if(is_disrupted()).alias("disrupted")
    )
    disrupted_days = daily.filter(col("disrupted") * 2 > col("n_flights"))
    # Gaps and islands: date minus row number is constant within a streak and differs between streaks.
    airport_window = Window.partitionBy("origin_airport").orderBy("flight_date")
    streak_id = unix_date("flight_date") - row_number().over(airport_window)
    streaks = (
        disrupted_days.withColumn("streak", streak_id)
        .groupBy("origin_airport", "streak")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            *totals("n_flights", "disrupted"),
        )
    )
    return streaks.filter(col("day_count") >= min_days).drop("streak")


def find_peak_hours(flights: DataFrame) -> DataFrame:
    """Find the hour with the most take-offs and landings per airport and month, taking the earliest on a tie."""
    stacked_endpoints = stack(
        lit(2),
        *(col("origin_airport"), departure_clock(), lit(True)),
        *(col("destination_airport"), arrival_clock(), lit(False)),
    )
    movements = flights.filter(is_completed() & has_valid_hours()).select(
        stacked_endpoints.alias("airport", "hour", "is_departure")
    )
    hourly = movements.groupBy("airport", "hour").agg(
        count("*").alias("movements"), count_if("is_departure").alias("departures")
    )
    monthly = hourly.groupBy(
        "airport", trunc(clock_date(col("hour")), "month").alias("movement_month")
    ).agg(
        F.min(struct(-col("movements"), "hour", "movements", "departures")).alias(
            "peak"
        ),
        F.sum("movements").alias("month_movements"),
    )
    return monthly.select(
        "airport",
        "movement_month",
        clock_time(col("peak.hour")).alias("peak_hour"),
        "peak.departures",
        (col("peak.movements") - col("peak.departures")).alias("arrivals"),
        "month_movements",
    )


def find_nearest_alternates(
    flights: DataFrame, airports: DataFrame, limit: int = 3
) -> DataFrame:
    """For each airport in an airline's network, find the ``limit`` nearest other airports in that network."""
    served_airports = (
        flights.filter(is_operated())
        .select("airline", explode(array(*ROUTE_COLUMNS)).alias("airport"))
        .distinct()
    )
    coordinates = broadcast_if_small(
        airports.selectExpr("iata AS airport", "latitude", "longitude")
    )
    nearest = nearest_neighbours(
        served_airports.join(coordinates, "airport"), "airline", "airport", limit
    )
    return nearest.withColumnsRenamed(
        {"rank": "alternate_rank", "neighbour": "alternate"}
    )
