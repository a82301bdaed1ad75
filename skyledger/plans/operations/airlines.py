"""Airline performance metrics. Every function first reduces the flights to a small aggregate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    lit,
    rank,
    struct,
    try_divide,
    when,
)

from skyledger.functions.measures import is_disrupted, is_operated, n_flights, totals
from skyledger.functions.schedule import day_part, flight_month
from skyledger.operators.joins import with_airline_names
from skyledger.operators.windows import top_n_per_group
from skyledger.schemas import CAUSE_COLUMNS, DELAY_CAUSES, ROUTE_COLUMNS


def _sum_positive_delays(delay: str) -> Column:
    return F.sum(greatest(delay, lit(0)))


def build_monthly_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Summarize disruptions per airline and month, with the monthly rank and the previous month's rate."""
    monthly = flights.groupBy("airline", flight_month()).agg(
        n_flights(),
        count_if("cancelled").alias("cancelled"),
        count_if("diverted").alias("diverted"),
        count_if(is_disrupted()).alias("disrupted"),
        (count_if(is_disrupted()) / count("*")).alias("disruption_rate"),
        avg("departure_delay").alias("average_delay"),
    )
    airline_window = Window.partitionBy("airline").orderBy("flight_month")
    is_consecutive_month = lag("flight_month").over(airline_window) == add_months(
        "flight_month", -1
    )
    return with_airline_names(monthly, airlines, how="left").select(
        "airline",
        "flight_month",
        "name",
        *monthly.columns[2:],
        rank()
        .over(Window.partitionBy("flight_month").orderBy("disruption_rate"))
        .alias("month_rank"),
        when(is_consecutive_month, lag("disruption_rate").over(airline_window)).alias(
            "previous_rate"
        ),
    )


def summarize_delay_causes(flights: DataFrame) -> DataFrame:
    """Aggregate each airline's delay minutes and delayed flights by cause, with each cause's share of minutes."""
    cause_structs = (
        struct(
            lit(cause).alias("cause"),
            _sum_positive_delays(column).alias("delay_minutes"),
            count_if(col(column) > 0).alias("flights_affected"),
        )
        for cause, column in zip(DELAY_CAUSES, CAUSE_COLUMNS)
    )
    per_airline = flights.groupBy("airline").agg(
        array(*cause_structs).alias("causes"),
        sum(map(_sum_positive_delays, CAUSE_COLUMNS)).alias("all_minutes"),
    )
    per_cause = per_airline.select("airline", "all_minutes", inline("causes"))
    return per_cause.withColumn(
        "minutes_share", try_divide("delay_minutes", "all_minutes")
    ).drop("all_minutes")


def build_disruption_cube(flights: DataFrame) -> DataFrame:
    """Build a cube of disruption metrics over airline, weekday, day part and long-haul flag.

    ``rolled_up`` is the grouping ID, with airline as the most significant bit. Flights are pre-aggregated
    to the finest grain, so only those aggregates are expanded into the sixteen grouping sets.
    """
    dimensions = ("airline", "day_of_week", "day_part", "is_long_haul")
    count_cols = ("n_flights", "cancelled", "disrupted")
    pre_aggregated = (
        flights.withColumn("day_part", day_part(col("departure_hour")))
        .groupBy(*dimensions)
        .agg(
            n_flights(),
            count_if("cancelled").alias("cancelled"),
            count_if(is_disrupted()).alias("disrupted"),
            F.sum("departure_delay").alias("delay_minutes"),
        )
    )
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id, *totals(*count_cols, "delay_minutes")
    )
    return cube.selectExpr(
        "rolled_up",
        *dimensions,
        *count_cols,
        "delay_minutes / n_flights AS average_delay",
    )


def find_most_delayed_routes(flights: DataFrame, limit: int = 5) -> DataFrame:
    """Return each airline's top ``limit`` routes by total minutes of arrival delay."""
    routes = (
        flights.filter(is_operated())
        .groupBy("airline", *ROUTE_COLUMNS)
        .agg(n_flights(), _sum_positive_delays("arrival_delay").alias("delay_minutes"))
    )
    most_delayed = top_n_per_group(
        routes,
        ["airline"],
        [desc("delay_minutes"), *ROUTE_COLUMNS],
        limit,
        "route_rank",
    )
    return most_delayed.select(
        "airline", "route_rank", *ROUTE_COLUMNS, "n_flights", "delay_minutes"
    )
