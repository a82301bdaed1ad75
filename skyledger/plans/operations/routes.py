"""Route performance, market share and route changes. Airports are joined only after flights are aggregated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lead,
    least,
    min_by,
    struct,
    when,
)

from skyledger.functions.measures import is_completed, is_operated, n_flights
from skyledger.functions.schedule import flight_month
from skyledger.operators.joins import with_route_airports
from skyledger.schemas import ROUTE_COLUMNS


def compute_route_performance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute traffic and punctuality per route. ``average_recovery`` is the delay minutes made up in flight."""
    recovery = col("departure_delay").cast("bigint") - col("arrival_delay")
    routes = flights.groupBy(*ROUTE_COLUMNS).agg(
        n_flights(),
        count_distinct("airline").alias("n_airlines"),
        count_if("cancelled").alias("cancelled"),
        count_if("diverted").alias("diverted"),
        avg(when(is_completed(), col("arrival_delay"))).alias("average_arrival_delay"),
        avg(when(is_completed(), recovery)).alias("average_recovery"),
    )
    airport_cols = (
        "origin_name",
        "origin_city",
        "destination_name",
        "destination_city",
    )
    return with_route_airports(routes, airports, "name", "city").select(
        *ROUTE_COLUMNS, *airport_cols, *routes.columns[2:]
    )


def compute_market_shares(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the leading airline and Herfindahl-Hirschman index (1 is a monopoly) for each city pair."""
    routes = flights.filter(is_operated()).groupBy("airline", *ROUTE_COLUMNS).count()
    city_cols = ("origin_city", "destination_city")
    per_airline = (
        with_route_airports(routes, airports, "city")
        .groupBy(
            least(*city_cols).alias("city_a"),
            greatest(*city_cols).alias("city_b"),
            "airline",
        )
        .agg(F.sum("count").alias("flown"))
    )
    market_total = F.sum("flown")
    return per_airline.groupBy("city_a", "city_b").agg(
        market_total.alias("n_flights"),
        count("*").alias("n_airlines"),
        min_by("airline", struct(-col("flown"), "airline")).alias("leader"),
        (F.max("flown") / market_total).alias("leader_share"),
        (F.sum(F.pow("flown", 2)) / F.pow(market_total, 2)).alias("concentration"),
    )


def detect_monthly_route_changes(flights: DataFrame) -> DataFrame:
    """Find the routes that each airline ``opened`` or ``closed`` month over month.

    Excludes openings in the first month of the data and closures after the last.
    """
    route_keys = ("airline", *ROUTE_COLUMNS)
    monthly = (
        flights.filter(is_operated())
        .groupBy(*route_keys, flight_month())
        .agg(n_flights())
    )
    route_window = Window.partitionBy(*route_keys).orderBy("flight_month")

    def is_month_missing(offset: int) -> Column:
        return (
            ~lead("flight_month", offset)
            .over(route_window)
            .eqNullSafe(add_months("flight_month", offset))
        )

    opened_month = when(is_month_missing(-1), col("flight_month"))
    closed_month = when(is_month_missing(1), add_months("flight_month", 1))
    transitions = monthly.withColumns({"opened": opened_month, "closed": closed_month})
    changes = transitions.unpivot(
        [*route_keys, "n_flights"], ["opened", "closed"], "route_change", "flight_month"
    )
    min_date, max_date = (
        flights.agg(agg_func("flight_date")).scalar() for agg_func in (F.min, F.max)
    )
    changes_in_range = changes.filter(
        (col("flight_month") > min_date) & (col("flight_month") <= max_date)
    )
    return changes_in_range.select(
        *route_keys, "flight_month", "route_change", "n_flights"
    )
