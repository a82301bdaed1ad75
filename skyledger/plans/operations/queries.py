"""Entry points that run the operations analyses on the stored tables of a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.operations import aircraft, airlines, airports, passengers, routes
from skyledger.schemas import AIRLINES, AIRPORTS, FLIGHTS
from skyledger.sources.dataset import read_table


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each aircraft's legs, with ground times and flags for missing legs."""
    return aircraft.turnarounds(read_table(spark, data_dir, FLIGHTS))


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly utilization and the longest idle period per aircraft."""
    return aircraft.compute_utilization(read_table(spark, data_dir, FLIGHTS))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs whose delay propagated to the aircraft's subsequent legs."""
    return aircraft.delay_chains(read_table(spark, data_dir, FLIGHTS))


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the possible flight connections per airline and airport."""
    return passengers.connections(read_table(spark, data_dir, FLIGHTS))


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a replacement flight for each cancelled flight."""
    return passengers.find_replacement_flights(read_table(spark, data_dir, FLIGHTS))


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by monthly disruption rate and include the previous month's rate."""
    return airlines.build_monthly_scorecard(
        read_table(spark, data_dir, FLIGHTS), read_table(spark, data_dir, AIRLINES)
    )


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's delay minutes by the five delay causes."""
    return airlines.summarize_delay_causes(read_table(spark, data_dir, FLIGHTS))


def disruption_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of disruption totals over airline, weekday, day part and long-haul flag."""
    return airlines.build_disruption_cube(read_table(spark, data_dir, FLIGHTS))


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's top five routes by total minutes of arrival delay."""
    return airlines.find_most_delayed_routes(read_table(spark, data_dir, FLIGHTS))


def cancellation_reasons_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations by reason for each airport and month."""
    return airports.count_cancellations_by_reason(read_table(spark, data_dir, FLIGHTS))


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact departure delay percentiles per airport."""
    return airports.compute_delay_percentiles(read_table(spark, data_dir, FLIGHTS))


def airport_rolling_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day cancellations per airport, including days with no flights."""
    return airports.compute_rolling_cancellations(read_table(spark, data_dir, FLIGHTS))


def airport_disruption_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more days on which most of an airport's departures were disrupted."""
    return airports.find_disruption_streaks(read_table(spark, data_dir, FLIGHTS))


def airport_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest hour per airport and month."""
    return airports.find_peak_hours(read_table(spark, data_dir, FLIGHTS))


def nearest_alternate_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest in-network diversion airports for each airline and airport."""
    return airports.find_nearest_alternates(
        read_table(spark, data_dir, FLIGHTS), read_table(spark, data_dir, AIRPORTS)
    )


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and punctuality per route, with origin and destination names."""
    return routes.compute_route_performance(
        read_table(spark, data_dir, FLIGHTS), read_table(spark, data_dir, AIRPORTS)
    )


def city_pair_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading airline and market concentration for each city pair."""
    return routes.compute_market_shares(
        read_table(spark, data_dir, FLIGHTS), read_table(spark, data_dir, AIRPORTS)
    )


def route_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that each airline opened or closed in each month."""
    return routes.detect_monthly_route_changes(read_table(spark, data_dir, FLIGHTS))
