"""Network analysis queries on the stored tables of a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.network import reach, structure
from skyledger.schemas import AIRPORTS, FLIGHTS
from skyledger.sources.dataset import read_table


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance of each airport in the flown network."""
    return structure.compute_airport_pagerank(read_table(spark, data_dir, FLIGHTS))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's network."""
    return structure.find_airline_components(read_table(spark, data_dir, FLIGHTS))


def aircraft_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sub-fleets of aircraft that are used interchangeably."""
    return structure.find_aircraft_pools(read_table(spark, data_dir, FLIGHTS))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports that are connected mostly to each other."""
    return structure.detect_airport_communities(read_table(spark, data_dir, FLIGHTS))


def fewest_legs_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs from each airline's hub to each airport it serves."""
    return reach.compute_min_legs_from_hubs(read_table(spark, data_dir, FLIGHTS))


def shortest_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path and great-circle distances for each connected pair of airports."""
    return reach.compute_shortest_distances(
        read_table(spark, data_dir, FLIGHTS), read_table(spark, data_dir, AIRPORTS)
    )


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival at each airport, starting from the busiest one on the first of each month."""
    return reach.compute_earliest_arrivals(read_table(spark, data_dir, FLIGHTS))
