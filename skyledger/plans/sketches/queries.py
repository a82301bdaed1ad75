"""Entry points that run the sketch-based estimates on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.sketches import estimates
from skyledger.schemas import FLIGHTS, RAW_FLIGHTS
from skyledger.sources.dataset import read_table, open_working_store


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly aircraft sketches per origin airport and estimate distinct aircraft from the sketches alone."""
    sketches = estimates.build_aircraft_sketches(read_table(spark, data_dir, FLIGHTS))
    return estimates.estimate_distinct_aircraft(
        open_working_store(spark, data_dir).replace(
            estimates.AIRCRAFT_SKETCHES, sketches
        )
    )


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay of every route."""
    return estimates.estimate_route_delay_quantiles(
        read_table(spark, data_dir, FLIGHTS)
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes with at least 0.1% of all raw flights, using fixed memory."""
    return estimates.estimate_busiest_routes(read_table(spark, data_dir, RAW_FLIGHTS))
