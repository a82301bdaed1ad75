"""Entry points that run the standard reports on a dataset folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from skyledger.operators.cleaning import clean
from skyledger.plans.reports.batch import (
    rank_airlines_by_delay,
    rank_airports_by_cancellations,
    rank_day_parts_by_disruptions,
)
from skyledger.plans.reports.flight_time import (
    FLIGHT_TIME_CHART,
    write_flight_time_chart,
)
from skyledger.schemas import AIRLINES, FLIGHTS, RAW_AIRLINES, RAW_AIRPORTS, RAW_FLIGHTS
from skyledger.sources.dataset import read_table, open_working_store

logger = logging.getLogger(__name__)


def most_delayed_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five airlines in the raw batch with the highest mean departure delay."""
    flights = clean(read_table(spark, data_dir, RAW_FLIGHTS))
    return rank_airlines_by_delay(flights, read_table(spark, data_dir, RAW_AIRLINES))


def cancelled_pct_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of cancelled departures for every airport in the raw batch, or 0 if it had none."""
    flights = clean(read_table(spark, data_dir, RAW_FLIGHTS))
    return rank_airports_by_cancellations(
        flights, read_table(spark, data_dir, RAW_AIRPORTS)
    )


def disruptions_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed or cancelled flights in the raw batch by time of day."""
    return rank_day_parts_by_disruptions(
        clean(read_table(spark, data_dir, RAW_FLIGHTS))
    )


def airline_flight_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flight-hours chart data, log its location and return it sorted by total hours, descending."""
    store = open_working_store(spark, data_dir, FLIGHTS, AIRLINES)
    output_dir = write_flight_time_chart(store)
    logger.info("The chart data is in %s", output_dir)
    return (
        store.read(FLIGHT_TIME_CHART)
        .drop("n_flights")
        .orderBy(desc_nulls_last("summary_time"))
    )
