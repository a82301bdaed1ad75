"""Running metrics per airline, airport and aircraft.

Each job takes a stream of raw flights. Streaming aggregations partially aggregate in every
task before the shuffle, so a skewed airport or tail number sends only a few rows to the state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, struct
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.measures import (
    is_disrupted,
    is_operated,
    n_flights,
    rounded_percent,
)
from skyledger.functions.schedule import clock_time, departure_clock
from skyledger.operators.cleaning import clean
from skyledger.operators.joins import with_airline_names
from skyledger.schemas import AIRLINES, Table
from skyledger.sources.store import Store
from skyledger.streaming.sinks import build_upsert_writer

AIRLINE_DELAY = Table(
    "airline_delay",
    {"airline": "string", "n_flights": "bigint", "average_delay": "double"},
)
DAILY_CANCELLATIONS = Table(
    "daily_cancellations",
    {
        "origin_airport": "string",
        "flight_date": "date",
        "n_flights": "bigint",
        "cancelled": "bigint",
        "percent_of_cancelled": "double",
    },
    monthly_by="flight_date",
)
DISRUPTION_WINDOWS = Table(
    "disruption_windows",
    {
        "origin_airport": "string",
        "window_start": "timestamp_ntz",
        "n_flights": "bigint",
        "disrupted": "bigint",
        "is_alert": "boolean",
    },
    monthly_by="window_start",
)
AIRCRAFT_POSITIONS = Table(
    "aircraft_positions",
    {
        "tail_number": "string",
        "n_flights": "bigint",
        "last_departure": "timestamp_ntz",
        "last_airport": "string",
        "airline": "string",
    },
)

# Minimum number of departures in a window required to raise an alert.
ALERT_MIN_FLIGHTS = 3


def clean_with_event_time(delivered: DataFrame) -> DataFrame:
    """Clean flights, drop those without a valid date, and add the departure clock hour as ``departs``."""
    return (
        clean(delivered)
        .dropna(subset="flight_date")
        .withColumn("departs", departure_clock())
    )


def track_airline_delay(delivered: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the flight count and mean departure delay per airline code into ``airline_delay``."""
    delays_df = (
        clean(delivered)
        .groupBy("airline")
        .agg(n_flights(), avg("departure_delay").alias("average_delay"))
    )
    return build_upsert_writer(delays_df, store, AIRLINE_DELAY, ["airline"])


def read_airline_delay(store: Store) -> DataFrame:
    """Read delay metrics for the stored airlines. An airline added later appears with its full history."""
    enriched_df = with_airline_names(store.read(AIRLINE_DELAY), store.read(AIRLINES))
    return enriched_df.selectExpr(
        "airline AS iata", "name", "n_flights", "average_delay"
    )


def track_daily_cancellations(delivered: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each airport's daily cancellation rate into ``daily_cancellations``. Late data updates past days."""
    keys = ["origin_airport", "flight_date"]
    daily_df = (
        clean_with_event_time(delivered)
        .groupBy(*keys)
        .agg(n_flights(), count_if("cancelled").alias("cancelled"))
    )
    cancelled_pct = rounded_percent(col("cancelled"), col("n_flights"))
    return build_upsert_writer(
        daily_df.withColumn("percent_of_cancelled", cancelled_pct),
        store,
        DAILY_CANCELLATIONS,
        keys,
    )


def track_disruptions(delivered: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert per-airport counts over six-hour windows, sliding every three hours, into ``disruption_windows``.

    A window is flagged as an alert if more than half of its departures are delayed or cancelled.
    """
    window = F.window(clock_time(col("departs")), "6 hours", "3 hours")
    counts_df = (
        clean_with_event_time(delivered)
        .groupBy("origin_airport", window)
        .agg(n_flights(), count_if(is_disrupted()).alias("disrupted"))
    )
    is_alert = (col("n_flights") >= ALERT_MIN_FLIGHTS) & (
        col("disrupted") * 2 > col("n_flights")
    )
    windows_df = counts_df.withColumns(
        {"window_start": col("window.start"), "is_alert": is_alert}
    ).drop("window")
    return build_upsert_writer(
        windows_df, store, DISRUPTION_WINDOWS, ["origin_airport", "window_start"]
    )


def track_positions(delivered: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each aircraft's latest departure and destination into ``aircraft_positions``."""
    operated_df = clean_with_event_time(delivered).filter(is_operated())
    latest_flight = F.max(struct("departs", "destination_airport", "airline")).alias(
        "latest"
    )
    positions_df = (
        operated_df.groupBy("tail_number")
        .agg(n_flights(), latest_flight)
        .select(
            "tail_number",
            "n_flights",
            clock_time(col("latest.departs")).alias("last_departure"),
            col("latest.destination_airport").alias("last_airport"),
            "latest.airline",
        )
    )
    return build_upsert_writer(positions_df, store, AIRCRAFT_POSITIONS, ["tail_number"])
