"""Run each streaming job over all available data in a dataset directory and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skyledger.schemas import AIRLINES, AIRPORTS, FILE_LOG, FLIGHTS, RAW_FLIGHTS, Table
from skyledger.sources.dataset import (
    get_load_date,
    stream_table,
    create_landing_folder,
    open_working_store,
)
from skyledger.sources.store import Store
from skyledger.streaming import monitors, records, sessions
from skyledger.streaming.landing import stream_incoming_flights
from skyledger.streaming.sinks import run_available_now

StreamingJob = Callable[[DataFrame, Store], DataStreamWriter]


def _run_streaming_job(
    spark: SparkSession, data_dir: str, job: StreamingJob, *tables: Table
) -> Store:
    store = open_working_store(spark, data_dir, *tables)
    run_available_now(job(stream_table(spark, data_dir, RAW_FLIGHTS), store))
    return store


def stream_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean departure delay for each stored airline."""
    return monitors.read_airline_delay(
        _run_streaming_job(spark, data_dir, monitors.track_airline_delay, AIRLINES)
    )


def stream_daily_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cancellation rate per origin airport, including late-arriving records."""
    return _run_streaming_job(spark, data_dir, monitors.track_daily_cancellations).read(
        monitors.DAILY_CANCELLATIONS
    )


def stream_disruption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's six-hour sliding windows, flagged where most departures were disrupted."""
    return _run_streaming_job(spark, data_dir, monitors.track_disruptions).read(
        monitors.DISRUPTION_WINDOWS
    )


def stream_aircraft_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's latest destination, even if records arrive out of order."""
    return _run_streaming_job(spark, data_dir, monitors.track_positions).read(
        monitors.AIRCRAFT_POSITIONS
    )


def stream_dedupe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned flights, deduplicated across all deliveries."""
    return _run_streaming_job(spark, data_dir, records.pass_on_once).read(
        records.DISTINCT_FLIGHTS
    )


def stream_latest_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each flight after applying all corrections."""
    return _run_streaming_job(spark, data_dir, records.track_status).read(
        records.FLIGHT_STATUS
    )


def stream_aircraft_duty_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's duty sessions, split at gaps of more than six hours between departures."""
    return _run_streaming_job(spark, data_dir, sessions.track_duty_sessions).read(
        sessions.DUTY_SESSIONS
    )
