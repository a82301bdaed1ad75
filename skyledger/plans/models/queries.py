"""Queries that fit and evaluate the models on the stored flights of a dataset directory."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.measures import is_delayed
from skyledger.plans.models.forecast import backtest_departures
from skyledger.plans.models.peer_groups import airport_peer_groups
from skyledger.plans.models.predictors import (
    ARRIVAL_DELAY,
    CANCELLATION,
    LATE_DEPARTURE,
    Predictor,
)
from skyledger.plans.models.regressions import (
    compute_adjusted_delays,
    estimate_missing_hours,
)
from skyledger.schemas import FLIGHT_KEY_COLUMNS, FLIGHTS
from skyledger.sources.dataset import read_table, open_working_store

logger = logging.getLogger(__name__)


def _backtest(spark: SparkSession, data_dir: str, predictor: Predictor) -> DataFrame:
    fitted_at = datetime.datetime.now(datetime.timezone.utc)
    model_path = f"{open_working_store(spark, data_dir).root}/models/{predictor.name}/{fitted_at:%Y%m%dT%H%M%S.%f}"
    logger.info("The fitted model goes to %s", model_path)
    return predictor.backtest(read_table(spark, data_dir, FLIGHTS), model_path)


def predict_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late departure probabilities for the last four weeks. Fits and saves a model on earlier flights."""
    scored = _backtest(spark, data_dir, LATE_DEPARTURE)
    return scored.select(
        *FLIGHT_KEY_COLUMNS,
        "departure_hour",
        is_delayed().alias("is_delayed"),
        "probability",
    )


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation probabilities for the last four weeks. Fits and saves a model on earlier flights."""
    scored = _backtest(spark, data_dir, CANCELLATION)
    return scored.select(
        *FLIGHT_KEY_COLUMNS, "departure_hour", "cancelled", "probability"
    )


def predict_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict arrival delays as of take-off for the last four weeks. Fits and saves a model on earlier flights."""
    scored = _backtest(spark, data_dir, ARRIVAL_DELAY)
    return scored.select(
        *FLIGHT_KEY_COLUMNS, "departure_delay", "arrival_delay", "predicted_delay"
    )


def estimate_missing_flight_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the flight time missing from each airline's total due to null departure or arrival hours."""
    return estimate_missing_hours(read_table(spark, data_dir, FLIGHTS))


def adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's mean departure delay, controlling for origin airport."""
    return compute_adjusted_delays(read_table(spark, data_dir, FLIGHTS))


def forecast_airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's actual departures for the last two weeks, with a forecast based on earlier data."""
    return backtest_departures(read_table(spark, data_dir, FLIGHTS))


def cluster_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into five peer groups by their delayed, cancelled and long-haul shares."""
    return airport_peer_groups(read_table(spark, data_dir, FLIGHTS))
