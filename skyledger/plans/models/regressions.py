"""Least-squares regressions that report their fitted coefficients."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    regr_intercept,
    regr_slope,
    when,
)

from skyledger.functions.measures import is_operated, n_flights, total, totals
from skyledger.functions.schedule import flight_hours, has_valid_hours
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import materialize

_TOLERANCE = 1e-13
_SAFETY_STEPS = 1000


def estimate_missing_hours(flights: DataFrame) -> DataFrame:
    """Regress flight hours on distance per airline, and estimate the total for flights with missing hours.

    Summing linear predictions needs only a count and a sum, so fitting and estimation share one aggregation.
    """
    distance = col("distance").cast("double")
    training_distance = when(has_valid_hours(), distance)
    is_hour_missing = isnull("departure_hour") | isnull("arrival_hour")
    has_variance = F.min(training_distance) < F.max(training_distance)
    intercept = when(has_variance, regr_intercept(flight_hours(), training_distance))
    slope = when(has_variance, regr_slope(flight_hours(), training_distance))
    return (
        flights.filter(is_operated() & (col("distance") > 0))
        .groupBy("airline")
        .agg(
            count(training_distance).alias("training_flights"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            count_if(is_hour_missing).alias("missing_flights"),
            (
                intercept * count_if(is_hour_missing)
                + slope * total(when(is_hour_missing, distance))
            ).alias("estimated_hours"),
        )
    )


def compute_adjusted_delays(flights: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return each airline's mean departure delay, both unadjusted and adjusted for origin airport.

    A ridge regression models a flight's deviation from the overall mean as an airline effect plus
    an origin effect; ``penalty`` is the L2 weight relative to the sum of squared errors. It is
    fitted on one weighted row per airline and origin, which gives the same solution.
    Given the airline effects, the origin effects have a closed form, so they stay on the executors,
    and the conjugate gradient method solves for the one remaining coefficient per airline.
    """
    by_airline_origin = flights.filter(is_operated()).groupBy(
        "airline", "origin_airport"
    )
    pair_totals = materialize(
        by_airline_origin.agg(n_flights(), F.sum("departure_delay").alias("minutes"))
    )
    airline_totals = (
        pair_totals.groupBy("airline").agg(*totals("n_flights", "minutes")).toArrow()
    )
    flight_counts = airline_totals["n_flights"].to_numpy()
    delay_minutes = airline_totals["minutes"].to_numpy()
    overall_mean = float(delay_minutes.sum() / max(flight_counts.sum(), 1))

    def create_airline_df(**columns: np.ndarray) -> DataFrame:
        return flights.sparkSession.createDataFrame(
            pa.table({"airline": airline_totals["airline"], **columns})
        )

    def sum_origin_effects(deviations: DataFrame) -> np.ndarray:
        """Return the delay minutes per airline explained by an origin-only fit to ``deviations``."""
        origin_window = Window.partitionBy("origin_airport")
        origin_effect = F.sum("minutes").over(origin_window) / (
            F.sum("n_flights").over(origin_window) + penalty
        )
        contributions = deviations.withColumn("share", col("n_flights") * origin_effect)
        minutes_by_airline = dict(
            contributions.groupBy("airline").sum("share").collect()
        )
        return np.array(
            [minutes_by_airline[code] for code in airline_totals["airline"].to_pylist()]
        )

    def apply_schur_complement(effects: np.ndarray) -> np.ndarray:
        joined = pair_totals.join(
            broadcast_if_small(create_airline_df(effect=effects)), "airline"
        )
        predicted = joined.withColumn("minutes", col("n_flights") * col("effect"))
        return (flight_counts + penalty) * effects - sum_origin_effects(predicted)

    centred = pair_totals.withColumn(
        "minutes", col("minutes") - col("n_flights") * overall_mean
    )
    residual_minutes = (
        delay_minutes - flight_counts * overall_mean - sum_origin_effects(centred)
    )
    effects = _solve_conjugate_gradient(
        apply_schur_complement, residual_minutes, diagonal=flight_counts + penalty
    )
    return create_airline_df(
        n_flights=flight_counts,
        average_delay=delay_minutes / flight_counts,
        adjusted_delay=overall_mean + effects,
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs``, preconditioned by its approximate ``diagonal``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(_SAFETY_STEPS):
        if error <= _TOLERANCE**2 * initial_error:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    raise RuntimeError(
        f"The ridge regression did not converge within {_SAFETY_STEPS} steps."
    )
