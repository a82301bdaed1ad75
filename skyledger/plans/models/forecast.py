"""Forecast daily departures per airport from its recent level and weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from skyledger.functions.measures import is_operated, total
from skyledger.scratch import materialize

HORIZON_DAYS = 14
# Half-life of the exponential decay applied to past observations.
HALF_LIFE_DAYS = 56
# Prior strength: with this many weeks of data, an airport's seasonality has the same weight as the network's.
PRIOR_WEEKS = 12

_WEEKDAYS = range(7)


def backtest_departures(
    flights: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Hold out the last ``horizon_days`` days and return their ``forecast`` and actual ``departures``."""
    daily_departures = materialize(
        flights.groupBy("origin_airport", "flight_date").agg(
            count_if(is_operated()).alias("departures")
        )
    )
    last_day = daily_departures.agg(F.max(unix_date("flight_date"))).first()[0] or 0
    forecast = forecast_departures(
        daily_departures, last_day - horizon_days + 1, horizon_days
    )
    with_actuals = forecast.join(
        daily_departures, ["origin_airport", "flight_date"], "left"
    ).fillna(0, "departures")
    return with_actuals.select(
        "origin_airport", "flight_date", "departures", "forecast"
    )


def forecast_departures(
    daily_departures: DataFrame, first_day: int, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast from ``first_day`` (days since the Unix epoch), using only earlier ``daily_departures``.

    The forecast for a weekday is the airport's exponentially weighted mean on that weekday. These means
    are noisy for small airports, so they are shrunk toward the airport's share of network-wide departures
    on that weekday.
    """
    day_offset = unix_date("flight_date") - first_day
    weighted_departures = col("departures") * F.pow(2, day_offset / HALF_LIFE_DAYS)
    weekday_totals = array(
        *(
            total(when(pmod(day_offset, 7) == weekday, weighted_departures))
            for weekday in _WEEKDAYS
        )
    )
    history = daily_departures.filter((day_offset < 0) & (col("departures") > 0))

    network_totals, min_offset = history.agg(weekday_totals, F.min(day_offset)).first()
    effective_weeks = [
        sum(
            2 ** (offset / HALF_LIFE_DAYS)
            for offset in range(weekday - 7, (min_offset or 0) - 1, -7)
        )
        for weekday in _WEEKDAYS
    ]
    # Network mean for each weekday, normalized by total volume. Unobserved weekdays fall back to the average.
    seasonality = [
        (
            departures / weeks / sum(network_totals)
            if weeks
            else 1 / max(sum(effective_weeks), 1)
        )
        for departures, weeks in zip(network_totals, effective_weeks)
    ]

    airport_totals = history.groupBy("origin_airport").agg(
        weekday_totals.alias("own"), F.sum(weighted_departures).alias("volume")
    )
    forecast_grid = airport_totals.withColumn(
        "ahead", explode(sequence(lit(0), lit(horizon_days - 1)))
    )
    weekday = col("ahead") % 7
    prior = col("volume") * lit(seasonality)[weekday]
    return forecast_grid.select(
        "origin_airport",
        date_from_unix_date(col("ahead") + first_day).alias("flight_date"),
        (
            (col("own")[weekday] + PRIOR_WEEKS * prior)
            / (lit(effective_weeks)[weekday] + PRIOR_WEEKS)
        ).alias("forecast"),
    )
