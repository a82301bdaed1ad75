"""The three per-batch reports, built from cleaned flights and raw dimension rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc, min_by

from skyledger.functions.measures import is_disrupted, n_flights, rounded_percent
from skyledger.functions.schedule import day_part
from skyledger.operators.joins import with_airline_names


def _deduplicate_by_code(dimension: DataFrame) -> DataFrame:
    """Deduplicate by IATA code, keeping the first name received, so that joins do not fan out."""
    return (
        dimension.dropna(subset="iata")
        .groupBy("iata")
        .agg(min_by("name", "row_no").alias("name"))
    )


def rank_airlines_by_delay(
    flights: DataFrame, airlines: DataFrame, limit: int | None = 5
) -> DataFrame:
    """Return the batch's airlines with the highest mean departure delay, or all of them if ``limit`` is None."""
    delays = flights.groupBy("airline").agg(
        avg("departure_delay").alias("average_delay")
    )
    ranking = (
        with_airline_names(delays, _deduplicate_by_code(airlines))
        .selectExpr("airline AS iata", "name", "average_delay")
        .orderBy(desc("average_delay"), "iata")
    )
    return ranking if limit is None else ranking.limit(limit)


def rank_airports_by_cancellations(
    flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Rank every airport in the batch by its percentage of cancelled departures, highest first."""
    departures = flights.groupBy(col("origin_airport").alias("iata")).agg(
        n_flights(), count_if("cancelled").alias("cancelled")
    )
    cancelled_pct = rounded_percent(col("cancelled"), col("n_flights")).alias(
        "percent_of_cancelled"
    )
    airport_stats = _deduplicate_by_code(airports).join(departures, "iata", "left")
    return airport_stats.select("iata", "name", cancelled_pct).orderBy(
        desc("percent_of_cancelled")
    )


def rank_day_parts_by_disruptions(flights: DataFrame) -> DataFrame:
    """Rank the parts of the day by number of delayed or cancelled flights, highest first."""
    count_col = "count_of_delays_and_cancellations"
    by_day_part = flights.filter(is_disrupted()).groupBy(
        day_part(col("departure_hour")).alias("day_part")
    )
    return by_day_part.agg(count("*").alias(count_col)).orderBy(desc(count_col))


def build_batch_reports(
    flights: DataFrame, airports: DataFrame, airlines: DataFrame
) -> dict[str, DataFrame]:
    """Build all three reports, keyed by output table name."""
    return {
        "most_delayed_airlines": rank_airlines_by_delay(flights, airlines),
        "cancelled_pct_by_airport": rank_airports_by_cancellations(flights, airports),
        "disruptions_by_day_part": rank_day_parts_by_disruptions(flights),
    }
