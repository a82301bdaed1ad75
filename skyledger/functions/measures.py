"""Flight status predicates, aggregates and rounding used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, lit, when


def is_operated() -> Column:
    """Return whether a flight was not cancelled."""
    return ~col("cancelled")


def is_completed() -> Column:
    """Return whether a flight was neither cancelled nor diverted."""
    return ~col("cancelled") & ~col("diverted")


def is_delayed() -> Column:
    """Return whether a flight departed late."""
    return col("departure_delay") > 0


def is_disrupted() -> Column:
    """Return whether a flight was cancelled or departed late."""
    return col("cancelled") | is_delayed()


def n_flights() -> Column:
    """Count the rows in a group."""
    return count("*").alias("n_flights")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def totals(*column_names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in column_names]


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` rounded half up to two decimals, or 0 if ``whole`` is 0 or null.

    Rounding uses integer arithmetic, so exact ties always round up.
    """
    basis_points = call_function("div", part * 20_000 + whole, whole * 2)
    return when(whole > 0, basis_points / 100).otherwise(0.0)
