"""Column constraints and defaults for the store. Parquet enforces none, so they are validated at load time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from skyledger.functions.casts import is_missing
from skyledger.functions.conditions import first_matching_condition
from skyledger.schemas import (
    AIRLINE_CODE_LENGTH,
    AIRLINES,
    AIRPORT_CODE_LENGTH,
    AIRPORTS,
    FLIGHTS,
)


@dataclass(frozen=True)
class Constraint:
    """A validation rule for one column and the message to report when it is violated."""

    column: str
    rule: str
    complaint: str
    test: Callable[[Column], Column]

    def is_broken(self) -> Column:
        """Return a condition that is true for rows violating the rule, and false or null otherwise."""
        return self.test(col(self.column))


def not_null(column: str) -> Constraint:
    """Require the column to be non-null."""
    return Constraint(column, "not_null", "is null", isnull)


def max_length(column: str, limit: int) -> Constraint:
    """Require a string of at most ``limit`` code points, including spaces."""
    return Constraint(
        column, "max_length", "too long", lambda value: length(value) > limit
    )


def fits_decimal(column: str, precision: int, scale: int) -> Constraint:
    """Require a double to fit ``decimal(precision, scale)`` after rounding half away from zero.

    Comparing against the smallest magnitude that overflows avoids a decimal cast per row.
    Spark orders NaN above every number, so NaN also violates the rule.
    """
    overflow_bound = float(10 ** (precision - scale) - Decimal("0.5").scaleb(-scale))
    return Constraint(
        column,
        "decimal_range",
        "out of range",
        lambda value: F.abs(value) >= overflow_bound,
    )


# Cleaning already guarantees the other constraints of the flights table.
CONSTRAINTS = {
    FLIGHTS: (
        not_null("flight_date"),
        not_null("flight_number"),
        fits_decimal("distance", 8, 3),
        max_length("cancellation_reason", 1),
    ),
    AIRPORTS: (
        *map(not_null, AIRPORTS.columns),
        max_length("iata", AIRPORT_CODE_LENGTH),
        fits_decimal("latitude", 10, 6),
        fits_decimal("longitude", 10, 6),
    ),
    AIRLINES: (
        *map(not_null, AIRLINES.columns),
        max_length("iata", AIRLINE_CODE_LENGTH),
    ),
}


@cache
def first_violation(constraints: tuple[Constraint, ...]) -> Column:
    """Return the message for the first constraint a row violates, or null if the row is valid."""
    return first_matching_condition(
        {
            f"{check.column} {check.complaint}": check.is_broken()
            for check in constraints
        }
    )


def count_violations(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Count checked rows and violations in a single pass, returning one row per constraint."""
    results = (
        struct(
            lit(check.column).alias("column_name"),
            lit(check.rule).alias("rule_name"),
            count("*").alias("rows_checked"),
            count_if(check.is_broken()).alias("violations"),
        )
        for check in constraints
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def apply_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace null and NaN with each column's default, counting the replacements in ``defaults_applied``."""
    types = dict(df.dtypes)
    missing = {name: is_missing(col(name), types[name]) for name in defaults}
    filled = {
        name: when(missing[name], lit(value).cast(types[name])).otherwise(col(name))
        for name, value in defaults.items()
    }
    applied_count = sum(
        (condition.cast("int") for condition in missing.values()), lit(0)
    )
    return df.withColumns({**filled, "defaults_applied": applied_count})
