"""Safe casts that return null for invalid input, whether or not ANSI mode is enabled.

Strings are validated against a regex before casting, because Spark's casts accept values that are
not allowed in source files, such as ``2024-8-1`` as a date or ``12d`` as a double.
"""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

from skyledger.functions.conditions import is_true

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = (
    r"\A *(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN) *\z"
)
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def within_int_range(number: Column) -> Column:
    """Return the double unchanged, or null if it is NaN or outside the int range."""
    return when(number.between(INT_MIN, INT_MAX), number)


def truncate_to_int(number: Column, default: int | None = None) -> Column:
    """Truncate a double toward zero, returning ``default`` if it is null, NaN or out of range."""
    return when(number.between(INT_MIN, INT_MAX), number.cast("int")).otherwise(default)


def parse_int(text: Column) -> Column:
    """Parse ASCII digits, optionally signed or padded with spaces, as an int."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number or ``NaN`` as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_flag(number: Column) -> Column:
    """Return whether a number is non-null and non-zero."""
    return is_true(number != 0)


def is_missing(value: Column, sql_type: str) -> Column:
    """Return whether a value is null or, for a double, NaN."""
    return value.isNull() | isnan(value) if sql_type == "double" else value.isNull()
