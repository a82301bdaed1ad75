"""Validate raw flight records and cast them to typed rows."""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, length

from skyledger.functions.casts import (
    parse_date,
    parse_int,
    to_flag,
    truncate_to_int,
    within_int_range,
)
from skyledger.functions.conditions import all_of, first_matching_condition, is_true
from skyledger.functions.geo import is_long_haul
from skyledger.functions.schedule import HOURS_PER_DAY, day_part, weekday_code
from skyledger.schemas import (
    AIRLINE_CODE_LENGTH,
    AIRPORT_CODE_LENGTH,
    DELAY_COLUMNS,
    FLAG_COLUMNS,
    FLIGHT_FIELDS,
    FLIGHT_KEY_COLUMNS,
    HOUR_COLUMNS,
)

REQUIRED_COLUMNS = (*FLIGHT_KEY_COLUMNS, "day_of_week", "tail_number")


@cache
def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid record must meet, keyed by rejection reason in order of precedence.

    The rules reference the raw columns, so Spark pushes them down to the scan.
    """
    hour = col("departure_hour")
    return {
        "missing_required": all_of(map(isnotnull, REQUIRED_COLUMNS)),
        "bad_hour": (hour > -1) & (hour < HOURS_PER_DAY + 1),
        "bad_origin": length("origin_airport") == AIRPORT_CODE_LENGTH,
        "bad_destination": length("destination_airport") == AIRPORT_CODE_LENGTH,
        "bad_airline": length("airline") == AIRLINE_CODE_LENGTH,
    }


@cache
def _cleaned_columns() -> list[Column]:
    """Build the output columns. Cached because streams clean every micro-batch and each expression is a JVM call."""
    conversions = {
        "flight_date": parse_date,
        "day_of_week": weekday_code,
        "flight_number": parse_int,
        "distance": within_int_range,
        **dict.fromkeys(FLAG_COLUMNS, to_flag),
        **dict.fromkeys(HOUR_COLUMNS, truncate_to_int),
        **dict.fromkeys(DELAY_COLUMNS, partial(truncate_to_int, default=0)),
    }
    columns = {name: col(name) for name in FLIGHT_FIELDS}
    columns |= {name: convert(columns[name]) for name, convert in conversions.items()}
    columns["day_part"] = day_part(columns["departure_hour"])
    columns["is_long_haul"] = is_true(is_long_haul(columns["distance"]))
    return [column.alias(name) for name, column in columns.items()]


def clean(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop invalid records, cast the columns and add ``day_part`` and ``is_long_haul``.

    Missing delays default to 0. An unparseable date or flight number becomes null and the row is retained:
    batch reports still count it, and the commit quarantines it. Strings are never trimmed. ``keep`` lists
    additional columns to pass through. Works on batch and streaming DataFrames without a shuffle.
    """
    return raw_df.filter(all_of(_validation_rules().values())).select(
        *_cleaned_columns(), *keep
    )


def drop_statistics(raw_df: DataFrame, by: str = "drop_date") -> DataFrame:
    """Count the records ``delivered``, rejected by each rule and ``kept``, grouped by the ``by`` column.

    A rejected record is attributed to the first rule it fails, so the counts sum to ``delivered``.
    """
    rules = _validation_rules()
    status = first_matching_condition(
        {reason: ~is_true(rule) for reason, rule in rules.items()}
    ).otherwise("kept")
    counts = (count_if(col("verdict") == name).alias(name) for name in (*rules, "kept"))
    return (
        raw_df.select(by, status.alias("verdict"))
        .groupBy(by)
        .agg(count("*").alias("delivered"), *counts)
    )
