"""Date and hour expressions for flights.

Flights have a date and whole hours of the day on a common clock; hour 24 is midnight at the end of the
date. A *clock hour* is the number of hours since 1970-01-01 00:00 on that clock. It is a plain integer,
cheap to shuffle and compare, and independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    find_in_set,
    floor,
    get,
    lit,
    make_dt_interval,
    trunc,
    unix_date,
    when,
)

HOURS_PER_DAY = 24

# Day names as spelled in the source data, ordered by their stored codes 0 to 6.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# The four six-hour buckets of a day, starting at midnight.
DAY_PARTS = ("Night", "Morning", "Afternoon", "Evening")


def weekday_code(name: Column) -> Column:
    """Encode a day name as 0 (``Sunday``) to 6 (``Saturday``), or -1 for any other spelling."""
    return find_in_set(name, lit(",".join(WEEKDAYS))) - 1


def is_valid_hour(hour: Column) -> Column:
    """Return whether an hour is within 0..24; null for a null hour."""
    return hour.between(0, HOURS_PER_DAY)


def day_part(hour: Column) -> Column:
    """Return the ``DAY_PARTS`` bucket for an hour, or null if the hour is invalid."""
    bucket_index = (hour % HOURS_PER_DAY / (HOURS_PER_DAY // len(DAY_PARTS))).cast(
        "int"
    )
    return when(is_valid_hour(hour), get(lit(list(DAY_PARTS)), bucket_index))


def has_valid_hours() -> Column:
    """Return whether both the departure and arrival hours are valid."""
    return is_valid_hour(col("departure_hour")) & is_valid_hour(col("arrival_hour"))


def flight_hours() -> Column:
    """Return the duration in hours; an arrival hour before the departure hour means a next-day arrival."""
    elapsed = col("arrival_hour").cast("bigint") - col("departure_hour")
    return elapsed + when(elapsed < 0, HOURS_PER_DAY).otherwise(0)


def flight_month() -> Column:
    """Truncate ``flight_date`` to the first day of its month."""
    return trunc("flight_date", "month").alias("flight_month")


def midnight_clock(date: Column | str) -> Column:
    """Return the clock hour at the start of a date."""
    return unix_date(date).cast("bigint") * HOURS_PER_DAY


def departure_clock() -> Column:
    """Return a flight's departure time as a clock hour."""
    return midnight_clock("flight_date") + col("departure_hour")


def arrival_clock() -> Column:
    """Return a flight's arrival time as a clock hour."""
    return departure_clock() + flight_hours()


def clock_date(epoch_hours: Column) -> Column:
    """Convert a clock hour to a date."""
    return date_from_unix_date(floor(epoch_hours / HOURS_PER_DAY).cast("int"))


def clock_time(epoch_hours: Column) -> Column:
    """Convert a clock hour to a timestamp without time zone."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + make_dt_interval(
        hours=epoch_hours.cast("int")
    )


def clock_hour(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to a clock hour."""
    return midnight_clock(timestamp.cast("date")) + F.hour(timestamp)
