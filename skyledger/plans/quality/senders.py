"""Data quality checks on source feeds: missing data, revised records and malformed codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    equal_null,
    explode,
    floor,
    inline,
    isnull,
    lag,
    least,
    lit,
    median,
    sequence,
    size,
    sqrt,
    struct,
    trim,
    unix_date,
    upper,
    when,
)

from skyledger.functions.conditions import is_true
from skyledger.functions.measures import n_flights, total, totals
from skyledger.operators.duplicates import last_per_key
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.profiling import union_labelled
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    FLIGHT_FIELDS,
    FLIGHT_KEY_COLUMNS,
    FOREIGN_KEYS,
)
from skyledger.scratch import materialize

# Flag a day whose count is more than this many Poisson standard deviations below the expected count.
SHORTFALL_DEVIATIONS = 4


def compute_daily_volumes(flights: DataFrame, lookback_weeks: int = 4) -> DataFrame:
    """Compare each airline's daily flight count with its mean for that weekday over the previous ``lookback_weeks``.

    A missing file violates no constraint, so it only shows up as days flagged ``is_short``. The result covers
    every day with actual or expected flights, up to the latest date received. ``flights`` must be cleaned and
    include ``drop_date``. Flights dated after their drop date are treated as typos and excluded.

    The mean (``expected``) only uses weeks within the delivered period and is null if there are none. The period
    starts on the first day with at least a third of the median daily count, because late-arriving records can
    predate it.
    """
    counts = (
        flights.filter(col("flight_date") <= col("drop_date"))
        .groupBy("airline", "flight_date")
        .count()
    )
    counts = materialize(counts)
    daily_totals = counts.groupBy("flight_date").agg(F.sum("count").alias("count"))
    is_full = 3 * col("count") >= daily_totals.agg(median("count")).scalar()
    flagged_days = daily_totals.select(
        unix_date("flight_date").alias("day"), is_full.alias("is_full")
    )
    period_bounds = flagged_days.selectExpr(
        "min(if(is_full, day, NULL))", "max(day)"
    ).first()
    start_date, end_date = (date_from_unix_date(lit(day)) for day in period_bounds)

    week_offset = col("weeks_on")
    max_offset = when(col("flight_date") >= start_date, lookback_weeks).otherwise(0)
    exploded = counts.withColumn("weeks_on", explode(sequence(lit(0), max_offset)))
    daily = exploded.groupBy(
        "airline", date_add("flight_date", week_offset * 7).alias("flight_date")
    ).agg(
        total(when(week_offset == 0, col("count"))).alias("n_flights"),
        total(when(week_offset > 0, col("count"))).alias("earlier"),
    )
    available_weeks = least(
        floor(datediff("flight_date", start_date) / 7), lit(lookback_weeks)
    )
    expected = when(available_weeks > 0, col("earlier") / available_weeks)
    volumes = (
        daily.filter(col("flight_date") <= end_date)
        .withColumn("expected", expected)
        .drop("earlier")
    )
    shortfall = col("expected") - col("n_flights")
    return volumes.withColumn(
        "is_short", is_true(shortfall > SHORTFALL_DEVIATIONS * sqrt("expected"))
    )


def count_column_revisions(flights: DataFrame) -> DataFrame:
    """Count, per drop and column, the flights ``resent`` from an earlier drop and those with that column ``revised``.

    ``flights`` must be cleaned and include ``drop_date``. Flights are deduplicated within each drop, keeping
    the row that sorts last, so each window partition has at most one row per drop.
    """
    value_cols = [name for name in FLIGHT_FIELDS if name not in FLIGHT_KEY_COLUMNS]
    keyed = flights.dropna(subset=list(FLIGHT_KEY_COLUMNS)).select(
        *FLIGHT_KEY_COLUMNS, "drop_date", *value_cols
    )
    versions = last_per_key(keyed, [*FLIGHT_KEY_COLUMNS, "drop_date"], value_cols)
    previous_values = lag(struct(*value_cols)).over(
        Window.partitionBy(*FLIGHT_KEY_COLUMNS).orderBy("drop_date")
    )
    resent = versions.withColumn("earlier", previous_values).dropna(subset="earlier")
    counts = resent.groupBy("drop_date").agg(
        count("*").alias("resent"),
        *(
            count_if(~equal_null(name, f"earlier.{name}")).alias(name)
            for name in value_cols
        ),
    )
    unpivoted = counts.unpivot(
        ["drop_date", "resent"], value_cols, "column_name", "revised"
    )
    return unpivoted.select("drop_date", "column_name", "resent", "revised")


def suggest_code_fixes(
    quarantined: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Return one row per unknown code in the quarantined flights, with a suggested fix.

    ``n_flights`` counts the flights that reference the code, and ``releasable`` those with no other unknown code.
    ``suggestion`` is the known code that matches it ignoring case and padding, if there is exactly one.
    """
    codes_by_table = {
        AIRPORTS.name: airports.select("iata"),
        AIRLINES.name: airlines.select("iata"),
    }
    known_codes = materialize(union_labelled("table_name", codes_by_table))
    lookup = broadcast_if_small(known_codes).select(
        struct("table_name", "iata").alias("known")
    )
    key_counts = quarantined.groupBy(*FOREIGN_KEYS).agg(n_flights())
    for column, table in FOREIGN_KEYS.items():
        code = struct(lit(table.name).alias("table_name"), col(column).alias("iata"))
        key_counts = key_counts.join(lookup, code == col("known"), "left")
        key_counts = key_counts.withColumn(column, when(isnull("known"), code)).drop(
            "known"
        )

    unknown_codes = array_distinct(array_compact(array(*FOREIGN_KEYS)))
    releasable = when(size(unknown_codes) == 1, col("n_flights")).alias("releasable")
    code_counts = key_counts.select(
        inline(unknown_codes), "n_flights", releasable
    ).groupBy("table_name", "iata")
    code_counts = code_counts.agg(*totals("n_flights", "releasable"))

    normalized_code = upper(trim("iata")).alias("spelling")
    matches = known_codes.groupBy("table_name", normalized_code).agg(
        when(count("*") == 1, F.min("iata")).alias("suggestion")
    )
    suggestions = code_counts.select("*", normalized_code).join(
        matches, ["table_name", "spelling"], "left"
    )
    return suggestions.selectExpr(
        "table_name", "iata AS code", "n_flights", "releasable", "suggestion"
    )
