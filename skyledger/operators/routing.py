"""Route each cleaned flight to the flights, reject or quarantine table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
)

from skyledger.functions.conditions import first_matching_condition
from skyledger.functions.geo import arc_length, is_long_haul
from skyledger.operators.constraints import CONSTRAINTS, first_violation
from skyledger.operators.joins import broadcast_if_small
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    FLIGHTS_QUARANTINE,
    FLIGHTS_REJECTED,
    FOREIGN_KEYS,
    REJECTION_FIELDS,
    ROUTE_COLUMNS,
    Table,
)

# Quarantine reasons by unmatched foreign key column. The first that applies is recorded.
UNKNOWN_CODE_REASONS = {
    "origin_airport": "origin airport not found",
    "destination_airport": "destination airport not found",
    "airline": "airline not found",
}
OUTCOMES = {
    "rejected": FLIGHTS_REJECTED,
    "quarantined": FLIGHTS_QUARANTINE,
    "committed": FLIGHTS,
}
FLIGHT_TABLES = tuple(OUTCOMES.values())


def route_flights(
    flights: DataFrame, airports: DataFrame, airlines: DataFrame, load_date: Column
) -> DataFrame:
    """Assign each cleaned flight to one target ``table`` and populate that table's columns.

    A flight is *rejected* if it violates a column constraint, else *quarantined* if it references an
    unknown airport or airline, else *committed*. For committed flights, a missing distance is filled with
    the great-circle distance in km. Rejected and quarantined flights get ``reject_reason`` and
    ``rejected_at``, and keep their unrounded distance as ``delivered_distance``.

    ``airports`` and ``airlines`` must be unique by IATA code. If they have a ``known_from`` date, a code is
    treated as unknown for flights with an earlier ``load_date``.
    """
    joined, unknown_code = _join_dimensions(flights, airports, airlines, load_date)
    validated = joined.withColumns(
        {
            "violation": first_violation(CONSTRAINTS[FLIGHTS]),
            "unknown_code": unknown_code,
        }
    )
    failures = {
        FLIGHTS_REJECTED.name: isnotnull("violation"),
        FLIGHTS_QUARANTINE.name: isnotnull("unknown_code"),
    }
    is_valid = isnull("violation") & isnull("unknown_code")
    distance = col("distance")
    points = [(f"{prefix}_latitude", f"{prefix}_longitude") for prefix in ROUTE_COLUMNS]
    output_columns = {
        "table": first_matching_condition(failures).otherwise(FLIGHTS.name),
        "distance": when(
            is_valid,
            coalesce(distance, arc_length(*points)).try_cast(
                FLIGHTS.columns["distance"]
            ),
        ),
        "delivered_distance": when(~is_valid, distance),
        "reject_reason": coalesce("violation", "unknown_code"),
        "rejected_at": when(~is_valid, load_date),
    }
    return (
        validated.withColumns(output_columns)
        .withColumn("is_long_haul", coalesce(is_long_haul(distance), "is_long_haul"))
        .selectExpr(*flights.columns, "delivered_distance", *REJECTION_FIELDS, "table")
    )


def _join_dimensions(
    flights: DataFrame, airports: DataFrame, airlines: DataFrame, load_date: Column
) -> tuple[DataFrame, Column]:
    """Return the flights left-joined on their three foreign keys, and the quarantine reason (null if none)."""
    cast_airports = airports.withColumns(
        {name: col(name).cast("double") for name in ("latitude", "longitude")}
    )
    lookups = {
        AIRPORTS: broadcast_if_small(cast_airports),
        AIRLINES: broadcast_if_small(airlines),
    }
    conditions = {}
    for column, reason in UNKNOWN_CODE_REASONS.items():
        lookup = lookups[FOREIGN_KEYS[column]]
        prefixed = lookup.toDF(*(f"{column}_{name}" for name in lookup.columns))
        flights = flights.join(prefixed, expr(f"{column} = {column}_iata"), "left")
        conditions[reason] = isnull(f"{column}_iata")
        if "known_from" in lookup.columns:
            conditions[reason] |= col(f"{column}_known_from") > load_date
    return flights, first_matching_condition(conditions)


def filter_routed_to(table: Table, routed: DataFrame) -> DataFrame:
    """Return the flights routed to ``table``."""
    return routed.filter(col("table") == table.name)


def get_rejected_flights(flights: DataFrame, load_date: Column) -> DataFrame:
    """Return only the flights that ``route_flights`` rejects, without joining airports or airlines."""
    rejection_columns = {
        "reject_reason": first_violation(CONSTRAINTS[FLIGHTS]),
        "rejected_at": load_date,
    }
    rejected = flights.withColumns(rejection_columns).dropna(subset="reject_reason")
    return rejected.withColumnRenamed("distance", "delivered_distance")


def count_outcomes(raw_flights: DataFrame, routed: DataFrame, by: str) -> DataFrame:
    """Count the records ``delivered``, ``dropped`` by cleaning, and in each of ``OUTCOMES``, per ``by`` group."""
    combined = routed.select(by, "table").unionByName(
        raw_flights.select(by), allowMissingColumns=True
    )
    return combined.groupBy(by).agg(
        count_if(isnull("table")).alias("delivered"),
        (count_if(isnull("table")) - count("table")).alias("dropped"),
        *(
            count_if(col("table") == table.name).alias(outcome)
            for outcome, table in OUTCOMES.items()
        ),
    )
