"""Pre-load data quality checks for incoming batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    col,
    datediff,
    lit,
    row_number,
    when,
)

from skyledger.functions.geo import register_sql_functions
from skyledger.functions.measures import n_flights, total
from skyledger.functions.schedule import flight_month
from skyledger.operators.cleaning import clean
from skyledger.operators.constraints import CONSTRAINTS, count_violations
from skyledger.operators.duplicates import find_duplicate_keys
from skyledger.operators.joins import broadcast_if_small, with_route_airports
from skyledger.operators.profiling import union_labelled
from skyledger.plans.load.staging import Batch
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    FLIGHT_KEY_COLUMNS,
    FLIGHTS,
    FOREIGN_KEYS,
    ROUTE_COLUMNS,
)
from skyledger.scratch import materialize, materialize_in_small_tasks


def key_violations(batch: Batch) -> DataFrame:
    """Find duplicate primary keys in each raw table, before any cleaning."""
    tables_with_keys = {
        "raw_flights": (batch.flights, FLIGHT_KEY_COLUMNS),
        "raw_airports": (batch.airports, ["iata"]),
        "raw_airlines": (batch.airlines, ["iata"]),
    }
    duplicates = {
        name: find_duplicate_keys(df.drop("row_no", "drop_date"), key_cols)
        for name, (df, key_cols) in tables_with_keys.items()
    }
    return materialize_in_small_tasks(union_labelled("table_name", duplicates))


def count_constraint_violations(batch: Batch) -> DataFrame:
    """Count the rows to be staged that violate each of the store's column constraints."""
    staged = {
        FLIGHTS: clean(batch.flights),
        AIRPORTS: batch.airports,
        AIRLINES: batch.airlines,
    }
    counts = {
        table.name: count_violations(df, CONSTRAINTS[table])
        for table, df in staged.items()
    }
    return union_labelled("table_name", counts)


def find_missing_codes(
    batch: Batch, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Find the batch's foreign key values missing from the stored dimensions, flagging those the batch supplies."""

    def build_code_lookup(tables: dict) -> DataFrame:
        by_column = {
            column: tables[table].selectExpr("iata AS code")
            for column, table in FOREIGN_KEYS.items()
        }
        return broadcast_if_small(union_labelled("column_name", by_column))

    join_keys = ["column_name", "code"]
    referenced_codes = (
        clean(batch.flights)
        .unpivot([], list(FOREIGN_KEYS), *join_keys)
        .groupBy(*join_keys)
        .agg(n_flights())
    )
    missing_codes = referenced_codes.join(
        build_code_lookup({AIRPORTS: airports, AIRLINES: airlines}),
        join_keys,
        "left_anti",
    )
    batch_codes = build_code_lookup(
        {AIRPORTS: batch.airports, AIRLINES: batch.airlines}
    ).distinct()
    return missing_codes.join(
        batch_codes.withColumn("delivered", lit(True)), join_keys, "left"
    ).fillna(False, "delivered")


def summarize_late_and_resent(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the flight count, resent count and maximum delivery lag per drop date and flight month.

    ``incoming`` holds cleaned flights with their ``drop_date``. Data is late-arriving if delivered two
    or more calendar months after the flight month.
    """
    incoming = incoming.dropna(subset=list(FLIGHT_KEY_COLUMNS)).select(
        *FLIGHT_KEY_COLUMNS, "drop_date"
    )
    # Filter stored flights to the incoming flight dates so that only those are shuffled.
    flight_dates = broadcast_if_small(
        materialize(incoming.select("flight_date").distinct())
    )
    existing_keys = stored.select(*FLIGHT_KEY_COLUMNS).join(
        flight_dates, "flight_date", "left_semi"
    )

    occurrences = (
        incoming.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*incoming.columns)
        .count()
    )
    flight_window = Window.partitionBy(*FLIGHT_KEY_COLUMNS).orderBy(
        asc_nulls_first("drop_date")
    )
    flagged = occurrences.withColumn(
        "is_resent", row_number().over(flight_window) > 1
    ).dropna(subset="drop_date")
    summary = flagged.groupBy("drop_date", flight_month()).agg(
        F.sum("count").alias("n_flights"),
        total(when(col("is_resent"), col("count"))).alias("resent"),
        F.max(datediff("drop_date", "flight_date")).alias("max_lag_days"),
    )
    return summary.withColumn(
        "is_late", add_months("flight_month", 2) <= col("drop_date")
    )


def compute_route_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each route's flight count and great-circle distance, which is null if either airport is unknown.

    Registers the SQL distance functions on the session, where they remain available to later queries.
    """
    register_sql_functions(flights.sparkSession)
    routes = (
        flights.dropna(subset=list(ROUTE_COLUMNS))
        .groupBy(*ROUTE_COLUMNS)
        .agg(n_flights())
    )
    distance_expr = "great_circle_km(origin_latitude, origin_longitude, destination_latitude, destination_longitude)"
    return (
        with_route_airports(routes, airports, "latitude", "longitude", how="left")
        .selectExpr(*ROUTE_COLUMNS, "n_flights", f"{distance_expr} AS distance_km")
        .selectExpr("*", "is_long_haul(distance_km) AS is_long")
    )
