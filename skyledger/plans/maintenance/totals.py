"""Monthly totals per airline, updated incrementally from each batch without rescanning the stored flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from skyledger.functions.measures import n_flights
from skyledger.functions.schedule import flight_hours, flight_month
from skyledger.schemas import FLIGHTS, Table
from skyledger.scratch import workspace
from skyledger.sources.store import Append, Replace, Store

_KEY_COLUMNS = ("airline", "flight_month")
# Store only additive measures so batches can be merged incrementally. The average is computed on read.
_SUM_COLUMNS = (
    "n_flights",
    "cancelled",
    "new_flights",
    "summary_time",
    "delay_minutes",
)
AIRLINE_TOTALS = Table(
    "airline_totals",
    {
        "airline": "string",
        "flight_month": "date",
        **dict.fromkeys(_SUM_COLUMNS, "bigint"),
    },
)
MERGED_BATCHES = Table("airline_totals_batches", {"batch_id": "string"})


def _aggregate_flights(flights: DataFrame, *extra_keys: Column) -> DataFrame:
    return flights.groupBy("airline", flight_month(), *extra_keys).agg(
        n_flights(),
        count_if("cancelled").alias("cancelled"),
        F.sum(flight_hours()).alias("summary_time"),
        F.sum("departure_delay").alias("delay_minutes"),
    )


def _reset_new_flight_count(summary: DataFrame) -> DataFrame:
    return summary.withColumn("new_flights", lit(0).cast("bigint"))


def build_totals(store: Store) -> None:
    """Rebuild the totals from all stored flights. Run initially and after flights are updated or deleted."""
    store.commit(
        Replace(
            AIRLINE_TOTALS,
            _reset_new_flight_count(_aggregate_flights(store.read(FLIGHTS))),
        )
    )


def merge_into_totals(store: Store, flights: DataFrame, batch_id: str | Column) -> bool:
    """Merge flights with an unprocessed ``batch_id`` (a literal or a column). Return False if there are none."""
    batch_totals = _aggregate_flights(flights, lit(batch_id).alias("batch_id"))
    with workspace(store.spark) as save:
        unprocessed = save(
            batch_totals.join(store.read(MERGED_BATCHES), "batch_id", "left_anti")
        )
        if unprocessed.isEmpty():
            return False
        increments = unprocessed.drop("batch_id").withColumn(
            "new_flights", col("n_flights")
        )
        combined = _reset_new_flight_count(store.read(AIRLINE_TOTALS)).unionByName(
            increments
        )
        merged = combined.groupBy(*_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        store.commit(
            Replace(AIRLINE_TOTALS, merged),
            Append(MERGED_BATCHES, unprocessed.select("batch_id").distinct()),
        )
    return True


def read_totals(store: Store) -> DataFrame:
    """Return the totals with ``average_delay``. ``new_flights`` counts the flights added by the latest merge."""
    average_delay = col("delay_minutes") / col("n_flights")
    return (
        store.read(AIRLINE_TOTALS)
        .withColumn("average_delay", average_delay)
        .drop("delay_minutes")
    )
