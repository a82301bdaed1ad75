"""Backfill multiple data drops at once, with the same result as loading them sequentially.

A flight's routing depends on earlier drops only through the effective date of each dimension code.
With those dates on the lookup tables, a single plan handles any number of drops.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from skyledger.functions.measures import totals
from skyledger.operators.cleaning import clean
from skyledger.operators.dimensions import with_known_from
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.routing import (
    FLIGHT_TABLES,
    OUTCOMES,
    count_outcomes,
    route_flights,
)
from skyledger.plans.load.staging import Batch
from skyledger.schemas import AIRLINES, AIRPORTS, FLIGHTS, Table
from skyledger.scratch import materialize
from skyledger.sources.store import Append, Distribute, Store

_COUNT_COLUMNS = ("airports_added", "airlines_added", "delivered", "dropped", *OUTCOMES)
LOAD_LOG = Table(
    "load_log",
    {
        "drop_date": "date",
        **dict.fromkeys((*_COUNT_COLUMNS, "flights_after"), "bigint"),
    },
)


@dataclass(frozen=True)
class DropPlan:
    """The dimensions after all drops, with ``known_from`` per code, and the flights routed against them."""

    airports: DataFrame
    airlines: DataFrame
    routed: DataFrame

    def dimension_changes(self) -> list[Append]:
        """Return the appends for the new airports and airlines in the drops."""
        is_new = isnotnull("known_from")
        return [
            Append(AIRPORTS, self.airports.filter(is_new)),
            Append(AIRLINES, self.airlines.filter(is_new)),
        ]


def plan_drops(store: Store, batch: Batch) -> DropPlan:
    """Build a plan that routes each flight using the dimension codes known as of its ``drop_date``."""
    airports = materialize(
        with_known_from(batch.airports, store.read(AIRPORTS), AIRPORTS)
    )
    airlines = materialize(
        with_known_from(batch.airlines, store.read(AIRLINES), AIRLINES)
    )
    flights = clean(batch.flights, keep=["drop_date"])
    return DropPlan(
        airports, airlines, route_flights(flights, airports, airlines, col("drop_date"))
    )


def load_drops(store: Store, batch: Batch) -> None:
    """Load and log all drops not yet recorded in ``load_log``, in a single commit."""
    if store.folders(LOAD_LOG):
        loaded_dates = broadcast_if_small(store.read(LOAD_LOG).select("drop_date"))
        raw_dfs = (batch.flights, batch.airports, batch.airlines)
        batch = Batch(
            *(df.join(loaded_dates, "drop_date", "left_anti") for df in raw_dfs)
        )
    plan = plan_drops(store, batch)
    store.commit(
        *plan.dimension_changes(),
        Distribute(FLIGHT_TABLES, plan.routed),
        Append(LOAD_LOG, _build_load_log(batch, plan, store.read(FLIGHTS))),
    )


def _build_load_log(
    batch: Batch, plan: DropPlan, stored_flights: DataFrame
) -> DataFrame:
    entries = count_outcomes(batch.flights, plan.routed, "drop_date")
    for raw_df, change in zip(
        (batch.airports, batch.airlines), plan.dimension_changes()
    ):
        inserted_df = change.rows.selectExpr(
            "known_from AS drop_date", f"1 AS {change.table.name}_added"
        )
        for dimension_entries in (inserted_df, raw_df.select("drop_date")):
            entries = entries.unionByName(dimension_entries, allowMissingColumns=True)
    drop_totals = entries.groupBy("drop_date").agg(*totals(*_COUNT_COLUMNS))
    # An unpartitioned window is safe here because there is only one row per drop date.
    running_total = F.sum("committed").over(Window.orderBy("drop_date"))
    return drop_totals.withColumn(
        "flights_after", stored_flights.agg(count("*")).scalar() + running_total
    )
