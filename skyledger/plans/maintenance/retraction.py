"""Roll back a bad drop from the store."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.operators.cleaning import clean
from skyledger.operators.routing import filter_routed_to, route_flights
from skyledger.plans.load.catch_up import LOAD_LOG
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    FLIGHTS_QUARANTINE,
    FLIGHTS_REJECTED,
    TEMP_FLIGHTS,
)
from skyledger.scratch import workspace
from skyledger.sources.store import Replace, Store


def retract(store: Store, raw_flights: DataFrame, drop_date: datetime.date) -> bool:
    """Delete, in a single commit, the flights that ``load_drops`` loaded from one drop of ``raw_flights``.

    Rejected and quarantined rows carry the drop date. Stored flights don't, so the drop's rows are recomputed
    and removed with ``exceptAll``, which preserves identical rows from other sources. Airports and airlines
    are retained. Returns False and changes nothing if the drop was never loaded or is already retracted.
    """
    marker_key = f"retracted/{drop_date}"
    drop_date_lit = lit(drop_date)
    if (
        store.mark(marker_key)
        or store.read(LOAD_LOG).filter(col("drop_date") == drop_date_lit).isEmpty()
    ):
        return False
    drop_months = {drop_date.replace(day=1).isoformat()}
    is_from_drop = col("rejected_at") == drop_date_lit
    quarantined = store.read(FLIGHTS_QUARANTINE, drop_months).filter(is_from_drop)
    quarantined = quarantined.withColumnRenamed(
        "delivered_distance", "distance"
    ).select(*TEMP_FLIGHTS.columns)
    not_quarantined = (
        clean(raw_flights.filter(col("drop_date") == drop_date_lit))
        .select(*TEMP_FLIGHTS.columns)
        .exceptAll(quarantined)
    )
    routed = route_flights(
        not_quarantined, store.read(AIRPORTS), store.read(AIRLINES), drop_date_lit
    )
    with workspace(store.spark) as save:
        loaded = save(filter_routed_to(FLIGHTS, routed).select(*FLIGHTS.columns))
        months = store.months_touched(FLIGHTS, loaded)
        error_table_rewrites = (
            Replace(
                table, store.read(table, drop_months).filter(~is_from_drop), drop_months
            )
            for table in (FLIGHTS_REJECTED, FLIGHTS_QUARANTINE)
        )
        # Loads write only to the store's own directories, so attached flights need not be read or rewritten.
        remaining = store.read(FLIGHTS, months, attached=False).exceptAll(loaded)
        store.commit(
            Replace(FLIGHTS, remaining, months, attached=False),
            *error_table_rewrites,
            marks={marker_key: True},
        )
    return True
