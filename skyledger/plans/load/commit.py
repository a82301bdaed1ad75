"""Commit phase of a load: move the staged batch into the store in resumable steps."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger.operators.dimensions import (
    find_rows_to_insert,
    airports_to_quarantine,
    conflict_statistics,
)
from skyledger.operators.routing import filter_routed_to, route_flights
from skyledger.plans.load.staging import PROGRESS_KEY, SKIP_KNOWN_KEY, STAGED
from skyledger.plans.maintenance.merging import find_new_flights
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    AIRPORTS_QUARANTINE,
    CITIES,
    FLIGHTS,
    FLIGHTS_QUARANTINE,
    FLIGHTS_REJECTED,
    HANDLED_FILES,
    STAGING_TABLES,
    TEMP_AIRLINES,
    TEMP_AIRPORTS,
    TEMP_FILES,
    TEMP_FLIGHTS,
    Table,
)
from skyledger.sources.store import Append, Change, Distribute, Store, truncate

CONFLICT_STATS = Table(
    "conflict_stats",
    {
        "table_name": "string",
        **dict.fromkeys(
            ("staged", "invalid", "conflicted", "inserted", "repeated", "changed"),
            "bigint",
        ),
        "loaded_on": "date",
    },
)

_TEMP_QUARANTINE = Table("temp_quarantine", FLIGHTS_QUARANTINE.columns)

_LOAD_DATE_KEY = "load/date"


def _insert_dimensions(store: Store, load_date: datetime.date) -> list[Change]:
    """Return appends for new airports and airlines, plus conflict statistics, which need the pre-insert tables."""
    changes, statistics = [], []
    for table, staging_table in ((AIRPORTS, TEMP_AIRPORTS), (AIRLINES, TEMP_AIRLINES)):
        staged_df = store.read(staging_table)
        stored_df = store.read(table)
        changes.append(Append(table, find_rows_to_insert(staged_df, stored_df, table)))
        statistics.append(conflict_statistics(staged_df, stored_df, table))
    return [
        *changes,
        Append(
            CONFLICT_STATS,
            statistics[0].union(statistics[1]).transform(_with_load_date, load_date),
        ),
    ]


def _append_flights(store: Store, load_date: datetime.date) -> list[Change]:
    """Return changes that route each staged flight once, deferring those with unknown codes to the next step."""
    routed_df = route_flights(
        store.read(TEMP_FLIGHTS),
        store.read(AIRPORTS),
        store.read(AIRLINES),
        lit(load_date),
    )
    routed_df = routed_df.replace(
        FLIGHTS_QUARANTINE.name, _TEMP_QUARANTINE.name, "table"
    )
    if store.mark(SKIP_KNOWN_KEY):
        new_flights = find_new_flights(
            store,
            filter_routed_to(FLIGHTS, routed_df).withColumn(
                "drop_date", lit(load_date)
            ),
        )
        return [
            Append(FLIGHTS, new_flights),
            Distribute((FLIGHTS_REJECTED, _TEMP_QUARANTINE), routed_df),
        ]
    return [Distribute((FLIGHTS, FLIGHTS_REJECTED, _TEMP_QUARANTINE), routed_df)]


def _quarantine_unmatched_rows(store: Store, load_date: datetime.date) -> list[Change]:
    """Return changes that quarantine flights with unknown codes and airports in unknown cities."""
    airports = airports_to_quarantine(
        store.read(TEMP_AIRPORTS), store.read(CITIES), load_date
    )
    return [
        Append(FLIGHTS_QUARANTINE, store.read(_TEMP_QUARANTINE)),
        truncate(_TEMP_QUARANTINE),
        Append(AIRPORTS_QUARANTINE, airports),
    ]


def _finalize_batch(store: Store, load_date: datetime.date) -> list[Change]:
    """Return changes that truncate staging and record the batch's files so they aren't loaded again."""
    changes: list[Change] = [truncate(table) for table in (*STAGING_TABLES, TEMP_FILES)]
    if store.folders(TEMP_FILES):
        changes.append(
            Append(HANDLED_FILES, _with_load_date(store.read(TEMP_FILES), load_date))
        )
    return changes


# Each step derives its changes only from persisted tables, so a new process can resume after any step.
COMMIT_STEPS = {
    "dimensions": _insert_dimensions,
    "flights": _append_flights,
    "quarantine": _quarantine_unmatched_rows,
}


def commit_batch(
    store: Store, load_date: datetime.date, stop_after: str | None = None
) -> bool:
    """Run or resume the commit of the staged batch, then truncate staging. Return False if nothing is staged.

    Each step in ``COMMIT_STEPS`` commits its rows atomically with its progress marker, so a run that
    fails at any point is safe to retry. A resumed run keeps the original ``load_date``.
    ``stop_after`` pauses after the named step so its output can be inspected.
    """
    if stop_after not in (None, *COMMIT_STEPS):
        raise ValueError(
            f"stop_after must be one of {list(COMMIT_STEPS)}, not {stop_after!r}"
        )
    progress = store.mark(PROGRESS_KEY)
    if progress is None:
        return False
    if progress != STAGED:
        load_date = datetime.date.fromisoformat(store.mark(_LOAD_DATE_KEY))

    steps_done = (STAGED, *COMMIT_STEPS).index(progress)
    for index, (name, step_fn) in enumerate(COMMIT_STEPS.items()):
        if index >= steps_done:
            store.commit(
                *step_fn(store, load_date),
                marks={PROGRESS_KEY: name, _LOAD_DATE_KEY: load_date.isoformat()},
            )
        if name == stop_after:
            return True
    store.commit(*_finalize_batch(store, load_date), marks={PROGRESS_KEY: None})
    return True


def _with_load_date(rows: DataFrame, load_date: datetime.date) -> DataFrame:
    return rows.withColumn("loaded_on", lit(load_date))
