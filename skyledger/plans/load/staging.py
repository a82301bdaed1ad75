"""Staging phase of a load: clean a batch, write it to the staging tables and generate its reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.operators.cleaning import clean
from skyledger.operators.dimensions import city_names
from skyledger.plans.reports.batch import build_batch_reports
from skyledger.plans.reports.flight_time import CHART_PENDING_KEY
from skyledger.schemas import (
    TEMP_AIRLINES,
    TEMP_AIRPORTS,
    TEMP_CITIES,
    TEMP_FILES,
    TEMP_FLIGHTS,
    Table,
)
from skyledger.sources.store import Replace, Store

# Marker for the last completed step of the staged batch. Unset between loads.
PROGRESS_KEY = "load/progress"
STAGED = "staged"

# Marker that stays set until the staged batch's reports are written.
REPORTS_PENDING_KEY = "load/reports_due"

# Marker that tells the commit to skip flights already in the store. Persists across restarts.
SKIP_KNOWN_KEY = "load/skip_known"


@dataclass(frozen=True)
class Batch:
    """Incoming records with the ``raw_*`` table schemas, and their source files, if any."""

    flights: DataFrame
    airports: DataFrame
    airlines: DataFrame
    files: DataFrame | None = None


def stage_batch(store: Store, batch: Batch, skip_known: bool = False) -> None:
    """Overwrite all staging tables atomically, reading the raw flights only once.

    With ``skip_known``, the later commit deduplicates flights and inserts only those not already stored.
    """
    if store.mark(PROGRESS_KEY) not in (None, STAGED):
        raise RuntimeError(
            "The batch in staging is partly committed. Finish its commit before staging another."
        )
    store.commit(
        Replace(TEMP_FLIGHTS, clean(batch.flights)),
        Replace(TEMP_AIRPORTS, batch.airports),
        Replace(TEMP_AIRLINES, batch.airlines),
        Replace(TEMP_CITIES, city_names(batch.airports)),
        Replace(TEMP_FILES, batch.files),
        marks={
            PROGRESS_KEY: STAGED,
            REPORTS_PENDING_KEY: True,
            CHART_PENDING_KEY: True,
            SKIP_KNOWN_KEY: skip_known,
        },
    )


def write_batch_reports(store: Store) -> list[Table]:
    """Write the three reports for the staged batch and return their tables.

    Each report reads two or three columns of the staged Parquet, which is cheaper than caching the batch.
    """
    reports = build_batch_reports(
        store.read(TEMP_FLIGHTS), store.read(TEMP_AIRPORTS), store.read(TEMP_AIRLINES)
    )
    changes = [Replace(Table.like(name, df), df) for name, df in reports.items()]
    store.commit(*changes, marks={REPORTS_PENDING_KEY: False})
    return [change.table for change in changes]
