"""End-to-end load, from new files in the landing folder to the flight time report."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.plans.load.commit import commit_batch
from skyledger.plans.load.staging import (
    PROGRESS_KEY,
    REPORTS_PENDING_KEY,
    Batch,
    stage_batch,
    write_batch_reports,
)
from skyledger.plans.reports.flight_time import (
    CHART_PENDING_KEY,
    write_flight_time_chart,
)
from skyledger.schemas import FILE_LOG, HANDLED_FILES
from skyledger.sources.landing import (
    AIRLINE_FILES,
    AIRPORT_FILES,
    FLIGHT_FILES,
    LandingFolder,
    new_files,
)
from skyledger.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load, for use by the scheduler and its notifications."""

    skipped: bool
    files_loaded: int = 0
    chart_folder: str | None = None


def load_new_files(
    spark: SparkSession,
    landing_root: str,
    store_root: str,
    load_date: datetime.date,
    skip_known: bool = False,
) -> LoadResult:
    """Load the new files in the landing folder as one batch, then refresh the report.

    Any interrupted load is completed first. If there is nothing to do, the store is left unchanged.
    Source files are never moved or deleted; the store tracks the processed paths. ``skip_known``
    filters out duplicate flights at the cost of a shuffle.
    """
    store = Store(spark, store_root)
    landing = LandingFolder(spark, landing_root)
    _finish_staged_batch(store, load_date)

    files = new_files(landing.discover(read_handled_files(store))).toArrow()
    paths = files["file_path"].to_pylist()
    if paths:
        stage_batch(
            store,
            _read_batch(landing, paths, spark.createDataFrame(files), load_date),
            skip_known,
        )
        _finish_staged_batch(store, load_date)
    elif not store.mark(CHART_PENDING_KEY):
        logger.info("Skipped: nothing new under %s", landing.root)
        return LoadResult(skipped=True)
    chart_folder = write_flight_time_chart(store)
    logger.info("Loaded %d files; the chart data is in %s", len(paths), chart_folder)
    return LoadResult(skipped=False, files_loaded=len(paths), chart_folder=chart_folder)


def read_handled_files(store: Store) -> DataFrame:
    """Return the ``file_path`` of every file already ingested by a batch or streaming load."""
    return (
        store.read(HANDLED_FILES)
        .select("file_path")
        .union(store.read(FILE_LOG).select("file_path"))
    )


def _read_batch(
    landing: LandingFolder, paths: list[str], files: DataFrame, load_date: datetime.date
) -> Batch:
    raw_dfs = (
        landing.read(FLIGHT_FILES, paths),
        landing.read_in_order(AIRPORT_FILES, paths),
        landing.read_in_order(AIRLINE_FILES, paths),
    )
    return Batch(
        *(df.withColumn("drop_date", lit(load_date)) for df in raw_dfs),
        files=files.coalesce(1)
    )


def _finish_staged_batch(store: Store, load_date: datetime.date) -> None:
    if store.mark(PROGRESS_KEY) and store.mark(REPORTS_PENDING_KEY):
        write_batch_reports(store)
    commit_batch(store, load_date)
