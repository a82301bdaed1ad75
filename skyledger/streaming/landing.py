"""Ingest flight files as they arrive in the landing directory.

Spark's file source skips directories whose names start with ``_`` or ``.``. To work around this, the
landing directory is listed as in a batch load, new paths are written to small notification files, and
the stream reads those notifications.
"""

import datetime
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.cleaning import clean
from skyledger.operators.routing import FLIGHT_TABLES, count_outcomes, route_flights
from skyledger.schemas import AIRLINES, AIRPORTS, FILE_LOG, HANDLED_FILES
from skyledger.sources.files import (
    UNLIMITED_FILE_AGE,
    MAX_BATCH_BYTES,
    FileSystem,
    escape_glob,
)
from skyledger.sources.landing import FLIGHT_FILES, INCOMING_FOLDER, LandingFolder
from skyledger.sources.store import Append, Change, Distribute, Store
from skyledger.streaming.sinks import build_store_writer

_NOTIFICATION_SCHEMA = "file_path string"


def stream_incoming_flights(
    landing: LandingFolder,
    store: Store,
    get_load_date: Callable[[], datetime.date] = datetime.date.today,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataStreamWriter:
    """Route each record currently under ``incoming/`` to the flights table or a side table, and log per-file counts.

    Each micro-batch reads whole files, up to ``max_batch_bytes`` in total, and is validated against the airports
    and airlines stored at that time. Files already ingested into this store by a batch load are skipped.
    """
    notification_dir = f"{store.root}/_streams/landing-notices"
    _write_file_notifications(landing, notification_dir, max_batch_bytes)

    def ingest_batch(notifications_df: DataFrame) -> list[Change]:
        unprocessed_df = notifications_df.join(
            store.read(HANDLED_FILES), "file_path", "left_anti"
        )
        raw_df = landing.read(
            FLIGHT_FILES, [path for (path,) in unprocessed_df.collect()]
        )
        flights_df = clean(raw_df, keep=["file_path"])
        routed_df = route_flights(
            flights_df, store.read(AIRPORTS), store.read(AIRLINES), lit(get_load_date())
        )
        log_df = count_outcomes(raw_df, routed_df, "file_path").withColumnRenamed(
            "delivered", "records"
        )
        return [Distribute(FLIGHT_TABLES, routed_df), Append(FILE_LOG, log_df)]

    reader = landing.spark.readStream.schema(_NOTIFICATION_SCHEMA).options(
        maxFilesPerTrigger=1, maxFileAge=UNLIMITED_FILE_AGE
    )
    return build_store_writer(
        reader.json(escape_glob(notification_dir)), store, "landing", ingest_batch
    )


def _write_file_notifications(
    landing: LandingFolder, notification_dir: str, max_batch_bytes: int
) -> None:
    """Group newly discovered flight files into micro-batches and write one notification file per batch."""
    fs = FileSystem(landing.spark, notification_dir)
    path_col = col("file_path")
    fs.make_folder(notification_dir)
    incoming_df = landing.files().filter(
        path_col.startswith(INCOMING_FOLDER) & FLIGHT_FILES.includes(path_col)
    )
    notified_df = landing.spark.read.schema(_NOTIFICATION_SCHEMA).json(
        escape_glob(notification_dir)
    )
    batches, remaining_bytes = [], -1
    for file_path, size in sorted(
        incoming_df.join(notified_df, "file_path", "left_anti").collect()
    ):
        if size > remaining_bytes:
            batches.append([])
            remaining_bytes = max_batch_bytes
        batches[-1].append(json.dumps({"file_path": file_path}))
        remaining_bytes -= size
    for lines in batches:
        name = f"{uuid.uuid4().hex}.json"
        fs.write_text(f"{notification_dir}/_{name}", "\n".join(lines))
        fs.rename(f"{notification_dir}/_{name}", f"{notification_dir}/{name}")
