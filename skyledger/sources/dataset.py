"""Access to a *dataset*: a folder with one ``<table>.parquet`` per table.

A dataset contains a snapshot of a store before a load (``flights``, ``airports``, ``airlines``, ``cities``)
and the input waiting to be loaded (``raw_*`` and ``landing_lines``). The root of a live ``Store`` is also
a valid dataset, so every analysis can run on the output of a load.

By default jobs are dry runs that write to a working store in the checkpoint directory. With
``spark.skyledger.inPlace`` set to true, they commit to the dataset folder itself.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.schemas import LANDING_LINES, Table
from skyledger.scratch import new_scratch_path
from skyledger.sources.archive import unpack
from skyledger.sources.files import UNLIMITED_FILE_AGE, MAX_BATCH_BYTES, escape_glob
from skyledger.sources.landing import FileKind
from skyledger.sources.store import Store

IN_PLACE_SETTING = "spark.skyledger.inPlace"
LOAD_DATE_SETTING = "spark.skyledger.loadDate"
DRY_RUN_DATE = datetime.date(2024, 10, 3)


def is_in_place(spark: SparkSession) -> bool:
    """Return whether jobs commit directly to the dataset folder."""
    return spark.conf.get(IN_PLACE_SETTING, "false") == "true"


def get_load_date(spark: SparkSession) -> datetime.date:
    """Return the date recorded on rejected and quarantined rows.

    Defaults to today, or to a fixed date in dry runs so that they are reproducible.
    """
    if configured_date := spark.conf.get(LOAD_DATE_SETTING, None):
        return datetime.date.fromisoformat(configured_date)
    return datetime.date.today() if is_in_place(spark) else DRY_RUN_DATE


def _get_table_paths(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    store = Store(spark, str(data_dir))
    return (
        store.folders(table)
        if table.name in store.tables
        else [f"{data_dir}/{table.name}.parquet"]
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(
        *map(escape_glob, _get_table_paths(spark, data_dir, table))
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a dataset table as a file stream.

    A micro-batch reads up to ``batch_bytes``. The default is large because each micro-batch rewrites
    the monthly partitions it touches.
    """
    # A streaming source path must be a folder or a glob; the braces turn a single file's path into a glob.
    pattern = f"{escape_glob(str(data_dir))}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.ddl).options(
        maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(pattern)


def open_working_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Open the store that a job writes to, attaching the given dataset tables without copying them."""
    store = Store(
        spark, str(data_dir) if is_in_place(spark) else new_scratch_path(spark, "store")
    )
    if missing_tables := [table for table in tables if table.name not in store.tables]:
        store.attach(
            {
                table: _get_table_paths(spark, data_dir, table)
                for table in missing_tables
            }
        )
    return store


def create_landing_folder(
    spark: SparkSession, data_dir: str, kind: FileKind | None = None
) -> str:
    """Unpack ``landing_lines``, optionally filtered by file ``kind``, into a new landing folder and return its path."""
    lines = read_table(spark, data_dir, LANDING_LINES)
    if kind is not None:
        lines = lines.filter(kind.includes(col("file_path")))
    landing_dir = new_scratch_path(spark, "landing")
    unpack(lines, landing_dir)
    return landing_dir
