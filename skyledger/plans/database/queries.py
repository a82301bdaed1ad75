"""Entry points for running the database jobs on a dataset folder.

Jobs use the database configured by ``spark.skyledger.jdbc.*``, falling back to an embedded one.
"""

from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from skyledger.schemas import AIRLINES, FLIGHTS, HOUR_COLUMNS, RAW_FLIGHTS
from skyledger.scratch import materialize
from skyledger.sources.dataset import (
    read_table,
    create_landing_folder,
    open_working_store,
)
from skyledger.sources.jdbc import get_configured_database, embedded_database


def _uppercase_column_names(rows: DataFrame) -> DataFrame:
    """Uppercase column names, since Spark quotes them on creation and Derby uppercases unquoted identifiers."""
    return rows.toDF(*map(str.upper, rows.columns))
