"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local

SETTINGS_PREFIX = "spark.skyledger.jdbc."

# Derby signals a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as ``user`` and ``password``.

    Large tables are transferred over ``connections`` parallel connections, ``batch_size`` rows at a time.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 10
    batch_size: int = 5000

    def read_table(self, table: str, **options: str | int) -> DataFrame:
        """Read a table. Pass ``partitionColumn`` and the related Spark options to read in parallel."""
        return self._read(dbtable=table, **options)

    def read_query(self, query: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._read(query=query)

    def replace_rows(
        self, table: str, df: DataFrame, column_types: str | None = None
    ) -> None:
        """Truncate a table, keeping its definition, and insert ``df`` using one connection per partition.

        The table is created if it does not exist, with ``column_types`` overriding Spark's default types
        for the listed columns.
        """
        options = {
            "truncate": True,
            "batchsize": self.batch_size,
            "numPartitions": self.connections,
        }
        if column_types:
            options["createTableColumnTypes"] = column_types
        df.write.options(**options).jdbc(
            self.url, table, mode="overwrite", properties=self.properties
        )

    def columns_of(self, table: str) -> list[str] | None:
        """Return a table's column names, or None if it can't be read (e.g. it doesn't exist yet)."""
        try:
            return self.read_table(table).columns
        except (AnalysisException, Py4JJavaError):
            return None

    def count_rows(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self.read_query(f"SELECT COUNT(*) AS n FROM {table}").first()[0])

    def _read(self, **options: str | int) -> DataFrame:
        reader_options = {
            "url": self.url,
            "fetchsize": self.batch_size,
            **self.properties,
            **options,
        }
        df = self.spark.read.format("jdbc").options(**reader_options).load()
        # Lowercase the column names, since databases differ in how they case-fold unquoted identifiers.
        return df.toDF(*map(str.lower, df.columns))


def get_configured_database(spark: SparkSession) -> Database | None:
    """The database that ``spark.skyledger.jdbc.url`` names, if that is set.

    ``connections`` and ``batch_size`` can be set under the same prefix. Every other such setting
    becomes a connection property.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" not in settings:
        return None
    tuning_options = {
        name: int(settings.pop(name))
        for name in ("connections", "batch_size")
        if name in settings
    }
    return Database(spark, settings.pop("url"), settings, **tuning_options)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database that opens no network port.

    It is only visible to the driver process, so it works in local mode but not on a cluster.
    """
    if not is_local(spark):
        raise RuntimeError(
            f"Executors can't reach an embedded database. Name a shared one in {SETTINGS_PREFIX}url."
        )
    java = spark._jvm.java
    if java.lang.System.getProperty("derby.stream.error.file") is None:
        java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
