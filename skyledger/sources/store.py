"""A directory of Parquet tables with atomic commits.

Spark's ``overwrite`` mode deletes a table before writing the new data, and a retried ``append``
duplicates rows. Here every write goes to its own directory, and a small JSON manifest, published
last, lists the directories that make up each table::

    table=airports/write=<id>/part-*.parquet
    table=flights/month=2024-09-01/write=<id>/part-*.parquet
    _manifests/0000000007.json

The manifest also holds progress markers (``marks``), committed atomically with the rows they
describe, so a restarted job writes each batch exactly once. Nothing is ever deleted;
``retired_folders`` lists what a retention policy may remove. A store supports one writer job at a time.
"""

import json
import re
import threading
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from skyledger.schemas import Table
from skyledger.scratch import small_splits
from skyledger.session import changed_setting
from skyledger.sources.files import NO_CHECKSUM_OPTIONS, FileSystem, escape_glob

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Let each task write this many month partitions concurrently. Otherwise Spark sorts its rows by month first.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "32"
# Row groups aren't splittable, so their size sets the minimum input of a read task.
_FILE_OPTIONS = {**NO_CHECKSUM_OPTIONS, "parquet.block.row.count.limit": 2**19}

Months = Collection[str] | None
Markers = Mapping[str, str | int | None]
TableFolders = dict[Table, list[str]]


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite the data selected by ``Store.read(table, months, attached)`` with ``rows``, or clear it if None."""

    table: Table
    rows: DataFrame | None
    months: Months = None
    attached: bool = True


@dataclass(frozen=True)
class Distribute:
    """Route each row to one of ``tables`` based on its ``table`` column.

    ``rows`` has the columns of all target tables, and each table selects only its own. The rows are computed
    once and cached during the commit, so other changes in the same commit can reuse them.
    """

    tables: Sequence[Table]
    rows: DataFrame

    def appends(self) -> list[Append]:
        """Return one ``Append`` per target table."""
        return [
            Append(table, self.rows.filter(col("table") == table.name))
            for table in self.tables
        ]


Change = Append | Replace | Distribute


def truncate(table: Table) -> Replace:
    """Return a change that removes all rows from a table and keeps its schema."""
    return Replace(table, None)


class Store:
    """A snapshot of the tables under ``root``, as of this object's creation, last refresh or last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._lock = threading.Lock()
        self._manifest = {"version": 0, "schemas": {}, "folders": {}, "marks": {}}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        if latest_manifest_path := self._files.last_match(
            f"{escape_glob(self.root)}/_manifests/*.json"
        ):
            self._manifest = json.loads(self._files.read_text(latest_manifest_path))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def tables(self) -> dict[str, Table]:
        """All tables ever written or attached, keyed by name."""
        return {
            name: Table(name, **schema)
            for name, schema in self._manifest["schemas"].items()
        }

    def mark(self, name: str) -> str | int | None:
        """Return the last committed value of a progress marker, if any."""
        return self._manifest["marks"].get(name)

    def folders(
        self, table: Table, months: Months = None, attached: bool = True
    ) -> list[str]:
        """Return a table's data paths, which any Parquet reader can open."""
        return [
            self._absolute(folder)
            for folder in self._listed(table)
            if _matches_partition_filter(folder, months, attached)
        ]

    def read(
        self, table: Table, months: Months = None, attached: bool = True
    ) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written.

        If ``months`` is given, other month partitions are pruned. Attached data isn't partitioned by month
        and is read in full, unless ``attached`` is false.
        """
        return self._scan(table, self.folders(table, months, attached))

    def read_unshared(self, table: Table, other: "Store") -> DataFrame:
        """Read the table's directories that are absent from ``other``, an earlier or later snapshot of this store."""
        other_folders = set(other.folders(table))
        return self._scan(
            table,
            [folder for folder in self.folders(table) if folder not in other_folders],
        )

    def months_touched(self, table: Table, df: DataFrame) -> Months:
        """Return the month partitions of ``table`` that ``df`` affects, collecting only one value per month.

        If the table has no month partitions to prune, return None (all months) without evaluating ``df``.
        """
        if not any(self.folders_per_month(table)):
            return None
        months_df = (
            df.select(_month_partition_expr(table).alias("month"))
            .distinct()
            .selectExpr("string(month)")
        )
        return {month or _NULL_PARTITION for (month,) in months_df.collect()}

    def folders_per_month(self, table: Table) -> Counter[str | None]:
        """Count the directories in each month partition. Unpartitioned directories are counted under None."""
        return Counter(map(_parse_partition_month, self._listed(table)))

    def retired_folders(self) -> list[str]:
        """List unreferenced directories: overwritten data, and failed or in-progress writes."""
        referenced = {
            folder for table in self.tables.values() for folder in self.folders(table)
        }
        written = self._files.glob(
            f"{escape_glob(self.root)}/table=*/{{write=*,month=*/write=*}}"
        )
        return [folder for folder in written if folder not in referenced]

    def attach(self, sources: Mapping[Table, Sequence[str]]) -> None:
        """Register existing Parquet files or directories as read-only table data without copying them."""
        with self._lock:
            folders = {}
            for table, paths in sources.items():
                qualified_paths = [
                    FileSystem(self.spark, path).qualified(path) for path in paths
                ]
                folders[table] = list(
                    dict.fromkeys(self._listed(table) + qualified_paths)
                )
            self._publish(folders, {})

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Commit a single append and read back only the new rows."""
        return self._scan(table, self.commit(Append(table, df))[table])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and read back its new contents."""
        self.commit(Replace(table, df))
        return self.read(table)

    def commit(self, *changes: Change, marks: Markers | None = None) -> TableFolders:
        """Write the changes in parallel, then publish them atomically with the progress markers.

        Returns the directories written for each table.
        """
        fan_outs = [change for change in changes if isinstance(change, Distribute)]
        changes = [change for change in changes if not isinstance(change, Distribute)]
        changes += [append for change in fan_outs for append in change.appends()]
        if len({change.table.name for change in changes}) < len(changes):
            raise ValueError("A commit may change each table only once.")
        with ExitStack() as stack, ThreadPoolExecutor() as pool:
            # A micro-batch DataFrame is bound to its streaming query's own session.
            for session in {
                change.rows.sparkSession
                for change in changes
                if change.rows is not None
            }:
                stack.enter_context(
                    changed_setting(session, _OPEN_FILES_SETTING, _OPEN_FILES)
                )
            # A task buffers its whole split when caching, or when sorting because months outnumber open writers.
            for session in {
                change.rows.sparkSession
                for change in (*fan_outs, *filter(self._divides_by_month, changes))
            }:
                stack.enter_context(small_splits(session))
            for change in fan_outs:
                stack.callback(change.rows.unpersist)
                change.rows.persist().select().write.format("noop").mode(
                    "append"
                ).save()
            inherit_job_group = inheritable_thread_target(self.spark)
            futures = {
                change.table: pool.submit(inherit_job_group(self._write), change)
                for change in changes
            }
            written = {table: future.result() for table, future in futures.items()}
        with self._lock:
            retained = {table: self._listed(table) for table in written}
            for change in changes:
                if isinstance(change, Replace):
                    retained[change.table] = [
                        folder
                        for folder in retained[change.table]
                        if not _matches_partition_filter(
                            folder, change.months, change.attached
                        )
                    ]
            self._publish(
                {table: retained[table] + written[table] for table in written},
                marks or {},
            )
        return {
            table: list(map(self._absolute, folders))
            for table, folders in written.items()
        }

    def _divides_by_month(self, change: Append | Replace) -> bool:
        """Return whether a month-partitioned write involves new or attached data, whose files may span any months."""
        if change.rows is None or not change.table.monthly_by:
            return False
        return isinstance(change, Append) or None in self.folders_per_month(
            change.table
        )

    def _write(self, change: Append | Replace) -> list[str]:
        if change.rows is None:
            return []
        table, write_id = change.table, uuid.uuid4().hex
        df = _enforce_schema(change.rows, table)
        table_path = f"{self.root}/table={table.name}"
        if not table.monthly_by:
            df.write.options(**_FILE_OPTIONS).parquet(f"{table_path}/write={write_id}")
            return [f"table={table.name}/write={write_id}"]
        partition_cols = {"month": _month_partition_expr(table), "write": lit(write_id)}
        df.withColumns(partition_cols).write.options(**_FILE_OPTIONS).partitionBy(
            *partition_cols
        ).mode("append").parquet(table_path)
        written = self._files.glob(
            f"{escape_glob(table_path)}/month=*/write={write_id}"
        )
        return [folder.removeprefix(f"{self.root}/") for folder in written]

    def _publish(self, folders: TableFolders, marks: Markers) -> None:
        schemas = {
            table.name: {"columns": table.columns, "monthly_by": table.monthly_by}
            for table in folders
        }
        manifest = {
            "version": self.version + 1,
            "schemas": self._manifest["schemas"] | schemas,
            "folders": self._manifest["folders"]
            | {table.name: paths for table, paths in folders.items()},
            "marks": {**self._manifest["marks"], **marks},
        }
        temp_path = f"{self.root}/_manifests/{uuid.uuid4().hex}.draft"
        self._files.write_text(temp_path, json.dumps(manifest, indent=1))
        try:
            self._files.rename(
                temp_path, f"{self.root}/_manifests/{manifest['version']:010d}.json"
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job changed {self.root}; nothing was committed."
            ) from error
        self._manifest = manifest

    def _listed(self, table: Table) -> list[str]:
        return self._manifest["folders"].get(table.name, [])

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(*map(escape_glob, folders))
        # A false filter tells the optimizer the table is empty, so it can eliminate joins and unions with it.
        return df if folders else df.filter("false")

    def _absolute(self, folder: str) -> str:
        return folder if _is_attached(folder) else f"{self.root}/{folder}"


def _enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Validate ``df`` against the table's schema and select the declared columns."""
    actual_types = dict(df.dtypes)
    for name, sql_type in table.columns.items():
        if actual_types.get(name) != sql_type:
            raise TypeError(
                f"{table.name}.{name} must be {sql_type}, but is {actual_types.get(name, 'missing')}."
            )
    return df.selectExpr(*table.columns)


def _month_partition_expr(table: Table) -> Column:
    return trunc(table.monthly_by, "month")


def _parse_partition_month(folder: str) -> str | None:
    """Return the month of a store-managed directory, or None if it may hold rows from any month."""
    match = re.fullmatch(r"table=\w+/month=([^/]+)/write=\w+", folder)
    return match[1] if match else None


def _is_attached(folder: str) -> bool:
    """Return whether a manifest path is attached data (a full URI) rather than managed (relative to the root)."""
    return ":/" in folder


def _matches_partition_filter(folder: str, months: Months, attached: bool) -> bool:
    if _is_attached(folder):
        return attached
    return months is None or _parse_partition_month(folder) in (None, *months)
