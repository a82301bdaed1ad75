"""The ``warc`` data source, which reads and writes one row per record.

Files are accessed through ``pyarrow.fs``, so paths can be local or on HDFS, S3 or any other
supported filesystem. Gzip streams aren't splittable, so the unit of work is a file; the writer
rolls over to a new file at ``maxFileBytes`` to keep files small.
"""

import gzip
import io
import operator
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.warc.records import (
    CorruptArchiveError,
    encode_record,
    read_records,
    split_block,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header fields exposed as top-level columns. All others go in the ``headers`` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMNS = {
    "file": "string",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_headers": "string",
    "payload": "binary",
}

PARTITION_BYTES = 2**27

_BLOCK_COLUMNS = ("http_headers", "payload")
_PUSHDOWN_COLUMNS = {"file", *HEADER_COLUMNS, "content_length"}
_BATCH_BYTES = 2**23
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}


def read_archives(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = COLUMNS,
    where: Column | str = "true",
    **options: str,
) -> DataFrame:
    """Read records from a file, or from every ``.warc`` and ``.warc.gz`` file under a directory.

    ``where`` predicates on ``file`` and header columns are pushed down and evaluated before a record's block
    is read. Blocks are only read if ``columns`` includes ``payload`` or ``http_headers``. Missing headers are
    null. A corrupt file fails the read; ``ignoreCorruptFiles="true"`` instead keeps the records before the error.
    """
    _register(spark)
    options.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(path)
        .where(where)
    )
    # Spark 4.1 caches one pushed-down reader per load, so a filter from one downstream query would silently
    # leak into the next. A generator blocks further filter pushdown, which makes the result safe to reuse.
    return records.selectExpr("inline(array(struct(*)))")


def write_archives(records: DataFrame, output_dir: str, **options: str) -> None:
    """Append ``records`` to a directory as new files. ``compression`` is ``gzip`` (per record) or ``none``.

    Accepts the columns returned by ``read_archives``. Missing or null columns are omitted from the record,
    and unknown columns are ignored. A null payload is written as empty.
    """
    _register(records.sparkSession)
    projected = records.select(*(name for name in COLUMNS if name in records.columns))
    projected.write.format("warc").mode("append").options(**options).save(output_dir)


def _register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(path, safe=":/@") if urlsplit(path).scheme else Path(path).absolute()
    )


class WarcDataSource(ds.DataSource):
    """Implements the ``warc`` format; prefer ``read_archives``. The schema can be any subset of ``COLUMNS``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever appended to.")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    """Bin-packs files into partitions and filters records on their headers before reading their blocks."""

    def __init__(self, options: dict[str, str], schema: pa.Schema):
        self.options, self.layout = options, schema
        self.tests: list[tuple[str, Callable]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for condition in filters:
            if compiled := _compile_filter(condition):
                self.tests.append(compiled)
            else:
                yield condition

    def partitions(self) -> list[ds.InputPartition]:
        filesystem, path = _resolve_path(self.options["path"])
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                info
                for info in entries
                if info.is_file and info.path.endswith((".warc", ".warc.gz"))
            ]
        files = [
            info
            for info in files
            if all(pred(info.path) for column, pred in self.tests if column == "file")
        ]
        avg_size = sum(info.size for info in files) / int(
            self.options.get("minPartitions", 1)
        )
        target_size = min(
            avg_size, int(self.options.get("maxPartitionBytes", PARTITION_BYTES))
        )
        groups, group_size = [[]], 0
        for info in sorted(files, key=lambda info: (-info.size, info.path)):
            if group_size and group_size + info.size > target_size:
                groups.append([])
                group_size = 0
            groups[-1].append(info.path)
            group_size += info.size
        return [ds.InputPartition(paths) for paths in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_path(self.options["path"])
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._read_file(filesystem, path):
                rows.append(row)
                batch_bytes += 1024 + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.layout)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.layout)

    def _read_file(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        needs_block = any(name in self.layout.names for name in _BLOCK_COLUMNS)
        try:
            with io.BufferedReader(filesystem.open_input_file(path), 2**18) as file:
                for headers, read_block in read_records(file):
                    extras = dict(headers)
                    row = {
                        column: extras.pop(name.lower(), None)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row |= {
                        "file": path,
                        "content_length": int(extras.pop("content-length")),
                        "headers": extras,
                    }
                    if all(pred(row[column]) for column, pred in self.tests):
                        if needs_block:
                            row.update(
                                zip(
                                    _BLOCK_COLUMNS,
                                    split_block(read_block(), row["content_type"]),
                                )
                            )
                        yield row
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if self.options.get("ignoreCorruptFiles", "false").lower() != "true":
                raise CorruptArchiveError(f"{path}: {error}") from error


def _compile_filter(condition: ds.Filter) -> tuple[str, Callable] | None:
    """Compile a filter to (column, predicate), or None if unsupported. The predicate returns None for SQL NULL."""
    if isinstance(condition, ds.Not):
        if not (inner := _compile_filter(condition.child)):
            return None
        return inner[0], lambda value: {True: False, False: True}.get(inner[1](value))
    column, *nested = condition.attribute
    if nested or column not in _PUSHDOWN_COLUMNS:
        return None
    if isinstance(condition, ds.IsNotNull):
        return column, lambda value: value is not None
    if isinstance(condition, ds.IsNull | ds.EqualNullSafe):
        return column, lambda value: value == getattr(condition, "value", None)
    if compare := _COMPARISONS.get(type(condition)):
        return column, lambda value: (
            None if value is None else compare(value, condition.value)
        )
    return None


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    """Commit message with the final paths of the files written by one successful task."""

    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Stages output as ``.open`` files, which readers ignore, and renames those from successful attempts on commit."""

    def __init__(self, options: dict[str, str]):
        self.options = options
        self.compress = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, output_dir = _resolve_path(self.options["path"])
        filesystem.create_dir(output_dir)
        max_file_size = int(self.options.get("maxFileBytes", PARTITION_BYTES))
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        paths = []
        for first_record in records:
            paths.append(
                f"{output_dir}/{uuid.uuid4().hex}.warc" + ".gz" * self.compress
            )
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", compression=None, buffer_size=2**20
            ) as file:
                file_size = file.write(first_record)
                while file_size < max_file_size and (record := next(records, None)):
                    file_size += file.write(record)
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, output_dir = _resolve_path(self.options["path"])
        filesystem.create_dir(output_dir)
        with ThreadPoolExecutor(32) as pool:
            paths = [path for message in messages for path in message.paths]
            list(pool.map(lambda path: filesystem.move(f"{path}.open", path), paths))

    def _encode(self, row: dict) -> bytes:
        fields = {
            name: row.get(column) for column, name in HEADER_COLUMNS.items()
        } | dict(row.get("headers") or ())
        http_headers = (
            f"{row['http_headers']}\r\n\r\n".encode()
            if row.get("http_headers")
            else b""
        )
        warc_headers = {
            name: value for name, value in fields.items() if value is not None
        }
        return encode_record(
            warc_headers, http_headers + (row.get("payload") or b""), self.compress
        )
