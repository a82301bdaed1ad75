"""Detect malformed lines that the permissive CSV read silently converts to nulls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    size,
    struct,
    when,
)

from skyledger.functions.conditions import any_of
from skyledger.functions.measures import totals
from skyledger.operators.joins import broadcast_if_small
from skyledger.schemas import Table
from skyledger.scratch import materialize
from skyledger.sources.landing import NOT_BLANK, FileKind, LandingFolder
from skyledger.sources.store import Store

_ERROR_TYPES = ("short", "long", "bad_number")
BAD_RECORDS = Table(
    "bad_records",
    {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
        **{f"is_{error_type}": "boolean" for error_type in _ERROR_TYPES},
    },
)

_SPLIT_KEYS = ["file_path", "split"]


def audit_files(landing: LandingFolder, kind: FileKind, store: Store) -> DataFrame:
    """Write malformed lines from all files of the given kind to ``bad_records`` and return per-file counts.

    A line is malformed if it has too few or too many fields, or an unparseable numeric field. Files
    are read in splits, and only the malformed lines and one summary row per split are shuffled. Both
    come from a single scan, because split boundaries may differ between scans.
    """
    lines = _flag_malformed_lines(landing.read_lines(kind), kind)
    scan_summary = materialize(
        lines.groupBy(*_SPLIT_KEYS, "suspect").agg(
            count("*").alias("lines"),
            count_if("is_filled").alias("filled"),
            F.max("scan_no").alias("last_scan_no"),
            F.min(when(col("is_filled"), col("scan_no"))).alias("first_filled"),
        )
    )
    splits = _summarize_splits(scan_summary)
    flagged_lines = (
        scan_summary.dropna(subset="suspect")
        .select(*_SPLIT_KEYS, "suspect.*")
        .join(broadcast_if_small(splits), _SPLIT_KEYS)
    )
    flagged_records = flagged_lines.filter(
        ~col("scan_no").eqNullSafe(col("header_scan_no"))
    )
    bad_records = store.replace(
        BAD_RECORDS,
        flagged_records.withColumn("line_no", col("scan_no") + col("line_offset")),
    )

    error_flags = bad_records.selectExpr(
        "file_path",
        *(f"int(is_{name}) AS {name}_records" for name in _ERROR_TYPES),
        "1 AS malformed",
    )
    counts = splits.select("file_path", "records").unionByName(
        error_flags, allowMissingColumns=True
    )
    return counts.groupBy("file_path").agg(*totals(*counts.columns[1:]))


def _flag_malformed_lines(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Add ``is_filled`` (non-blank) and ``suspect`` (a malformed line and its error flags). Headers may be flagged too."""
    text = col("line_text")
    record = struct(
        text.rlike(NOT_BLANK).alias("is_filled"), kind.split(text).alias("fields")
    )
    # Use a generator function so that Spark doesn't re-parse the line for every field check.
    parsed = lines.select("*", inline(array(record)))

    fields = col("fields")
    numeric_fields = {
        name: kind.text_of(name, fields)
        for name, sql_type in kind.fields.items()
        if sql_type != "string"
    }
    parse_failures = (
        field.isNotNull() & kind.parse(name, field).isNull()
        for name, field in numeric_fields.items()
    )
    error_conditions = {
        "is_short": size(fields) < len(kind.fields),
        "is_long": size(fields) > len(kind.fields),
        "is_bad_number": any_of(parse_failures),
    }
    is_malformed = col("is_filled") & any_of(map(col, error_conditions))
    error_details = when(
        is_malformed, struct("scan_no", "line_text", *error_conditions)
    )
    return parsed.withColumns(error_conditions).withColumn("suspect", error_details)


def _summarize_splits(scan_summary: DataFrame) -> DataFrame:
    """Return each split's record count, offset from ``scan_no`` to line number, and header position if any."""
    splits = scan_summary.groupBy(*_SPLIT_KEYS).agg(
        *totals("lines", "filled"),
        F.max("last_scan_no").alias("last_scan_no"),
        F.min("first_filled").alias("first_filled"),
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split")
    header_scan_no = when(
        F.sum("filled").over(cumulative_window) == col("filled"), col("first_filled")
    )
    return splits.select(
        *_SPLIT_KEYS,
        (col("filled") - header_scan_no.isNotNull().cast("int")).alias("records"),
        (F.sum("lines").over(cumulative_window) - col("last_scan_no")).alias(
            "line_offset"
        ),
        header_scan_no.alias("header_scan_no"),
    )
