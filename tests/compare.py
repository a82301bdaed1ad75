"""Compare Spark results against DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} instead of {right}"


def assert_matches_sql(actual: DataFrame, connection, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql``."""
    duckdb_schema = [
        (name, dtype.lower())
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_schema
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_rows(actual, connection.sql(sql).fetchall())
