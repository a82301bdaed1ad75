"""Builders for small test tables. Rows have default values, so a test overrides only the fields it checks."""

import datetime
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    CAUSE_COLUMNS,
    CITIES,
    FLIGHT_FIELDS,
    FLIGHTS,
    LANDING_LINES,
    RAW_AIRLINES,
    RAW_AIRPORTS,
    RAW_FLIGHTS,
    Table,
)
from skyledger.sources.store import Append, Store

DATASET_TABLES = (
    RAW_FLIGHTS,
    RAW_AIRPORTS,
    RAW_AIRLINES,
    LANDING_LINES,
    FLIGHTS,
    AIRPORTS,
    AIRLINES,
    CITIES,
)
FLIGHT_HEADER = ",".join(FLIGHT_FIELDS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(8,3)": pa.decimal128(8, 3),
    "decimal(10,6)": pa.decimal128(10, 6),
}

parse_date = datetime.date.fromisoformat


def make_flight(route: str = "AAA-BBB", **changes) -> dict:
    """Build a stored flight row for a route in ``origin-destination`` format."""
    origin, destination = route.split("-")
    return {
        "flight_date": "2024-01-15",
        "day_of_week": 1,
        "airline": "XA",
        "flight_number": 1,
        "tail_number": "T1",
        "origin_airport": origin,
        "destination_airport": destination,
        "departure_delay": 0,
        "arrival_delay": 0,
        "distance": 500,
        "is_long_haul": False,
        "diverted": False,
        "cancelled": False,
        "cancellation_reason": None,
        **dict.fromkeys(CAUSE_COLUMNS, 0),
        "departure_hour": 8,
        "arrival_hour": 10,
    } | changes


def make_raw_flight(route: str = "AAA-BBB", **changes) -> dict:
    """Build the same flight as ``make_flight`` in the raw source format."""
    raw_fields = {
        "day_of_week": "Monday",
        "flight_number": "1",
        "diverted": 0,
        "cancelled": 0,
    }
    return make_flight(route, **raw_fields, drop_date="2024-02-03") | changes


def airport(
    iata: str | None, latitude: float | None = 0, longitude: float | None = 0, **changes
) -> dict:
    """Build an airport row for the stored or raw table."""
    attributes = {
        "name": f"{iata} Field",
        "city": "Alpha",
        "latitude": latitude,
        "longitude": longitude,
    }
    return {"iata": iata, **attributes, "drop_date": "2024-02-03"} | changes


def airline(iata: str | None, **changes) -> dict:
    """Build an airline row for the stored or raw table."""
    return {"iata": iata, "name": f"{iata} Air", "drop_date": "2024-02-03"} | changes


def make_csv_line(route: str = "AAA-BBB", **changes) -> str:
    """Build a raw flight record as a CSV line."""
    record = make_raw_flight(route, **changes)
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in FLIGHT_FIELDS
    )


def _coerce_value(value, sql_type: str):
    if value is not None and sql_type.startswith("decimal"):
        return Decimal(str(value))
    return parse_date(value) if sql_type == "date" and isinstance(value, str) else value


def to_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of ``table``. ``row_no`` defaults to the 1-based position."""
    numbered_rows = [{"row_no": position} | row for position, row in enumerate(rows, 1)]
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(row[name], sql_type) for row in numbered_rows],
                _ARROW_TYPES[sql_type],
            )
            for name, sql_type in table.columns.items()
        }
    )


def make_table_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows, with the schema of ``table``."""
    return spark.createDataFrame(to_arrow(table, rows))


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    """Create a DataFrame from tuples, with the given column names and SQL types."""
    return make_table_df(
        spark, Table("rows", columns), (dict(zip(columns, row)) for row in rows)
    )


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in DATASET_TABLES:
        pq.write_table(
            to_arrow(table, tables.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: Path | str, table: Table) -> list[dict]:
    """Read a dataset table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def write_files(root: Path, files: dict[str, list[str]]) -> str:
    """Write text files under ``root`` from a mapping of relative paths to lines, and return the root path."""
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(root)


def landing_lines(files: dict[str, list[str]]) -> list[dict]:
    """Build ``landing_lines`` rows from a mapping of relative paths to lines."""
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def seed_store(store: Store, flights: Iterable[dict] = ()) -> Store:
    """Seed a store with airports AAA, BBB and CCC on the equator, airline XA, city Alpha and ``flights``."""
    rows_by_table = {
        AIRPORTS: [airport("AAA"), airport("BBB", 0, 10), airport("CCC", 0, 1)],
        AIRLINES: [airline("XA")],
        CITIES: [{"id": 1, "name": "Alpha"}],
        FLIGHTS: flights,
    }
    store.commit(
        *(
            Append(table, make_table_df(store.spark, table, rows).coalesce(1))
            for table, rows in rows_by_table.items()
        )
    )
    return store
