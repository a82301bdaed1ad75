"""Schemas of the raw, staging and stored tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table's name and its columns with their SQL types.

    ``monthly_by`` is the date column that the store uses to partition the table by month.
    """

    name: str
    columns: dict[str, str] = field(hash=False)
    monthly_by: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame, monthly_by: str | None = None) -> "Table":
        """Create a table definition from the schema of ``df``."""
        return cls(name, dict(df.dtypes), monthly_by)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


DELAY_CAUSES = ("air_system", "security", "airline", "late_aircraft", "weather")
CAUSE_COLUMNS = tuple(f"{cause}_delay" for cause in DELAY_CAUSES)
DELAY_COLUMNS = ("departure_delay", "arrival_delay", *CAUSE_COLUMNS)
HOUR_COLUMNS = ("departure_hour", "arrival_hour")
FLAG_COLUMNS = ("diverted", "cancelled")

ROUTE_COLUMNS = ("origin_airport", "destination_airport")
FLIGHT_KEY_COLUMNS = ("flight_date", "airline", "flight_number", *ROUTE_COLUMNS)

AIRPORT_CODE_LENGTH = 3
AIRLINE_CODE_LENGTH = 2

# The fields of the three kinds of source CSV file, in file order.
FLIGHT_FIELDS = {
    "flight_date": "string",
    "day_of_week": "string",
    "airline": "string",
    "flight_number": "string",
    "tail_number": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "departure_delay": "double",
    "distance": "double",
    "arrival_delay": "double",
    "diverted": "int",
    "cancelled": "int",
    "cancellation_reason": "string",
    "air_system_delay": "double",
    "security_delay": "double",
    "airline_delay": "double",
    "late_aircraft_delay": "double",
    "weather_delay": "double",
    "departure_hour": "double",
    "arrival_hour": "double",
}
AIRPORT_FIELDS = {
    "iata": "string",
    "name": "string",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
}
AIRLINE_FIELDS = {"iata": "string", "name": "string"}

RAW_FLIGHTS = Table("raw_flights", {**FLIGHT_FIELDS, "drop_date": "date"})
RAW_AIRPORTS = Table(
    "raw_airports", {"row_no": "bigint", **AIRPORT_FIELDS, "drop_date": "date"}
)
RAW_AIRLINES = Table(
    "raw_airlines", {"row_no": "bigint", **AIRLINE_FIELDS, "drop_date": "date"}
)
LANDING_LINES = Table(
    "landing_lines", {"file_path": "string", "line_no": "bigint", "line_text": "string"}
)

FLIGHTS = Table(
    "flights",
    {
        "flight_date": "date",
        "day_of_week": "int",
        "airline": "string",
        "flight_number": "int",
        "tail_number": "string",
        "origin_airport": "string",
        "destination_airport": "string",
        "departure_delay": "int",
        "arrival_delay": "int",
        "distance": "decimal(8,3)",
        "is_long_haul": "boolean",
        "diverted": "boolean",
        "cancelled": "boolean",
        "cancellation_reason": "string",
        "air_system_delay": "int",
        "security_delay": "int",
        "airline_delay": "int",
        "late_aircraft_delay": "int",
        "weather_delay": "int",
        "departure_hour": "int",
        "arrival_hour": "int",
    },
    monthly_by="flight_date",
)
AIRPORTS = Table(
    "airports",
    {**AIRPORT_FIELDS, "latitude": "decimal(10,6)", "longitude": "decimal(10,6)"},
)
AIRLINES = Table("airlines", AIRLINE_FIELDS)
CITIES = Table("cities", {"id": "bigint", "name": "string"})

# Maps each foreign key column of flights to the table whose ``iata`` column it references.
FOREIGN_KEYS = {
    "origin_airport": AIRPORTS,
    "destination_airport": AIRPORTS,
    "airline": AIRLINES,
}

# Defaults stored in the flights table for values missing from the source.
FLIGHT_DEFAULTS = dict.fromkeys((*DELAY_COLUMNS, "distance", *FLAG_COLUMNS), 0)

# Staged distances stay doubles: they may be missing, or too large for the stored decimal.
TEMP_FLIGHTS = Table("temp_flights", {**FLIGHTS.columns, "distance": "double"})
TEMP_AIRPORTS = Table("temp_airports", RAW_AIRPORTS.columns)
TEMP_AIRLINES = Table("temp_airlines", RAW_AIRLINES.columns)
TEMP_CITIES = Table("temp_cities", {"name": "string"})
STAGING_TABLES = (TEMP_FLIGHTS, TEMP_AIRPORTS, TEMP_AIRLINES, TEMP_CITIES)

REJECTION_FIELDS = {"reject_reason": "string", "rejected_at": "date"}

# Rejected and quarantined flights keep all their columns so that they can be reprocessed later.
_REJECTED_FLIGHT_FIELDS = {
    "delivered_distance" if name == "distance" else name: sql_type
    for name, sql_type in TEMP_FLIGHTS.columns.items()
}
FLIGHTS_REJECTED = Table(
    "flights_rejected",
    _REJECTED_FLIGHT_FIELDS | REJECTION_FIELDS,
    monthly_by="rejected_at",
)
FLIGHTS_QUARANTINE = Table(
    "flights_quarantine",
    _REJECTED_FLIGHT_FIELDS | REJECTION_FIELDS,
    monthly_by="rejected_at",
)
AIRPORTS_QUARANTINE = Table(
    "airports_quarantine",
    {"iata": "string", "name": "string", "city": "string", **REJECTION_FIELDS},
)
ERROR_TABLES = (FLIGHTS_REJECTED, FLIGHTS_QUARANTINE, AIRPORTS_QUARANTINE)

# Tables that track the landing files of the staged batch, committed batches and the streaming load, respectively.
TEMP_FILES = Table(
    "temp_files", {"file_path": "string", "file_name": "string", "size_bytes": "bigint"}
)
HANDLED_FILES = Table("handled_files", {**TEMP_FILES.columns, "loaded_on": "date"})
FILE_LOG = Table(
    "file_log",
    {
        "file_path": "string",
        **dict.fromkeys(
            ("records", "dropped", "rejected", "quarantined", "committed"), "bigint"
        ),
    },
)
