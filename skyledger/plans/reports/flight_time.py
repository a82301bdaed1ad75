"""Total flight hours per airline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.measures import n_flights
from skyledger.functions.schedule import flight_hours
from skyledger.operators.joins import with_airline_names
from skyledger.schemas import AIRLINES, FLIGHTS, Table
from skyledger.sources.store import Replace, Store

FLIGHT_TIME_CHART = Table(
    "flight_time_chart",
    {
        "iata": "string",
        "name": "string",
        "n_flights": "bigint",
        "summary_time": "bigint",
        "label_x": "double",
    },
)

# Key of the store marker that is set while a load's chart refresh is pending.
CHART_PENDING_KEY = "load/chart_due"

# The gap between a bar and its label, as a fraction of the longest bar.
LABEL_GAP = 0.01


def hours_by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return the flight count and total flight hours (``summary_time``) for each airline with flights."""
    hours = flights.groupBy("airline").agg(
        n_flights(), F.sum(flight_hours()).alias("summary_time")
    )
    return with_airline_names(hours, airlines).selectExpr(
        "airline AS iata", "name", "n_flights", "summary_time"
    )


def with_label_positions(hours: DataFrame) -> DataFrame:
    """Add ``label_x``, the x position of each total's label, just past the end of its bar."""
    # An unpartitioned window is safe here because there is only one row per bar.
    max_hours = F.max("summary_time").over(Window.partitionBy())
    return hours.withColumn("label_x", col("summary_time") + max_hours * LABEL_GAP)


def write_flight_time_chart(store: Store) -> str:
    """Write the chart data for the stored flights and return the output folder."""
    hours = hours_by_airline(store.read(FLIGHTS), store.read(AIRLINES))
    store.commit(
        Replace(FLIGHT_TIME_CHART, with_label_positions(hours)),
        marks={CHART_PENDING_KEY: False},
    )
    return store.folders(FLIGHT_TIME_CHART)[0]
