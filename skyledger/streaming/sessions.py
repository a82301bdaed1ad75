"""Sessionize a stream of departures into aircraft duty sessions.

Without a watermark, Spark's ``session_window`` must re-emit every session in each micro-batch.
Sessions can be merged as intervals, so each batch is merged into the stored sessions instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.measures import is_operated, totals
from skyledger.functions.schedule import clock_hour, clock_time
from skyledger.schemas import Table
from skyledger.sources.store import Change, Replace, Store
from skyledger.streaming.monitors import clean_with_event_time
from skyledger.streaming.sinks import build_store_writer

DUTY_SESSIONS = Table(
    "duty_sessions",
    {
        "tail_number": "string",
        "first_departure": "timestamp_ntz",
        "last_departure": "timestamp_ntz",
        "n_flights": "bigint",
        "delay_minutes": "bigint",
    },
    monthly_by="last_departure",
)

# Maximum gap between consecutive departures in the same session.
MAX_GAP_HOURS = 6

_BOUNDARY_COLUMNS = ("first_departure", "last_departure")


def track_duty_sessions(delivered: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each aircraft's sessions in ``duty_sessions``. A late-arriving record may merge two sessions."""

    def merge_batch(batch_df: DataFrame) -> list[Change]:
        min_departure, max_departure = (
            batch_df.agg(agg_fn("first_departure")).scalar()
            for agg_fn in (F.min, F.max)
        )
        candidates_df = store.read(DUTY_SESSIONS).filter(
            (col("last_departure") >= clock_time(min_departure - MAX_GAP_HOURS))
            & (col("first_departure") <= clock_time(max_departure + MAX_GAP_HOURS))
        )
        months = store.months_touched(DUTY_SESSIONS, candidates_df)
        existing_df = store.read(DUTY_SESSIONS, months).withColumns(
            {name: clock_hour(col(name)) for name in _BOUNDARY_COLUMNS}
        )
        sessions_df = merge_intervals(existing_df.unionByName(batch_df))
        return [
            Replace(
                DUTY_SESSIONS,
                sessions_df.withColumns(
                    {name: clock_time(col(name)) for name in _BOUNDARY_COLUMNS}
                ),
                months,
            )
        ]

    departures_df = (
        clean_with_event_time(delivered)
        .filter(is_operated())
        .selectExpr(
            "tail_number",
            *(f"departs AS {name}" for name in _BOUNDARY_COLUMNS),
            "1L AS n_flights",
            "bigint(departure_delay) AS delay_minutes",
        )
    )
    return build_store_writer(departures_df, store, DUTY_SESSIONS.name, merge_batch)


def merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each aircraft's intervals, in clock hours, that overlap or are at most ``MAX_GAP_HOURS`` apart.

    Intervals that start in the same ``MAX_GAP_HOURS`` time bucket always merge. Pre-aggregating them
    limits each window partition to four rows per day, however many flights share a tail number.
    """

    def aggregate_intervals(df: DataFrame, group_key: Column) -> DataFrame:
        bounds = (
            F.min("first_departure").alias("first_departure"),
            F.max("last_departure").alias("last_departure"),
        )
        grouped = df.withColumn("group", group_key).groupBy("tail_number", "group")
        return grouped.agg(*bounds, *totals("n_flights", "delay_minutes")).drop("group")

    buckets_df = aggregate_intervals(
        intervals_df, floor(col("first_departure") / MAX_GAP_HOURS)
    )
    aircraft_window = Window.partitionBy("tail_number").orderBy("first_departure")
    previous_end = F.max("last_departure").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "is_rested", col("first_departure") - previous_end > MAX_GAP_HOURS
    )
    return aggregate_intervals(flagged_df, count_if("is_rested").over(aircraft_window))
