"""Streaming jobs with per-flight state, which is kept in the output table rather than on executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.cleaning import clean
from skyledger.schemas import (
    FLIGHT_FIELDS,
    FLIGHT_KEY_COLUMNS,
    FLIGHTS,
    TEMP_FLIGHTS,
    Table,
)
from skyledger.sources.store import Append, Change, Replace, Store
from skyledger.streaming.sinks import build_store_writer

DISTINCT_FLIGHTS = Table(
    "distinct_flights",
    {
        **{name: TEMP_FLIGHTS.columns[name] for name in FLIGHT_FIELDS},
        "day_part": "string",
        "is_long_haul": "boolean",
    },
    monthly_by="flight_date",
)

# Versions of a flight are compared by these fields in order; the maximum is the current version.
_STATUS_FIELDS = {
    "drop_date": "date",
    "cancelled": "boolean",
    "arrival_delay": "int",
    "departure_delay": "int",
}
FLIGHT_STATUS = Table(
    "flight_status",
    {
        **{name: FLIGHTS.columns[name] for name in FLIGHT_KEY_COLUMNS},
        **_STATUS_FIELDS,
        "deliveries": "bigint",
    },
    monthly_by="flight_date",
)


def pass_on_once(delivered: DataFrame, store: Store) -> DataStreamWriter:
    """Deduplicate cleaned flights across micro-batches and append new ones to ``distinct_flights``."""

    def deduplicate_batch(batch_df: DataFrame) -> list[Change]:
        existing_df = store.read(
            DISTINCT_FLIGHTS, store.months_touched(DISTINCT_FLIGHTS, batch_df)
        )
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            batch_df.withColumn("is_new", lit(True))
        )
        distinct_df = combined_df.groupBy(*DISTINCT_FLIGHTS.columns).agg(
            bool_and("is_new").alias("is_new")
        )
        return [Append(DISTINCT_FLIGHTS, distinct_df.filter("is_new"))]

    return build_store_writer(
        clean(delivered), store, DISTINCT_FLIGHTS.name, deduplicate_batch
    )


def track_status(delivered: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each flight's latest status by ``drop_date``, and its delivery count, into ``flight_status``."""

    def merge_batch(batch_df: DataFrame) -> list[Change]:
        months = store.months_touched(FLIGHT_STATUS, batch_df)
        merged_df = (
            store.read(FLIGHT_STATUS, months)
            .unionByName(batch_df)
            .groupBy(*FLIGHT_KEY_COLUMNS)
            .agg(
                F.max(struct(*_STATUS_FIELDS)).alias("status"),
                F.sum("deliveries").alias("deliveries"),
            )
        )
        return [Replace(FLIGHT_STATUS, merged_df.select("*", "status.*"), months)]

    valid_df = clean(delivered, keep=["drop_date"]).dropna(
        subset=list(FLIGHT_KEY_COLUMNS)
    )
    versions_df = valid_df.selectExpr(
        *FLIGHT_KEY_COLUMNS, *_STATUS_FIELDS, "1L AS deliveries"
    )
    return build_store_writer(versions_df, store, FLIGHT_STATUS.name, merge_batch)
