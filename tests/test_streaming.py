"""Tests that streaming jobs produce the same tables regardless of arrival order, crashes, and restarts."""

import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.definitions import sql_definition
from skyledger.schemas import AIRLINES, RAW_FLIGHTS
from skyledger.sources.dataset import stream_table
from skyledger.sources.store import Store
from skyledger.streaming import monitors, records, sessions
from skyledger.streaming.sinks import run_available_now
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb
from tests.rows import airport, make_raw_flight, read_rows, to_arrow

JOBS = {
    "stream_airline_delay": (monitors.track_airline_delay, None),
    "stream_daily_cancellations": (
        monitors.track_daily_cancellations,
        monitors.DAILY_CANCELLATIONS,
    ),
    "stream_disruption_alerts": (
        monitors.track_disruptions,
        monitors.DISRUPTION_WINDOWS,
    ),
    "stream_aircraft_positions": (
        monitors.track_positions,
        monitors.AIRCRAFT_POSITIONS,
    ),
    "stream_dedupe_flights": (records.pass_on_once, records.DISTINCT_FLIGHTS),
    "stream_latest_flight_status": (records.track_status, records.FLIGHT_STATUS),
    "stream_aircraft_duty_sessions": (
        sessions.track_duty_sessions,
        sessions.DUTY_SESSIONS,
    ),
}


@contextmanager
def crash_after_commit():
    """Fail the stream after the store commits a micro-batch but before Spark records it in the checkpoint."""
    original_commit = Store.commit

    def commit_and_crash(store, *changes, marks):
        original_commit(store, *changes, marks=marks)
        raise ConnectionError("the crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the crash"
    ):
        patch.setattr(Store, "commit", commit_and_crash)
        yield


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that writes an input file and runs a job on all available data, as if after a restart."""
    source_dir = tmp_path / "raw_flights.parquet"
    source_dir.mkdir()

    def write_and_run(job, rows):
        pq.write_table(
            to_arrow(RAW_FLIGHTS, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        reopened_store = Store(spark, store.root)
        run_available_now(
            job(stream_table(spark, str(tmp_path), RAW_FLIGHTS), reopened_store)
        )
        return reopened_store

    return write_and_run


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_after_out_of_order_input_and_crash(
    odd_dataset, store, feed, name
):
    job, table = JOBS[name]
    rows = read_rows(odd_dataset, RAW_FLIGHTS)
    random.Random(0).shuffle(rows)
    store.attach({AIRLINES: [f"{odd_dataset}/airlines.parquet"]})
    with crash_after_commit():
        feed(job, rows[::2])
    final_store = feed(job, rows[1::2])
    result_df = (
        final_store.read(table) if table else monitors.read_airline_delay(final_store)
    )
    assert_matches_sql(result_df, connect_duckdb(odd_dataset), sql_definition(name))


def test_late_record_merges_sessions_across_month_boundary_without_rewriting_other_months(
    feed,
):
    departure_times = [
        ("2023-11-20", 9),
        ("2024-01-31", 18),
        ("2024-02-01", 6),
        ("2024-02-01", 13),
    ]
    store_before = feed(
        sessions.track_duty_sessions,
        [make_raw_flight(flight_date=d, departure_hour=h) for d, h in departure_times],
    )
    store_after = feed(
        sessions.track_duty_sessions,
        [make_raw_flight(flight_date="2024-01-31", departure_hour=24)],
    )
    sessions_df = store_after.read(sessions.DUTY_SESSIONS).selectExpr(
        "hour(first_departure)", "hour(last_departure)", "n_flights"
    )
    assert_rows(sessions_df, [(9, 9, 1), (18, 6, 3), (13, 13, 1)])
    november = {"2023-11-01"}
    assert store_after.folders(
        sessions.DUTY_SESSIONS, november
    ) == store_before.folders(sessions.DUTY_SESSIONS, november)


def test_late_record_rewrites_only_its_month_partition(feed):
    table = monitors.DAILY_CANCELLATIONS
    store_before = feed(
        monitors.track_daily_cancellations,
        [make_raw_flight(), make_raw_flight(flight_date="2024-06-01")],
    )
    store_after = feed(
        monitors.track_daily_cancellations, [make_raw_flight(cancelled=1)]
    )
    assert_rows(
        store_after.read(table).select("n_flights", "percent_of_cancelled"),
        [(2, 50.0), (1, 0.0)],
    )
    assert store_after.folders(table, {"2024-06-01"}) == store_before.folders(
        table, {"2024-06-01"}
    )


def test_restart_with_different_checkpoint_raises(spark, store, feed, tmp_path):
    final_store = feed(records.track_status, [make_raw_flight()])
    writer = records.track_status(
        stream_table(spark, str(tmp_path), RAW_FLIGHTS), final_store
    )
    with pytest.raises(StreamingQueryException, match="lost or replaced"):
        run_available_now(
            writer.option("checkpointLocation", str(tmp_path / "another"))
        )
