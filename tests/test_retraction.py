"""Tests that retracting a data drop reads and rewrites only the necessary data. All flights are synthetic."""

import pytest

from skyledger.catalog import QUERIES
from skyledger.plans.load.catch_up import load_drops
from skyledger.plans.load.staging import Batch
from skyledger.plans.maintenance.layout import rewrite_table
from skyledger.plans.maintenance.retraction import retract
from skyledger.schemas import FLIGHTS, RAW_AIRLINES, RAW_AIRPORTS, RAW_FLIGHTS
from skyledger.sources.dataset import IN_PLACE_SETTING
from tests.compare import assert_rows
from tests.rows import (
    airline,
    airport,
    parse_date,
    make_raw_flight,
    make_flight,
    make_table_df,
    seed_store,
    write_dataset,
)

REFERENCE_DATA = {
    "airports": [airport("AAA"), airport("BBB", 0, 1)],
    "airlines": [airline("XA"), airline("XB")],
}
EARLIER_FLIGHTS = [make_flight(), make_flight(), make_flight(flight_date="2023-12-01")]


@pytest.fixture
def loaded_drop(spark, store, tmp_path):
    """Attach the earlier flights to the store, then load a drop with two duplicates of one of them."""
    make_table_df(spark, FLIGHTS, EARLIER_FLIGHTS).write.parquet(f"{tmp_path}/older")
    seed_store(store).attach({FLIGHTS: [f"{tmp_path}/older"]})
    raw_df = make_table_df(spark, RAW_FLIGHTS, [make_raw_flight(), make_raw_flight()])
    load_drops(
        store,
        Batch(
            raw_df,
            make_table_df(spark, RAW_AIRPORTS, []),
            make_table_df(spark, RAW_AIRLINES, []),
        ),
    )
    return raw_df


def test_retract_does_not_rewrite_attached_flights(spark, store, loaded_drop, tmp_path):
    assert retract(store, loaded_drop, parse_date("2024-02-03"))
    assert store.folders(FLIGHTS) == [f"file:{tmp_path}/older"]
    assert_rows(store.read(FLIGHTS), make_table_df(spark, FLIGHTS, EARLIER_FLIGHTS))


def test_retract_removes_drop_after_table_rewrite(spark, store, loaded_drop):
    rewrite_table(store, FLIGHTS)
    assert retract(store, loaded_drop, parse_date("2024-02-03"))
    assert_rows(store.read(FLIGHTS), make_table_df(spark, FLIGHTS, EARLIER_FLIGHTS))


def test_report_scans_unaffected_flights_once(spark, tmp_path, configure):
    records = [
        make_raw_flight(),
        *[make_raw_flight(flight_date="2024-02-15", drop_date="2024-03-03")] * 20,
    ]
    dataset = write_dataset(
        tmp_path, **REFERENCE_DATA, flights=[make_flight()] * 30, raw_flights=records
    )
    configure("spark.sql.adaptive.enabled", "false")
    report_df = QUERIES["retract_drop"](spark, dataset)
    assert_rows(report_df, [("XA", 1, 50, 0, 0, 100)])
    scans = report_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        sum(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )
        == 51
    )


def test_report_handles_nulls_duplicates_and_reruns(spark, tmp_path, configure):
    stored_rows = [
        make_flight(airline=None),
        make_flight(airline=None),
        make_flight(flight_date=None),
        make_flight(arrival_hour=None),
    ]
    bad_drop = [
        make_raw_flight(airline="XB"),
        make_raw_flight(airline="XC"),
        make_raw_flight(airline=None),
        make_raw_flight(flight_date="?"),
    ]
    later_drop = [
        make_raw_flight(drop_date="2024-02-04"),
        make_raw_flight(airline="XC", drop_date="2024-02-04"),
    ]
    dataset = write_dataset(
        tmp_path,
        **REFERENCE_DATA,
        flights=stored_rows,
        raw_flights=bad_drop * 2 + later_drop,
    )
    configure(IN_PLACE_SETTING, "true")
    null_airline_row = (None, 0, 2, 0, 0, None)
    expected_first_run = [
        null_airline_row,
        ("XA", 2, 3, 0, 0, 4),
        ("XB", 2, 0, 0, 0, None),
        ("XC", 2, 0, 0, 1, None),
    ]
    assert_rows(QUERIES["retract_drop"](spark, dataset), expected_first_run)
    assert_rows(
        QUERIES["retract_drop"](spark, dataset),
        [null_airline_row, ("XA", 0, 3, 0, 0, 4), ("XC", 0, 0, 0, 1, None)],
    )


@pytest.mark.parametrize(
    ("stored", "expected"), [([], []), ([make_flight()], [("XA", 0, 1, 0, 0, 2)])]
)
def test_retract_is_noop_without_a_drop(spark, tmp_path, stored, expected):
    assert_rows(
        QUERIES["retract_drop"](
            spark, write_dataset(tmp_path, **REFERENCE_DATA, flights=stored)
        ),
        expected,
    )
