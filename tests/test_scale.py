"""Tests for the physical plans and fallbacks that keep the jobs efficient on large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col, try_to_date

from skyledger.catalog import QUERIES
from skyledger.definitions import sql_definition
from skyledger.operators.cleaning import clean
from skyledger.operators.duplicates import first_per_key
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.routing import route_flights
from skyledger.plans.maintenance.merging import (
    read_flights_on_matching_dates,
    find_new_flights,
)
from skyledger.plans.operations import aircraft
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    FLIGHT_KEY_COLUMNS,
    FLIGHTS,
    RAW_FLIGHTS,
)
from skyledger.sources.dataset import read_table
from tests.compare import assert_matches_sql, connect_duckdb
from tests.rows import make_flight, make_table_df

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def table(spark, odd_dataset):
    return lambda table_def: read_table(spark, odd_dataset, table_def)


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a query plan, with auto-broadcast and AQE off to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")

    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_report_pushes_down_cleaning_filters_and_prunes_columns(
    spark, odd_dataset, plan
):
    plan_text = plan(QUERIES["most_delayed_airlines"](spark, odd_dataset))
    assert (
        "LessThan(departure_hour,25.0)" in plan_text
        and "IsNotNull(tail_number)" in plan_text
    )
    assert "weather_delay" not in plan_text
    assert "TakeOrderedAndProject" in plan_text


def test_cleaning_and_routing_avoid_shuffle_and_stay_under_jit_limit(table, plan):
    dimension_dfs = (
        table(table_def).withColumn("known_from", try_to_date("name"))
        for table_def in (AIRPORTS, AIRLINES)
    )
    routed_df = route_flights(
        clean(table(RAW_FLIGHTS), keep=["drop_date"]), *dimension_dfs, col("drop_date")
    ).drop("day_part")
    assert "hashpartitioning" not in plan(routed_df)
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(routed_df, "codegen")))
        )
        < JIT_LIMIT_BYTES
    )


def test_lookup_is_broadcast_only_below_size_limit(table, plan):
    flights_df = table(FLIGHTS)
    airports_df = table(AIRPORTS).withColumnRenamed("iata", "origin_airport")
    assert "Broadcast" in plan(
        flights_df.join(broadcast_if_small(airports_df), "origin_airport")
    )
    assert "Broadcast" not in plan(
        flights_df.join(
            broadcast_if_small(airports_df, limit_bytes=100), "origin_airport"
        )
    )


def test_merges_push_down_batch_date_range_to_attached_flights_scan(
    spark, odd_dataset, store, plan
):
    store.attach({FLIGHTS: [f"{odd_dataset}/flights.parquet"]})
    batch_df = make_table_df(
        spark,
        FLIGHTS,
        [make_flight(flight_date="2024-02-10"), make_flight(flight_date="2024-02-20")],
    )
    for df in (
        read_flights_on_matching_dates(store, batch_df),
        find_new_flights(store, batch_df.selectExpr("*", "1 AS drop_date")),
    ):
        assert (
            "GreaterThanOrEqual(flight_date,2024-02-10), LessThanOrEqual(flight_date,2024-02-20)"
            in plan(df)
        )


def test_partial_deduplication_runs_before_shuffle(table, plan):
    plan_text = plan(
        first_per_key(table(FLIGHTS), FLIGHT_KEY_COLUMNS, ["tail_number"]), "simple"
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


@pytest.mark.parametrize(
    "name", ["aircraft_turnarounds", "knock_on_delay_chains", "aircraft_utilization"]
)
def test_aircraft_queries_shuffle_once_without_skew(spark, odd_dataset, plan, name):
    assert plan(QUERIES[name](spark, odd_dataset), "simple").count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    ["hub_connections", "rebook_cancelled_flights", "nearest_alternate_airports"],
)
def test_pairwise_queries_use_equi_joins_only(spark, odd_dataset, plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan(QUERIES[name](spark, odd_dataset))
    )


@pytest.mark.parametrize(
    ("name", "analysis"),
    [
        ("aircraft_turnarounds", aircraft.turnarounds),
        ("knock_on_delay_chains", aircraft.delay_chains),
    ],
)
def test_splitting_skewed_tail_number_preserves_results(
    spark, data_root, tmp_path, name, analysis
):
    connect_duckdb(str(data_root / "sf0.01")).execute(
        "COPY (SELECT * REPLACE (if(hash(flight_number) % 3 = 0, 'UNKNOWN', tail_number) AS tail_number) FROM flights) "
        f"TO '{tmp_path}/flights.parquet'"
    )
    result_df = analysis(read_table(spark, str(tmp_path), FLIGHTS), hot_rows=20)
    assert_matches_sql(result_df, connect_duckdb(str(tmp_path)), sql_definition(name))
