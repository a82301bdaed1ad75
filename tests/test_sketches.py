"""Tests that estimates stay within their stated error bounds, even when the sketches reach capacity."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from skyledger.plans.sketches import estimates, queries
from skyledger.schemas import FLIGHTS, RAW_FLIGHTS
from tests.compare import assert_rows
from tests.rows import parse_date, read_rows


def test_distinct_aircraft_count_is_exact_at_low_cardinality(spark, odd_dataset):
    tails_by_airport_month = defaultdict(list)
    for row in read_rows(odd_dataset, FLIGHTS):
        for month in (row["flight_date"].replace(day=1), None):
            tails_by_airport_month[row["origin_airport"], month].append(
                row["tail_number"]
            )
    expected = [
        (*key, len(tails), len(set(tails)))
        for key, tails in tails_by_airport_month.items()
    ]
    assert_rows(queries.approx_distinct_aircraft(spark, odd_dataset), expected)


def test_high_cardinality_sketches_have_bounded_size_and_ignore_duplicates(spark):
    flights_df = spark.range(90_000).selectExpr(
        "'HUB' AS origin_airport",
        "string(id % 60000) AS tail_number",
        "if(id < 45000, DATE '2024-01-05', DATE '2024-02-05') AS flight_date",
    )

    def estimate_aircraft_by_month(df):
        counts_df = estimates.estimate_distinct_aircraft(
            estimates.build_aircraft_sketches(df)
        )
        return dict(counts_df.select("flight_month", "aircraft").collect())

    baseline = estimate_aircraft_by_month(flights_df)
    assert baseline == pytest.approx(
        {
            parse_date("2024-01-01"): 45_000,
            parse_date("2024-02-01"): 45_000,
            None: 60_000,
        },
        rel=0.05,
    )
    assert (
        estimate_aircraft_by_month(flights_df.union(flights_df).coalesce(1)) == baseline
    )
    assert (
        estimates.build_aircraft_sketches(flights_df)
        .agg(F.max(length("sketch")))
        .first()[0]
        < 66_000
    )


def assert_quantiles(result_rows, delays_by_route):
    assert {tuple(row[:2]): row.n_flights for row in result_rows} == {
        route: len(delays) for route, delays in delays_by_route.items()
    }
    for row in result_rows:
        sorted_delays = sorted(delays_by_route[row[:2]])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * len(sorted_delays))
            max_rank = math.ceil((quantile + 0.005) * len(sorted_delays))
            assert estimate in sorted_delays[max(min_rank - 1, 0) : max_rank]


def test_route_quantiles_are_within_rank_error(spark, odd_dataset):
    delays_by_route = defaultdict(list)
    for row in read_rows(odd_dataset, FLIGHTS):
        if not row["cancelled"] and not row["diverted"]:
            delays_by_route[row["origin_airport"], row["destination_airport"]].append(
                row["arrival_delay"]
            )
    assert_quantiles(
        queries.approx_route_delay_quantiles(spark, odd_dataset).collect(),
        delays_by_route,
    )


def test_route_quantiles_when_row_count_exceeds_sketch_capacity(spark):
    flights_df = spark.range(100_000).selectExpr(
        "'A' AS origin_airport",
        "'B' AS destination_airport",
        "false AS cancelled",
        "false AS diverted",
        "int(id * id % 99991) AS arrival_delay",
    )
    delays_by_route = {("A", "B"): [n * n % 99991 for n in range(100_000)]}
    assert_quantiles(
        estimates.estimate_route_delay_quantiles(flights_df).collect(), delays_by_route
    )


def assert_heavy_hitters(result_rows, exact_counts: Counter):
    estimated_counts = {tuple(row[:2]): row.estimated_flights for row in result_rows}
    error_bound = exact_counts.total() / 2000
    assert {
        route for route, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimated_counts)
    assert all(
        exact_counts[route] >= error_bound
        and abs(estimate - exact_counts[route]) <= error_bound
        for route, estimate in estimated_counts.items()
    )


def test_busiest_routes(spark, odd_dataset):
    routes = [
        (row["origin_airport"], row["destination_airport"])
        for row in read_rows(odd_dataset, RAW_FLIGHTS)
    ]
    exact_counts = Counter(route for route in routes if None not in route)
    assert_heavy_hitters(
        queries.approx_busiest_routes(spark, odd_dataset).collect(), exact_counts
    )


def test_busiest_routes_when_cardinality_exceeds_sketch_capacity(spark):
    flights_df = spark.range(120_000).selectExpr(
        "CASE id % 1000 WHEN 0 THEN 'A:' WHEN 1 THEN 'A' WHEN 2 THEN '' ELSE string(id) END AS origin_airport",
        "CASE id % 1000 WHEN 0 THEN 'B' ELSE ':B' END AS destination_airport",
    )
    assert_heavy_hitters(
        estimates.estimate_busiest_routes(flights_df).collect(),
        Counter(map(tuple, flights_df.collect())),
    )
