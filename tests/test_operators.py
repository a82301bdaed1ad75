"""Unit tests for the DataFrame operators, using small inputs with explicit expected results."""

import itertools
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, current_date, floor

from skyledger.operators import dimensions
from skyledger.operators.cleaning import clean, drop_statistics
from skyledger.operators.constraints import apply_defaults
from skyledger.operators.duplicates import first_per_key, last_per_key
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.operators.profiling import profile_columns
from skyledger.operators.routing import route_flights
from skyledger.operators.windows import add_running_aggregates
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    CITIES,
    FLIGHT_DEFAULTS,
    RAW_AIRPORTS,
    RAW_FLIGHTS,
)
from tests import brute_force
from tests.compare import assert_rows
from tests.rows import (
    airline,
    airport,
    parse_date,
    make_raw_flight,
    make_table_df,
    make_df_from_tuples,
)

EXISTING_AIRPORTS = [airport("AAA"), airport("BBB", 0, 10)]
INCOMING_AIRPORTS = [
    airport("AAA"),
    airport("AAA", name="Renamed", drop_date="2024-03-03"),
    airport("AAA", drop_date="2024-04-03"),
    airport("NEW", latitude=None),
    airport("NEW", 1.0000005, name="First valid", city="Beta"),
    airport("NEW", name="Second valid", city="Beta"),
    airport("LONG", city=None),
]


def test_cleaning_counts_each_dropped_record_under_first_failed_rule(spark):
    records = [
        make_raw_flight(tail_number=None, departure_hour=None),
        make_raw_flight("LONG-BBB", departure_hour=25),
        make_raw_flight("LONG-B"),
        make_raw_flight("AAA-B", airline="X"),
        make_raw_flight(airline="XA "),
        make_raw_flight(
            flight_date="soon",
            flight_number="n/a",
            departure_hour=24.9,
            departure_delay=None,
            distance=None,
        ),
        make_raw_flight(departure_hour=-0.5, departure_delay=-2.7, distance=1000.1),
    ]
    raw_df = make_table_df(spark, RAW_FLIGHTS, records)
    assert_rows(
        drop_statistics(raw_df), [(parse_date("2024-02-03"), 7, 1, 1, 1, 1, 1, 2)]
    )
    assert_rows(
        clean(raw_df).select(
            "flight_date",
            "flight_number",
            "departure_hour",
            "departure_delay",
            "is_long_haul",
        ),
        [(None, None, 24, 0, False), (parse_date("2024-01-15"), 1, 0, -2, True)],
    )


def test_each_flight_is_routed_to_one_table(spark):
    cases = [
        (make_raw_flight(distance=None), "flights", None, Decimal("1111.949"), True),
        (make_raw_flight(distance=1000.0004), "flights", None, Decimal(1000), False),
        (
            make_raw_flight(distance=1000.0005),
            "flights",
            None,
            Decimal("1000.001"),
            True,
        ),
        (
            make_raw_flight("???-BBB", airline="??"),
            "flights_quarantine",
            "origin airport not found",
            None,
            False,
        ),
        (
            make_raw_flight("AAA-bbb"),
            "flights_quarantine",
            "destination airport not found",
            None,
            False,
        ),
        (
            make_raw_flight(airline="xa"),
            "flights_quarantine",
            "airline not found",
            None,
            False,
        ),
        (
            make_raw_flight("???-BBB", flight_date="?"),
            "flights_rejected",
            "flight_date is null",
            None,
            False,
        ),
        (
            make_raw_flight(distance=99999.9995),
            "flights_rejected",
            "distance out of range",
            None,
            True,
        ),
        (
            make_raw_flight(cancellation_reason="A "),
            "flights_rejected",
            "cancellation_reason too long",
            None,
            False,
        ),
    ]
    flights_df = clean(make_table_df(spark, RAW_FLIGHTS, [case[0] for case in cases]))
    dimension_dfs = make_table_df(spark, AIRPORTS, EXISTING_AIRPORTS), make_table_df(
        spark, AIRLINES, [airline("XA")]
    )
    routed_df = route_flights(flights_df, *dimension_dfs, current_date())
    assert_rows(
        routed_df.select("table", "reject_reason", "distance", "is_long_haul"),
        [case[1:] for case in cases],
    )


@pytest.fixture
def airports(spark):
    return (
        make_table_df(spark, RAW_AIRPORTS, INCOMING_AIRPORTS),
        make_table_df(spark, AIRPORTS, EXISTING_AIRPORTS),
        AIRPORTS,
    )


def test_inserts_first_valid_row_for_new_key(airports):
    inserted_df = dimensions.find_rows_to_insert(*airports).select(
        "iata", "name", "latitude"
    )
    assert_rows(inserted_df, [("NEW", "First valid", Decimal("1.000001"))])


def test_conflict_statistics_account_for_every_row(airports):
    expected_counts = {
        "staged": 7,
        "invalid": 2,
        "conflicted": 3,
        "inserted": 1,
        "repeated": 1,
        "changed": 1,
    }
    assert (
        dimensions.conflict_statistics(*airports).first().asDict()
        == {"table_name": "airports"} | expected_counts
    )


def test_reverting_to_earlier_values_creates_new_version(airports):
    history_df = dimensions.version_history(*airports).filter("iata = 'AAA'")
    march = parse_date("2024-03-03")
    april = parse_date("2024-04-03")
    assert_rows(
        history_df.select("version_no", "name", "valid_from", "valid_to"),
        [
            (1, "AAA Field", None, march),
            (2, "Renamed", march, april),
            (3, "AAA Field", april, None),
        ],
    )


@pytest.mark.parametrize("ids", [(7, 7, -1), (0, 1, 2**63 - 1), (2**63 - 1,) * 3])
def test_new_cities_assigns_unused_ids_and_is_idempotent(spark, ids):
    cities_df = make_table_df(
        spark,
        CITIES,
        [
            {"id": city_id, "name": name}
            for city_id, name in zip(ids, ("Alpha", "Alpha", None))
        ],
    )
    city_names = ("Alpha", "ALPHA", "Beta", "Beta", "", None)
    airports_df = make_table_df(
        spark, RAW_AIRPORTS, [airport("AAA", city=name) for name in city_names]
    )
    new_rows = dimensions.new_cities(airports_df, cities_df).collect()
    assert sorted(row.name for row in new_rows) == ["", "ALPHA", "Beta"]
    assert len({row.id for row in new_rows} - {*ids, None}) == 3
    assert dimensions.new_cities(
        airports_df,
        cities_df.union(make_df_from_tuples(spark, new_rows, **CITIES.columns)),
    ).isEmpty()


def test_apply_defaults_fills_only_missing_values_and_only_once(spark):
    raw_df = make_table_df(
        spark,
        RAW_FLIGHTS,
        [make_raw_flight(distance=math.nan, cancelled=None, arrival_hour=None)],
    )
    filled_df = apply_defaults(raw_df, FLIGHT_DEFAULTS)
    columns = ("distance", "cancelled", "arrival_hour", "defaults_applied")
    assert_rows(filled_df.select(*columns), [(0.0, 0, None, 2)])
    assert_rows(
        apply_defaults(filled_df, FLIGHT_DEFAULTS).select(*columns), [(0.0, 0, None, 0)]
    )


def test_profile_treats_nan_as_missing_and_signed_zeros_as_equal(spark):
    rows = [(1, "ab", 0.0), (1, "ba", -0.0), (1, "", math.nan), (2, None, None)]
    profile_df = profile_columns(
        make_df_from_tuples(spark, rows, batch="int", text="string", number="double"),
        by="batch",
    )
    all_null_profiles = [(2, name, 1, 1, 0, None, None) for name in ("text", "number")]
    assert_rows(
        profile_df,
        [
            (1, "text", 3, 0, 3, 0.0, 2.0),
            (1, "number", 3, 1, 1, 0.0, 0.0),
            *all_null_profiles,
        ],
    )


def test_deduplication_keeps_whole_rows_and_sorts_nulls_lowest(spark):
    rows = [
        ("k", 1, "b"),
        ("k", 1, None),
        ("k", 2, "a"),
        ("k", 2, None),
        ("k", 2, "a"),
        (None, 5, "z"),
    ]
    df = make_df_from_tuples(spark, rows, key="string", version="int", text="string")
    assert_rows(
        first_per_key(df, ["key"], ["version"]), [("k", 1, None), (None, 5, "z")]
    )
    assert_rows(last_per_key(df, ["key"], ["version"]), [("k", 2, "a"), (None, 5, "z")])


@pytest.mark.parametrize("piece_size", [None, 1, 7])
def test_running_aggregates_are_independent_of_partition_splitting(spark, piece_size):
    rng = random.Random(0)
    rows = [
        (key, n, rng.choice([None, None, None, n, -n]))
        for key in "ab"
        for n in range(0, 60, 2)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, n, v in rows if k == key and n < position and v is not None
        ]
        expected.append(
            (key, position, value, sum(preceding), preceding[-1] if preceding else None)
        )
    result_df = add_running_aggregates(
        make_df_from_tuples(spark, rows, key="string", position="int", value="int"),
        ["key"],
        ["position"],
        sums={"so_far": col("value")},
        latest={"last_seen": col("value")},
        split_by=floor(col("position") / piece_size) if piece_size else None,
    )
    assert_rows(result_df, expected)


def test_nearest_neighbours_handles_poles_antimeridian_and_duplicate_coordinates(spark):
    rng = random.Random(0)
    coords = [(rng.randint(-90, 90), rng.randint(-180, 180)) for _ in range(40)]
    coords += [(50 + rng.random() / 100, 8 + rng.random() / 100) for _ in range(20)]
    coords += [(90, 0), (90, 77), (0, 180), (0, -179.9), (200, 500), *[(10, 10)] * 8]
    coords_by_group = {"world": coords, "pair": [(0, 0), (0, 180)], "alone": [(1, 1)]}
    airports_by_group = {
        group: [airport(f"P{n:02d}", *coord) for n, coord in enumerate(members)]
        for group, members in coords_by_group.items()
    }
    expected = []
    for group, members in airports_by_group.items():
        for source in members:
            candidates = sorted(
                (brute_force.great_circle_km(source, target), target["iata"])
                for target in members
                if target != source
            )
            nearest = enumerate(itertools.islice(candidates, 3), 1)
            expected += [
                (group, source["iata"], rank, code, km) for rank, (km, code) in nearest
            ]
    points = [
        (group, row["iata"], row["latitude"], row["longitude"])
        for group, members in airports_by_group.items()
        for row in members
    ]
    points_df = make_df_from_tuples(
        spark,
        points,
        team="string",
        code="string",
        latitude="double",
        longitude="double",
    )
    assert_rows(nearest_neighbours(points_df, "team", "code", 3), expected)
