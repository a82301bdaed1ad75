"""Tests for reports and analyses on small inputs with hand-calculated expected results."""

import datetime

from skyledger.operators.cleaning import clean
from skyledger.plans.operations import aircraft, airports, passengers, routes
from skyledger.plans.quality import senders
from skyledger.plans.reports import batch, flight_time
from skyledger.schemas import (
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    RAW_AIRLINES,
    RAW_AIRPORTS,
    RAW_FLIGHTS,
)
from tests.compare import assert_rows
from tests.rows import (
    airline,
    airport,
    parse_date,
    make_raw_flight,
    make_flight,
    make_table_df,
)


def make_cleaned_flights(spark, records):
    return clean(make_table_df(spark, RAW_FLIGHTS, records), keep=["drop_date"])


def test_ranks_airlines_by_delay_and_breaks_ties_by_code(spark):
    delays = [("XC", 10), ("XB", 20), ("XB", None), ("XA", -5), ("XD", 30), ("??", 99)]
    flights_df = make_cleaned_flights(
        spark,
        [
            make_raw_flight(airline=code, departure_delay=delay)
            for code, delay in delays
        ],
    )
    airlines_df = make_table_df(
        spark,
        RAW_AIRLINES,
        [airline("XD", name=None), *map(airline, ["XA", "XB", "XC", "XD"])],
    )
    assert batch.rank_airlines_by_delay(flights_df, airlines_df, limit=2).collect() == [
        ("XD", None, 30.0),
        ("XB", "XB Air", 10.0),
    ]
    assert (
        batch.rank_airlines_by_delay(flights_df, airlines_df, limit=None).count() == 4
    )


def test_ranks_airports_by_cancellation_rate_including_those_without_flights(spark):
    flights_df = make_cleaned_flights(
        spark,
        [
            make_raw_flight(cancelled=1),
            make_raw_flight(),
            make_raw_flight(),
            make_raw_flight("BBB-AAA", cancelled=2),
        ],
    )
    airports_df = make_table_df(
        spark, RAW_AIRPORTS, map(airport, ["CCC", "AAA", "AAA", "BBB"])
    )
    report_df = batch.rank_airports_by_cancellations(flights_df, airports_df).drop(
        "name"
    )
    assert report_df.collect() == [("BBB", 100.0), ("AAA", 33.33), ("CCC", 0.0)]


def test_ranks_day_parts_by_disruptions(spark):
    records = [
        make_raw_flight(departure_hour=hour, departure_delay=1, cancelled=1)
        for hour in (6, 0, 24)
    ]
    report_df = batch.rank_day_parts_by_disruptions(
        make_cleaned_flights(spark, [*records, make_raw_flight(departure_delay=0.5)])
    )
    assert report_df.collect() == [("Night", 2), ("Morning", 1)]


def test_chart_labels_are_offset_by_one_percent_of_longest_bar(spark):
    arrival_hours = {"XA": 4, "XB": 10, "XC": None}
    flights_df = make_table_df(
        spark,
        FLIGHTS,
        [
            make_flight(airline=code, arrival_hour=hour)
            for code, hour in arrival_hours.items()
        ],
    )
    totals_df = flight_time.hours_by_airline(
        flights_df, make_table_df(spark, AIRLINES, map(airline, [*arrival_hours, "XD"]))
    )
    chart_df = flight_time.with_label_positions(totals_df).select(
        "iata", "summary_time", "label_x"
    )
    assert_rows(chart_df, [("XA", 20, 20.2), ("XB", 2, 2.2), ("XC", None, None)])


def test_delay_chain_ends_at_first_leg_without_propagated_delay(spark):
    legs = [(6, 40, 0), (9, 30, 25), (12, 0, 20), (15, 10, 5), (18, 0, 7)]
    flights = [
        make_flight(
            departure_hour=hour, arrival_delay=delay, late_aircraft_delay=aircraft_delay
        )
        for hour, delay, aircraft_delay in legs
    ]
    chains_df = aircraft.delay_chains(make_table_df(spark, FLIGHTS, flights))
    result_df = chains_df.select(
        "departure_hour", "root_delay", "legs_affected", "knock_on_minutes"
    )
    assert_rows(result_df, [(6, 40, 2, 45), (15, 10, 1, 7)])


def test_hub_flight_bank_connects_all_spoke_pairs(spark):
    spokes = [f"S{n:02d}" for n in range(70)]
    inbound = [
        make_flight(f"{spoke}-HUB", departure_hour=20, arrival_hour=23)
        for spoke in spokes
    ]
    outbound = [
        make_flight(f"HUB-{spoke}", flight_date="2024-01-16", departure_hour=h)
        for spoke in spokes
        for h in (1, 3)
    ]
    result_df = passengers.connections(
        make_table_df(spark, FLIGHTS, inbound * 2 + outbound)
    )
    assert_rows(result_df, [("XA", "HUB", 2 * 70 * 69, 70 * 69, 2.0)])


def test_replacement_flight_departs_strictly_later_and_is_not_cancelled_or_diverted(
    spark,
):
    flights = [
        make_flight(cancelled=True),
        make_flight(flight_number=2),
        make_flight(flight_number=3, departure_hour=9, diverted=True),
        make_flight(flight_number=4, flight_date="2024-01-17"),
        make_flight(flight_number=5, flight_date="2024-01-18", cancelled=True),
    ]
    result_df = passengers.find_replacement_flights(
        make_table_df(spark, FLIGHTS, flights)
    )
    assert_rows(
        result_df.select("flight_number", "next_flight_number", "wait_hours"),
        [(1, 4, 48), (5, None, None)],
    )


def test_delay_percentiles_use_nearest_rank(spark):
    flights_df = make_table_df(
        spark,
        FLIGHTS,
        [make_flight(departure_delay=minutes) for minutes in range(1, 102)],
    )
    assert_rows(
        airports.compute_delay_percentiles(flights_df), [("AAA", 101, 51, 91, 100, 101)]
    )


def test_route_closes_and_reopens_around_month_without_flights(spark):
    flights_df = make_table_df(
        spark,
        FLIGHTS,
        [
            make_flight(flight_date=date)
            for date in ("2024-01-01", "2024-03-01", "2024-03-01")
        ],
    )
    changes_df = routes.detect_monthly_route_changes(flights_df).select(
        "flight_month", "route_change", "n_flights"
    )
    assert_rows(
        changes_df,
        [
            (parse_date("2024-02-01"), "closed", 1),
            (parse_date("2024-03-01"), "opened", 2),
        ],
    )


def test_flags_low_volume_when_airline_stops_sending_data(spark):
    mondays = [
        (parse_date("2024-01-01") + datetime.timedelta(weeks=n)).isoformat()
        for n in range(5)
    ]
    records = [make_raw_flight(flight_date=date) for date in mondays[:4]] * 20
    records += [
        make_raw_flight(airline="XB", flight_date=date)
        for date in (mondays[4], "2042-01-01")
    ]
    volumes_df = senders.compute_daily_volumes(make_cleaned_flights(spark, records))
    assert_rows(
        volumes_df.filter("is_short"), [("XA", parse_date(mondays[4]), 0, 20.0, True)]
    )


def test_counts_column_revisions_against_previous_drop(spark):
    distance_by_drop = {"2024-02-03": None, "2024-03-03": 600, "2024-04-03": 600}
    records = [
        make_raw_flight(drop_date=drop_date, distance=distance)
        for drop_date, distance in distance_by_drop.items()
    ]
    result_df = senders.count_column_revisions(
        make_cleaned_flights(spark, records)
    ).filter("revised > 0")
    assert_rows(result_df, [(parse_date("2024-03-03"), "distance", 1, 1)])


def test_suggested_code_fixes_count_releasable_flights(spark):
    quarantined_df = make_table_df(
        spark,
        FLIGHTS,
        [
            make_flight("aaa-BBB"),
            make_flight("aaa-aaa"),
            make_flight("BBB-aaa", airline="??"),
        ],
    )
    reference_dfs = make_table_df(
        spark, AIRPORTS, map(airport, ["AAA", "BBB"])
    ), make_table_df(spark, AIRLINES, [airline("XA")])
    assert_rows(
        senders.suggest_code_fixes(quarantined_df, *reference_dfs),
        [("airports", "aaa", 3, 2, "AAA"), ("airlines", "??", 1, 0, None)],
    )
