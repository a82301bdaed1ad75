"""Test queries on small synthetic datasets against hand-calculated results.

Unless overridden, each flight is XA 1 from AAA to BBB on Monday 2024-01-15, from 08:00 to 10:00,
on time, with a distance of 500 and a drop date of 2024-02-03.
"""

import datetime
import math
from decimal import Decimal

import pytest

from skyledger.catalog import QUERIES
from tests.compare import assert_rows
from tests.rows import (
    airline,
    airport,
    parse_date,
    make_raw_flight,
    make_flight,
    write_dataset,
)

JANUARY = parse_date("2024-01-01")
FEBRUARY = parse_date("2024-02-01")
APRIL = parse_date("2024-04-01")
REFERENCE_DATA = {
    "airports": [airport("AAA"), airport("BBB", 0, 1, city="Beta")],
    "airlines": [airline("XA")],
}

parse_timestamp = datetime.datetime.fromisoformat


def january_date(day: int) -> datetime.date:
    return JANUARY.replace(day=day)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_dataset(tmp_path, **(REFERENCE_DATA | tables))
    )


def test_primary_keys(query):
    duplicate_flights = [
        make_raw_flight(distance=math.nan),
        make_raw_flight(distance=math.nan, drop_date="2024-03-03"),
    ]
    other_flights = [
        make_raw_flight(flight_number="01"),
        make_raw_flight(airline=None),
        make_raw_flight(airline=None),
    ]
    airlines = [
        airline("XA"),
        airline("XA", name=None),
        airline("XA", name=None),
        airline("XA "),
    ]
    result_df = query(
        "check_primary_keys",
        raw_flights=duplicate_flights + other_flights,
        raw_airlines=airlines,
    )
    assert_rows(
        result_df,
        [
            ("raw_flights", "2024-01-15|XA|1|AAA|BBB", 2, 1),
            ("raw_airlines", "XA", 3, 2),
        ],
    )


def test_foreign_keys(query):
    records = [
        make_raw_flight(),
        make_raw_flight("NEW-NEW", airline="xa"),
        make_raw_flight("NEW-BBB"),
        make_raw_flight("DROPPED-BBB"),
    ]
    result_df = query(
        "check_foreign_keys",
        raw_flights=records,
        raw_airports=[airport("NEW", name=None)] * 2,
    )
    expected = [
        ("origin_airport", "NEW", 2, True),
        ("destination_airport", "NEW", 1, True),
    ]
    assert_rows(result_df, [*expected, ("airline", "xa", 1, False)])


def test_column_constraints(query):
    records = [
        make_raw_flight(distance=99999.9994, cancellation_reason="😀"),
        make_raw_flight(distance=None),
    ]
    records.append(
        make_raw_flight(
            distance=-99999.9996, cancellation_reason="A ", flight_date="never"
        )
    )
    result_df = query(
        "check_column_constraints",
        raw_flights=records,
        raw_airports=[airport(None, math.inf, None)],
    )
    assert result_df.count() == 15
    expected = [
        ("flights", "flight_date", "not_null", 3, 1),
        ("flights", "cancellation_reason", "max_length", 3, 1),
        ("flights", "distance", "decimal_range", 3, 1),
        ("airports", "iata", "not_null", 1, 1),
        ("airports", "latitude", "decimal_range", 1, 1),
        ("airports", "longitude", "not_null", 1, 1),
    ]
    assert_rows(result_df.filter("violations > 0"), expected)


def test_late_rows(query):
    records = [make_raw_flight(flight_number=number) for number in ("1", "2", "2", "?")]
    records += [
        make_raw_flight(flight_number=number, drop_date="2024-03-01")
        for number in ("2", "3")
    ]
    result_df = query("late_rows_by_drop", raw_flights=records, flights=[make_flight()])
    assert_rows(
        result_df,
        [
            (parse_date("2024-02-03"), JANUARY, 3, 1, 19, False),
            (parse_date("2024-03-01"), JANUARY, 2, 1, 46, True),
        ],
    )


def test_low_volume_day_is_flagged_once_baseline_exists(query):
    daily_counts = {1: 1, 8: 400, 15: 100, 22: 250}
    records = [
        make_raw_flight(flight_date=str(january_date(day)))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    expected = [
        (1, 1, None, False),
        (8, 400, None, False),
        (15, 100, 400.0, True),
        (22, 250, 250.0, False),
    ]
    assert_rows(
        query("daily_volume_check", raw_flights=records),
        [("XA", january_date(day), *rest) for day, *rest in expected],
    )


def test_consistency_audit(query):
    flights = [
        make_flight(departure_hour=24, arrival_hour=None, arrival_delay=9),
        make_flight(day_of_week=-1, cancelled=True, diverted=True, distance=0),
        make_flight(
            cancellation_reason="", arrival_hour=25, arrival_delay=5, weather_delay=5
        ),
        make_flight(
            arrival_delay=1, weather_delay=5, airline_delay=-5, departure_hour=-1
        ),
    ]
    assert_rows(
        query("flight_consistency_audit", flights=flights),
        [("XA", 4, 1, 1, 1, 1, 1, 2, 1)],
    )


def test_distance_units(query):
    # One degree on the equator is 111.195 km.
    flights = [make_flight(distance=distance) for distance in (0, 100, 120)] + [
        make_flight("AAA-AAA"),
        make_flight("AAA-???"),
    ]
    flights += [
        make_flight(airline="XB", distance=69),
        make_flight(airline="XC", distance=90),
    ]
    expected = [
        ("XA", 2, 100, 110, 120, "km"),
        ("XB", 1, 69, 69, 69, "miles"),
        ("XC", 1, 90, 90, 90, "unknown"),
    ]
    expected_ratios = [
        (code, count, *(distance / 111.195 for distance in distances), unit)
        for code, count, *distances, unit in expected
    ]
    assert_rows(query("distance_unit_audit", flights=flights), expected_ratios)


def test_monthly_partition_append_and_compaction(query):
    records = [
        make_raw_flight(),
        make_raw_flight(drop_date="2024-06-03", departure_delay=-4),
        make_raw_flight(airline="??"),
    ]
    tables = {
        "flights": [make_flight()],
        "raw_flights": [
            *records,
            make_raw_flight(flight_date="2024-02-01", distance=None),
        ],
    }
    imputed_distance = Decimal("111.195")
    expected_appended = [
        (JANUARY, 1, 2, 3, Decimal("1500.000")),
        (FEBRUARY, 0, 1, 1, imputed_distance),
    ]
    assert_rows(query("append_to_monthly_partitions", **tables), expected_appended)
    expected_compacted = [
        (JANUARY, 3, 2, Decimal("1500.000"), -4, 3, 1),
        (FEBRUARY, 1, 1, imputed_distance, 0, 1, 1),
    ]
    assert_rows(query("compact_flight_files", **tables), expected_compacted)


def test_retract_drop_preserves_identical_rows_from_other_loads(query):
    retracted_records = [
        make_raw_flight(),
        make_raw_flight(),
        make_raw_flight("AAA-NEW"),
        make_raw_flight(flight_number="?"),
    ]
    later_records = [
        record | {"drop_date": "2024-02-04"} for record in retracted_records[1:]
    ]
    late_airports = [airport("NEW", drop_date="2024-02-04")]
    result_df = query(
        "retract_drop",
        flights=[make_flight()],
        raw_flights=retracted_records + later_records,
        raw_airports=late_airports,
    )
    assert_rows(result_df, [("XA", 4, 3, 1, 0, 6)])


def test_turnarounds(query):
    flights = [
        make_flight(),
        make_flight(),
        make_flight(cancelled=True, departure_hour=1),
        make_flight(arrival_hour=None),
    ]
    flights += [
        make_flight("BBB-CCC", departure_hour=9, arrival_hour=1),
        make_flight(departure_hour=24, arrival_hour=3),
    ]
    expected = [
        (
            "T1",
            1,
            parse_timestamp("2024-01-15 08:00"),
            parse_timestamp("2024-01-15 10:00"),
            "AAA",
            "BBB",
            None,
            None,
        ),
        (
            "T1",
            2,
            parse_timestamp("2024-01-15 09:00"),
            parse_timestamp("2024-01-16 01:00"),
            "BBB",
            "CCC",
            -1,
            False,
        ),
        (
            "T1",
            3,
            parse_timestamp("2024-01-16 00:00"),
            parse_timestamp("2024-01-16 03:00"),
            "AAA",
            "BBB",
            -1,
            True,
        ),
    ]
    assert_rows(query("aircraft_turnarounds", flights=flights), expected)


def test_utilization(query):
    flights = [
        make_flight(),
        make_flight(departure_hour=23, arrival_hour=2),
        make_flight(flight_date=january_date(20), arrival_hour=25),
    ]
    flights += [
        make_flight(flight_date=january_date(17), cancelled=True),
        make_flight(flight_date="2024-02-28", arrival_hour=None),
    ]
    expected = [("T1", JANUARY, 3, 2, 5, 2.5, 4), ("T1", FEBRUARY, 1, 1, 0, 0.0, 0)]
    assert_rows(query("aircraft_utilization", flights=flights), expected)


def test_scorecard_ranks_ties_equally_and_compares_to_previous_calendar_month(query):
    flights = [
        make_flight(cancelled=True),
        make_flight(departure_delay=-6, diverted=True),
        make_flight(airline="XB"),
    ]
    flights += [
        make_flight(airline="XC"),
        make_flight(flight_date=FEBRUARY, departure_delay=1),
        make_flight(flight_date=APRIL),
    ]
    expected = [
        ("XA", JANUARY, "XA Air", 2, 1, 1, 1, 0.5, -3.0, 3, None),
        *(
            (code, JANUARY, None, 1, 0, 0, 0, 0.0, 0.0, 1, None)
            for code in ("XB", "XC")
        ),
        ("XA", FEBRUARY, "XA Air", 1, 0, 0, 1, 1.0, 1.0, 1, 0.5),
        ("XA", APRIL, "XA Air", 1, 0, 0, 0, 0.0, 0.0, 1, None),
    ]
    assert_rows(query("airline_monthly_scorecard", flights=flights), expected)


def test_delay_causes(query):
    flights = [
        make_flight(weather_delay=10, security_delay=10),
        make_flight(weather_delay=20, security_delay=-5),
    ]
    result_df = query(
        "delay_cause_breakdown", flights=[*flights, make_flight(airline="XB")]
    )
    zero_delay_causes = ("air_system", "airline", "late_aircraft")
    expected = [("XA", "weather", 30, 2, 0.75), ("XA", "security", 10, 1, 0.25)]
    expected += [("XA", cause, 0, 0, 0.0) for cause in zero_delay_causes]
    assert_rows(
        result_df,
        expected
        + [
            ("XB", cause, 0, 0, None)
            for cause in (*zero_delay_causes, "weather", "security")
        ],
    )


def test_cube_distinguishes_null_day_part_from_subtotal(query):
    flights = [
        make_flight(departure_hour=24, departure_delay=8),
        make_flight(departure_hour=25, cancelled=True),
    ]
    result_df = query("disruption_cube", flights=flights)
    assert result_df.count() == 8 * 2 + 8
    expected = [
        (13, "Night", 1, 0, 1, 8.0),
        (13, None, 1, 1, 1, 0.0),
        (15, None, 2, 1, 2, 4.0),
    ]
    assert_rows(
        result_df.filter("rolled_up IN (13, 15)").drop(
            "airline", "day_of_week", "is_long_haul"
        ),
        expected,
    )


def test_worst_routes_break_ties_by_code(query):
    flights = [make_flight(f"{origin}-BBB") for origin in "aEDCB"] + [
        make_flight("A-BBB", cancelled=True, arrival_delay=99)
    ]
    flights += [
        make_flight("Z-BBB", arrival_delay=7),
        make_flight("Z-BBB", arrival_delay=-20),
    ]
    expected = [
        ("XA", 1, "Z", "BBB", 2, 7),
        *(("XA", rank, code, "BBB", 1, 0) for rank, code in enumerate("BCDE", 2)),
    ]
    assert_rows(query("worst_routes_per_airline", flights=flights), expected)


def test_cancellation_reasons(query):
    flights = [
        make_flight(cancelled=True, cancellation_reason=reason)
        for reason in ("A", "A", "D", None, "a", "")
    ]
    flights.append(make_flight(flight_date=FEBRUARY, cancellation_reason="B"))
    expected = [
        ("AAA", JANUARY, 6, 6, 2, 0, 0, 1, 1, 2),
        ("AAA", FEBRUARY, 1, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(query("cancellation_reasons_by_airport", flights=flights), expected)


def test_rolling_cancellations_include_days_without_flights(query):
    flights = [
        make_flight(flight_date=JANUARY, cancelled=True),
        *(make_flight(flight_date=january_date(day)) for day in (1, 9)),
    ]
    expected = [
        (1, 2, 1, 2, 1, 50.0),
        *((day, 0, 0, 2, 1, 50.0) for day in range(2, 8)),
    ]
    expected += [(8, 0, 0, 0, 0, 0.0), (9, 1, 0, 1, 0, 0.0)]
    result_df = query("airport_rolling_cancellations", flights=flights)
    assert_rows(
        result_df, [("AAA", january_date(day), *rest) for day, *rest in expected]
    )


def test_streaks_end_at_half_disrupted_day_or_date_gap(query):
    flights = [
        make_flight(flight_date=january_date(day), departure_delay=1)
        for day in (1, 2, 2, 3, 4, 6, 7)
    ]
    flights += [make_flight(flight_date=january_date(day)) for day in (2, 3)]
    expected = [
        ("AAA", january_date(1), january_date(2), 2, 4, 3),
        ("AAA", january_date(6), january_date(7), 2, 2, 2),
    ]
    assert_rows(query("airport_disruption_streaks", flights=flights), expected)


def test_peak_hours_break_ties_by_earliest_hour_and_group_by_movement_month(query):
    flights = [
        make_flight(),
        make_flight("BBB-AAA", departure_hour=10, arrival_hour=12),
        make_flight(diverted=True),
    ]
    flights.append(
        make_flight(flight_date=january_date(31), departure_hour=23, arrival_hour=1)
    )
    expected = [
        ("AAA", JANUARY, parse_timestamp("2024-01-15 08:00"), 1, 0, 3),
        ("BBB", JANUARY, parse_timestamp("2024-01-15 10:00"), 1, 1, 2),
        ("BBB", FEBRUARY, parse_timestamp("2024-02-01 01:00"), 0, 1, 1),
    ]
    assert_rows(query("airport_peak_hours", flights=flights), expected)


def test_route_performance(query):
    flights = [
        make_flight(departure_delay=10, arrival_delay=4),
        make_flight(airline="XB", diverted=True, arrival_delay=99),
    ]
    result_df = query(
        "route_performance",
        flights=[
            *flights,
            make_flight("BBB-AAA", cancelled=True),
            make_flight("AAA-???"),
        ],
    )
    expected = [
        ("AAA", "BBB", "AAA Field", "Alpha", "BBB Field", "Beta", 2, 2, 0, 1, 4.0, 6.0),
        (
            "BBB",
            "AAA",
            "BBB Field",
            "Beta",
            "AAA Field",
            "Alpha",
            1,
            1,
            1,
            0,
            None,
            None,
        ),
    ]
    assert_rows(result_df, expected)


def test_market_share_combines_both_directions(query):
    flights = [make_flight(airline=code) for code in ("XC", "XB", "XA")] + [
        make_flight(cancelled=True),
        make_flight("AAA-AAA"),
    ]
    flights += [make_flight("BBB-AAA", airline=code) for code in ("XC", "XB")]
    expected = [
        ("Alpha", "Beta", 5, 3, "XB", 0.4, 0.36),
        ("Alpha", "Alpha", 1, 1, "XA", 1.0, 1.0),
    ]
    assert_rows(query("city_pair_market_share", flights=flights), expected)


def test_estimating_missing_hours_requires_two_distances(query):
    flights = [
        make_flight(),
        make_flight(distance=1500, departure_hour=22, arrival_hour=2),
        make_flight(arrival_hour=25),
    ]
    flights += [
        make_flight(distance=distance, arrival_hour=None)
        for distance in (0, 1000, 2000)
    ]
    flights += [
        make_flight(airline="XB"),
        make_flight(airline="XB", departure_hour=None),
    ]
    expected = [("XA", 2, 1.0, 0.002, 2, 8.0), ("XB", 1, None, None, 1, None)]
    assert_rows(query("estimate_missing_flight_hours", flights=flights), expected)


def test_streaming_airline_delay(query):
    records = [
        make_raw_flight(departure_delay=3.9),
        make_raw_flight(flight_date="never", departure_delay=None, cancelled=1),
    ]
    result_df = query(
        "stream_airline_delay", raw_flights=[*records, make_raw_flight(airline="xa")]
    )
    assert_rows(result_df, [("XA", "XA Air", 2, 1.5)])


def test_streaming_alerts_require_three_flights_and_majority_disrupted(query):
    delays_by_hour = {8: 0, 9: 1, 11: 1, 12: 0, 14: 0}
    records = [
        make_raw_flight(departure_hour=hour, departure_delay=delay)
        for hour, delay in delays_by_hour.items()
    ]
    result_df = query("stream_disruption_alerts", raw_flights=records)
    expected = [(3, 1, 0, False), (6, 3, 2, True), (9, 4, 2, False), (12, 2, 0, False)]
    assert_rows(
        result_df,
        [
            ("AAA", parse_timestamp(f"2024-01-15 {hour:02}:00"), *rest)
            for hour, *rest in expected
        ],
    )


def test_streaming_positions_break_ties_at_midnight(query):
    records = [
        make_raw_flight("AAA-CCC", departure_hour=24),
        make_raw_flight(flight_date="2024-01-17", cancelled=1),
    ]
    records.append(
        make_raw_flight(flight_date="2024-01-16", departure_hour=0, airline="XZ")
    )
    result_df = query("stream_aircraft_positions", raw_flights=records)
    assert_rows(
        result_df, [("T1", 2, parse_timestamp("2024-01-16 00:00"), "CCC", "XA")]
    )


def test_streaming_deduplicates_after_cleaning(query):
    records = [
        make_raw_flight(departure_delay=1.2),
        make_raw_flight(departure_delay=1.7, drop_date="2024-03-03"),
    ]
    records += [
        make_raw_flight(departure_delay=2),
        make_raw_flight(flight_number="?"),
        make_raw_flight(flight_number="!"),
    ]
    result_df = query("stream_dedupe_flights", raw_flights=records).select(
        "flight_number", "departure_delay"
    )
    assert_rows(result_df, [(1, 1), (1, 2), (None, 0)])


def test_streaming_status_uses_single_record_from_latest_drop(query):
    records = [
        make_raw_flight(cancelled=1, arrival_delay=99),
        make_raw_flight(flight_number="?"),
    ]
    records += [
        make_raw_flight(drop_date=APRIL, arrival_delay=5),
        make_raw_flight(drop_date=APRIL, departure_delay=50),
    ]
    result_df = query("stream_latest_flight_status", raw_flights=records)
    assert_rows(
        result_df, [(january_date(15), "XA", 1, "AAA", "BBB", APRIL, False, 5, 0, 3)]
    )
