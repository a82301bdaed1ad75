"""Unit tests for column expressions."""

import datetime
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from skyledger.functions import casts, geo, schedule
from skyledger.functions.measures import rounded_percent
from tests.rows import parse_date, make_df_from_tuples

POINT_COLUMNS = (("c0", "c1"), ("c2", "c3"))


def assert_function_outputs(spark, function, sql_type: str, cases: dict) -> None:
    """Assert that ``function`` returns the expected value for each key of ``cases`` (a value or argument tuple)."""
    arguments = [key if isinstance(key, tuple) else (key,) for key in cases]
    df = make_df_from_tuples(
        spark, arguments, **{f"c{n}": sql_type for n in range(len(arguments[0]))}
    )
    results = df.select(function(*map(col, df.columns))).collect()
    assert dict(zip(cases, (value for (value,) in results))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
class TestCasts:
    @pytest.fixture(autouse=True)
    def in_mode(self, configure, ansi):
        configure("spark.sql.ansi.enabled", ansi)

    def test_truncates_doubles_toward_zero(self, spark):
        cases = {
            2.7: 2,
            -2.7: -2,
            -(2.0**31): -(2**31),
            2.0**31: None,
            math.nan: None,
            math.inf: None,
            None: None,
        }
        assert_function_outputs(spark, casts.truncate_to_int, "double", cases)

    def test_parse_int_accepts_only_ascii_integers(self, spark):
        invalid_cases = dict.fromkeys(
            ["", "1.0", "1e2", "12A", "1 2", "12\n", "١٢", "2147483648", None]
        )
        assert_function_outputs(
            spark,
            casts.parse_int,
            "string",
            {"007": 7, " +12 ": 12, "-3": -3} | invalid_cases,
        )

    def test_parse_double_accepts_only_decimal_numbers(self, spark):
        invalid_cases = dict.fromkeys(["", ".", "12d", "0x1p3", "nan", "1,5", None])
        assert_function_outputs(
            spark,
            casts.parse_double,
            "string",
            {"1.5": 1.5, "-.5": -0.5, "5.": 5.0, "1e3": 1000.0} | invalid_cases,
        )

    def test_parse_date_accepts_only_valid_full_iso_dates(self, spark):
        invalid_cases = dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024/02/29",
                "2024-02-29 ",
                "2024-02-29T00",
                "2024",
            ]
        )
        assert_function_outputs(
            spark,
            casts.parse_date,
            "string",
            {"2024-02-29": parse_date("2024-02-29")} | invalid_cases,
        )

    def test_to_flag_is_true_for_nonzero_values(self, spark):
        assert_function_outputs(
            spark,
            casts.to_flag,
            "int",
            {1: True, 2: True, -1: True, 0: False, None: False},
        )


def test_weekday_codes(spark):
    assert_function_outputs(
        spark,
        schedule.weekday_code,
        "string",
        {"Sunday": 0, "Saturday": 6, "sunday": -1, "Sun": -1, "": -1},
    )


def test_day_parts(spark):
    hours_by_part = {
        "Night": (0, 5, 24),
        "Morning": (6, 11),
        "Afternoon": (12, 17),
        "Evening": (18, 23),
        None: (-1, 25, None),
    }
    assert_function_outputs(
        spark,
        schedule.day_part,
        "int",
        {hour: part for part, hours in hours_by_part.items() for hour in hours},
    )


def test_flight_hours_wrap_over_midnight(spark):
    df = make_df_from_tuples(
        spark,
        [(22, 3), (8, 8), (0, 24), (24, 0), (8, None)],
        departure_hour="int",
        arrival_hour="int",
    )
    assert [hours for (hours,) in df.select(schedule.flight_hours()).collect()] == [
        5,
        0,
        24,
        0,
        None,
    ]


def test_clock_round_trip_preserves_hour_in_dst_gap(spark):
    def round_trip_2am(date):
        return schedule.clock_time(
            schedule.clock_hour(schedule.clock_time(schedule.midnight_clock(date) + 2))
        )

    dates = ("2024-03-10", "1969-12-31")
    assert_function_outputs(
        spark,
        round_trip_2am,
        "date",
        {date: datetime.datetime.fromisoformat(f"{date} 02:00") for date in dates},
    )


def test_percentages_round_half_up(spark):
    cases = {
        (1, 3): 33.33,
        (2, 3): 66.67,
        (201, 20_000): 1.01,
        (23, 160): 14.38,
        (0, 0): 0.0,
        (None, None): 0.0,
    }
    assert_function_outputs(spark, rounded_percent, "bigint", cases)


def test_great_circle(spark):
    cases = {
        (0, 0, 0, 1): Decimal("111.195"),
        (0, 179.5, 0, -179.5): Decimal("111.195"),
        (12.5, 30, -12.5, -150): Decimal("20015.087"),
        (45, 45, 45, 45): Decimal(0),
        (None, 0, 0, 0): None,
    }
    assert_function_outputs(
        spark, lambda *_: geo.great_circle(*POINT_COLUMNS), "double", cases
    )
    geo.register_sql_functions(spark)
    assert_function_outputs(
        spark, lambda *_: expr("great_circle_km(c2, c3, c0, c1)"), "double", cases
    )


def test_great_circle_in_miles(spark):
    assert_function_outputs(
        spark,
        lambda *_: geo.great_circle(*POINT_COLUMNS, unit="miles"),
        "double",
        {(0, 0, 0, 1): Decimal("69.093")},
    )


def test_long_haul_threshold_is_exclusive(spark):
    cases = {1000.0: False, 1000.001: True, 12000.5: True, None: None}
    assert_function_outputs(spark, geo.is_long_haul, "double", cases)
    geo.register_sql_functions(spark)
    assert_function_outputs(spark, lambda _: expr("is_long_haul(c0)"), "double", cases)


def test_infers_unit_from_ratio_to_actual_distance(spark):
    assert_function_outputs(
        spark,
        geo.unit_of,
        "double",
        {1.04: "km", 0.6: "miles", 0.8: "unknown", None: "unknown"},
    )
