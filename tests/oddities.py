"""Edge-case rows for each table. All rows, including the malformed lines, are synthetic test data."""

import math

from tests.rows import (
    FLIGHT_HEADER,
    airline,
    airport,
    make_csv_line,
    make_raw_flight,
    make_flight,
    landing_lines,
)

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

# BEFORE sorts first by code point, but AFTER sorts first by UTF-16 code unit.
BEFORE, AFTER = "ﬁ", "\U0001f6eb"

_DATES = (
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "9999-12-30",
    "2024-02-30",
    "2024-3-10",
    "2024-03-10 ",
    "",
)
_FLIGHT_NUMBERS = (
    "+12",
    " 12 ",
    "-0",
    "0012",
    "١٢",
    "2147483647",
    "2147483648",
    "1.0",
    "\t12",
    "",
    "1e2",
)
_NUMBERS = (
    math.inf,
    -math.inf,
    math.nan,
    -0.0,
    0.999,
    -0.999,
    float(INT_MAX),
    INT_MAX + 0.5,
    float(INT_MIN),
    1e300,
)
_DISTANCES = (
    None,
    1000.0,
    1000.0004,
    1000.0005,
    99999.9994,
    99999.9995,
    -99999.9995,
    0.0005,
    *_NUMBERS,
)

EDGE_CASE_ROWS = {
    "raw_flights": [
        *(make_raw_flight(flight_date=text) for text in _DATES),
        *(make_raw_flight(flight_number=text) for text in _FLIGHT_NUMBERS),
        *(
            make_raw_flight(
                departure_delay=number, weather_delay=number, arrival_hour=number
            )
            for number in _NUMBERS
        ),
        *(
            make_raw_flight(departure_hour=hour)
            for hour in (-1.0, -0.5, 24.0, 24.999, 25.0, math.nan, None)
        ),
        *(
            make_raw_flight(distance=distance, flight_number=str(n))
            for n, distance in enumerate(_DISTANCES, 100)
        ),
        *(
            make_raw_flight(
                flight_date="2024-03-10", departure_hour=hour, tail_number=""
            )
            for hour in (1, 2, 8, 15, 24)
        ),
        *(
            make_raw_flight(f"AAA-{char}BB", airline=f"{char}A", tail_number=char)
            for char in (BEFORE, AFTER)
        ),
        *(
            make_raw_flight(
                flight_number="77", tail_number=char, cancellation_reason=char
            )
            for char in (BEFORE, AFTER)
        ),
        *(
            make_raw_flight(route, distance=None)
            for route in ("AAA-AAA", "AAA-OPP", "WST-EST", "AAA-NEW", "NEW-aaa")
        ),
        *(
            make_raw_flight("NEW-LAT", drop_date=date, airline="NA")
            for date in ("2024-02-03", "2024-02-20", "2024-12-01")
        ),
        make_raw_flight("A|B-C"),
        make_raw_flight("A-B|C"),
        make_raw_flight(
            "ZZ9-ZZ9", airline="X ", cancelled=-1, diverted=2, cancellation_reason=""
        ),
        dict.fromkeys(make_raw_flight()) | {"drop_date": "2025-01-01"},
    ],
    "raw_airports": [
        row | {"row_no": 1_000_000 - position}
        for position, row in enumerate(
            [
                airport("NEW", 1.0000005, -1.0000005),
                airport("NEW", 2, 2, drop_date="2024-02-10"),
                airport("NEW", math.nan, 0),
                airport("LAT", 9999.9999994, 0, drop_date="2024-02-20"),
                airport("BIG", 9999.9999995, math.inf),
                airport("AAA", name="Renamed", drop_date="2024-02-10"),
                airport("AAA", drop_date="2024-02-20"),
                airport("BB2", name="BBB Field"),
                airport("", city=""),
                airport(None, None, None, name=None, city=None),
            ]
        )
    ],
    "raw_airlines": [
        airline("NA", row_no=-3, name=None),
        airline("NA", row_no=-2, drop_date="2024-11-01"),
        airline(f"{AFTER}A", row_no=-1),
    ],
    "landing_lines": landing_lines(
        {
            "incoming/100% + [more] {a,b}/k=v/flights #1?.csv": [
                "",
                " \t",
                FLIGHT_HEADER,
                make_csv_line(tail_number='"T,1"'),
                make_csv_line(tail_number='""'),
                make_csv_line(
                    tail_number=" T1 ",
                    distance="12d",
                    diverted="1.0",
                    cancelled="2147483648",
                ),
                make_csv_line(
                    distance="NaN",
                    departure_delay="-.5",
                    arrival_delay="5.",
                    weather_delay="0x1p3",
                ),
                "#" + make_csv_line(),
                make_csv_line() + "," * 30_000,
                FLIGHT_HEADER,
                ",",
                "  ",
            ],
            "incoming/flights.csv/inner.txt": ["not a flights file"],
            "incoming/_resend/flights_b.csv": [FLIGHT_HEADER, make_csv_line()],
            "incoming/10:00/.x/flights_2024-09-01T10:00.csv": [
                FLIGHT_HEADER,
                make_csv_line() + "," * 200_000,
            ],
            "incoming/_notes.csv": ["hidden"],
            "incoming/.csv": ["hidden"],
            "incoming/flights_blank.csv": ["", " "],
            f"incoming/{BEFORE}/flights_twin.csv": [FLIGHT_HEADER, make_csv_line()],
            f"incoming/{AFTER}/flights_twin.csv": [
                FLIGHT_HEADER,
                make_csv_line(),
                make_csv_line(),
            ],
            "incoming/loaded/airlines_odd.csv": [
                "code,label",
                "Q9,First",
                "Q9,Second",
                ",Nameless",
                "Q8",
            ],
            "flights.csv": [FLIGHT_HEADER, make_csv_line(airline="Q9")],
        }
    ),
    "flights": [
        *(
            make_flight(departure_delay=dep, arrival_delay=arr)
            for dep, arr in ((INT_MAX, INT_MIN), (INT_MIN, INT_MAX))
        ),
        make_flight(
            weather_delay=INT_MAX,
            airline_delay=INT_MAX,
            late_aircraft_delay=INT_MAX,
            flight_number=2,
        ),
        make_flight(departure_hour=INT_MIN, arrival_hour=INT_MAX),
        *(
            make_flight(departure_hour=hour, flight_date="2023-12-31")
            for hour in (None, -1, 0, 24, 25)
        ),
        make_flight(departure_hour=24, arrival_hour=0, flight_date="2023-06-30"),
        *(
            make_flight(flight_date="2023-11-05", departure_hour=hour, tail_number="")
            for hour in (0, 1, 2, 3)
        ),
        *(
            make_flight(route, tail_number="T1 ")
            for route in ("AAA-AAA", "AAA-OPP", "WST-EST", "BBB-AAA", "AAA-???", "-")
        ),
        *(
            make_flight(distance=distance)
            for distance in (0, -5, "99999.999", "690.932")
        ),
        *(
            make_flight(airline=char, tail_number=char, departure_hour=12)
            for char in (BEFORE, AFTER)
        ),
        *(
            make_flight(airline=code, arrival_hour=hour)
            for code, hour in (("X", 9), ("X ", None))
        ),
        *(
            make_flight(cancelled=True, cancellation_reason=reason, departure_hour=11)
            for reason in ("A", "a", "", None)
        ),
        make_flight("OVERLONG-BBB"),
        make_flight("BBB-OPP", departure_hour=11, arrival_hour=3),
        make_flight("ZZ1-ZZ2", airline="ZC", cancelled=True, diverted=True),
    ],
    "airports": [
        airport("AAA"),
        airport("BBB", 0, 10),
        airport("OPP", 0, 180, city="alpha"),
        airport("OVERLONG", "9999.999999", "-9999.999999"),
        airport("WST", 60, "179.999999", city=BEFORE),
        airport("EST", 60, -179, city=AFTER),
    ],
    "airlines": [airline("XA"), airline("X"), airline("X "), airline(AFTER)],
    "cities": [
        {"id": -5, "name": "Alpha"},
        {"id": -5, "name": "Alpha"},
        {"id": 0, "name": None},
    ],
}
