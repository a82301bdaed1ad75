"""Check hub connections against a brute-force reference and inspect the query plan. All flights are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from skyledger.plans.operations import passengers
from skyledger.schemas import FLIGHTS, ROUTE_COLUMNS
from tests.compare import assert_rows
from tests.rows import parse_date, make_flight, make_table_df

_INPUT_COLUMNS = (
    "airline",
    *ROUTE_COLUMNS,
    "flight_date",
    "departure_hour",
    "arrival_hour",
    "cancelled",
    "diverted",
)


@pytest.fixture(scope="module")
def flights():
    """Generate flights at all hours for a hub with 140 spokes, including duplicates, round trips and nulls."""
    choose = random.Random(0).choice
    airports = ["HUB"] * 140 + [f"{number:03d}" for number in range(140)]
    rows = [
        make_flight(
            f"{choose(airports)}-{choose(airports)}",
            airline=choose(["XA", "XA", "XA", "xa"]),
            flight_date=choose(
                ["1969-12-31", "1970-01-01", "2024-03-09", "2024-03-10"]
            ),
            departure_hour=choose(range(26)),
            arrival_hour=choose(range(-1, 25)),
        )
        for _ in range(2400)
    ]
    rows += [row | {name: None} for name in _INPUT_COLUMNS for row in rows[:40]]
    return (
        rows
        + rows[:100]
        + [
            row | {name: True}
            for name in ("cancelled", "diverted")
            for row in rows[:40]
        ]
    )


def brute_force_connections(flights, min_wait, max_wait):
    """Compute expected connections by enumerating flight pairs.

    Null join keys never match, so the inbound flight's origin is the only code that may be null.
    """
    arrivals = []
    departures = defaultdict(list)
    pairs_by_hub = defaultdict(list)
    for row in flights:
        airline, origin, destination, date, departure_hour, arrival_hour, *flags = map(
            row.get, _INPUT_COLUMNS
        )
        if (
            airline
            and date
            and departure_hour in range(25)
            and arrival_hour in range(25)
            and flags == [False, False]
        ):
            midnight = 24 * parse_date(date).toordinal()
            arrivals.append(
                (
                    airline,
                    origin,
                    destination,
                    midnight + arrival_hour + 24 * (arrival_hour < departure_hour),
                )
            )
            if origin and destination:
                departures[airline, origin, midnight + departure_hour].append(
                    destination
                )
    for airline, origin, hub, hour in arrivals:
        for wait in range(min_wait, max_wait + 1):
            pairs_by_hub[airline, hub] += [
                (origin, dest, wait)
                for dest in departures[airline, hub, hour + wait]
                if dest != origin
            ]
    return [
        (
            *key,
            len(pairs),
            len({pair[:2] for pair in pairs}),
            sum(pair[2] for pair in pairs) / len(pairs),
        )
        for key, pairs in pairs_by_hub.items()
        if pairs
    ]


def get_plan_shuffles(df, capsys):
    """Return the key columns and partition count of each hash shuffle in the physical plan."""
    df.explain()
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", capsys.readouterr().out
    )
    return [
        (set(re.findall(r"(\w+)#", keys)), int(partitions))
        for keys, partitions in matches
    ]


@pytest.mark.parametrize("waits", [(1, 3), (0, 0), (2, 50)])
def test_connections_match_brute_force(spark, flights, waits):
    assert_rows(
        passengers.connections(make_table_df(spark, FLIGHTS, flights), *waits),
        brute_force_connections(flights, *waits),
    )


def test_connections_match_brute_force_without_broadcast_joins(
    spark, flights, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(passengers, "broadcast_if_small", lambda lookup_df: lookup_df)
    assert_rows(
        passengers.connections(make_table_df(spark, FLIGHTS, flights)),
        brute_force_connections(flights, 1, 3),
    )


@pytest.mark.parametrize(
    "rows",
    [[], [make_flight(), make_flight("BBB-AAA", departure_hour=11, arrival_hour=13)]],
)
def test_no_connections_for_empty_input_or_round_trip(spark, rows):
    assert_rows(passengers.connections(make_table_df(spark, FLIGHTS, rows)), [])


def test_timetable_is_shuffled_once(spark, flights, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffles = get_plan_shuffles(
        passengers.connections(make_table_df(spark, FLIGHTS, flights)), capsys
    )
    assert [keys for keys, _ in shuffles if keys & {"day", "hour"}] == [
        {"day", "airline", "airport"}
    ]


def test_partition_count_scales_with_timetable_size_and_ignores_duplicates(
    spark, flights, monkeypatch, capsys
):
    monkeypatch.setattr(passengers, "_ROWS_PER_TASK", 10)

    def get_max_partitions(rows):
        shuffles = get_plan_shuffles(
            passengers.connections(make_table_df(spark, FLIGHTS, rows)), capsys
        )
        return max(partitions for _, partitions in shuffles)

    assert (
        get_max_partitions(flights[:600])
        < get_max_partitions(flights)
        == get_max_partitions(flights + flights[:1] * 3000)
    )
