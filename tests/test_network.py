"""Compare the network queries with brute-force results on synthetic and sample data, both with edge-case rows."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

import pytest

from skyledger.plans.network import queries, reach
from skyledger.schemas import AIRPORTS, FLIGHTS
from skyledger.sources.dataset import read_table
from tests import brute_force
from tests.compare import assert_rows
from tests.oddities import EDGE_CASE_ROWS
from tests.rows import (
    airport,
    parse_date,
    make_flight,
    make_table_df,
    read_rows,
    write_dataset,
)

HOUR = datetime.timedelta(hours=1)


def build_synthetic_network() -> dict[str, list[dict]]:
    """Build a hub with a third of the departures, a long chain from that hub, and a disconnected component."""
    rng = random.Random(0)
    spokes = [f"S{n:02d}" for n in range(12)]
    chain = ["HUB", *(f"C{n:02d}" for n in range(20))]
    edges = [
        ("HUB" if n % 3 == 0 else rng.choice(spokes), rng.choice([*spokes, "AAA"]))
        for n in range(150)
    ]
    flights = [
        make_flight(
            "-".join(edge),
            flight_date=parse_date("2023-11-01") + datetime.timedelta(days=index // 2),
            airline=rng.choice(["XA", "XB"]),
            flight_number=rng.randrange(200),
            tail_number=f"T{rng.randrange(60)}",
            departure_hour=rng.randint(0, 5) + index % 2 * 12,
            arrival_hour=rng.randint(5, 11) + index % 2 * 12,
            cancelled=index < 10,
        )
        for index, edge in enumerate(
            [*edges, *itertools.pairwise(chain), ("IS1", "IS2"), ("IS2", "IS1")]
        )
    ]
    airports = [
        airport(code, rng.randint(-80, 80), rng.randint(-180, 180))
        for code in (*spokes, *chain, "IS1", "IS2")
    ]
    return {
        "flights": flights + EDGE_CASE_ROWS["flights"],
        "airports": airports + EDGE_CASE_ROWS["airports"],
    }


@pytest.fixture(scope="module", params=["built", "sample"])
def dataset(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("odd_dataset")
    return write_dataset(
        tmp_path_factory.mktemp("network"), **build_synthetic_network()
    )


@pytest.fixture(scope="module")
def flown(dataset):
    return [row for row in read_rows(dataset, FLIGHTS) if not row["cancelled"]]


def route(row):
    return row["origin_airport"], row["destination_airport"]


def find_busiest_origin(rows):
    departures = Counter(row["origin_airport"] for row in rows)
    return min(departures, key=lambda code: (-departures[code], code))


def test_pagerank(spark, dataset, flown):
    assert_rows(
        queries.airport_pagerank(spark, dataset),
        brute_force.pagerank(Counter(map(route, flown))),
    )


def test_aircraft_pools(spark, dataset):
    tails_by_flight = defaultdict(set)
    for row in read_rows(dataset, FLIGHTS):
        tails_by_flight[row["airline"], row["flight_number"]].add(row["tail_number"])
    pools = brute_force.components(
        (src, dst)
        for group in tails_by_flight.values()
        for src in group
        for dst in group
    )
    expected = [(tail, min(pool), len(pool)) for tail, pool in pools.items()]
    assert_rows(queries.aircraft_pools(spark, dataset), expected)


def test_fewest_legs(spark, dataset, flown):
    expected = []
    for airline in {row["airline"] for row in flown}:
        airline_rows = [row for row in flown if row["airline"] == airline]
        hub, edge_weights = find_busiest_origin(airline_rows), defaultdict(dict)
        for origin, destination in map(route, airline_rows):
            edge_weights[origin][destination] = 1
        legs = {
            node: count
            for node, (count, _) in brute_force.shortest_paths(
                edge_weights, hub
            ).items()
        }
        expected += [
            (airline, code, hub, legs.get(code))
            for code in {code for row in airline_rows for code in route(row)}
        ]
    assert_rows(queries.fewest_legs_from_hub(spark, dataset), expected)


def test_shortest_distances(spark, dataset, flown):
    airports = {row["iata"]: row for row in read_rows(dataset, AIRPORTS)}
    edge_weights = defaultdict(dict)
    for origin, destination in set(map(route, flown)):
        if origin in airports and destination in airports:
            edge_weights[origin][destination] = brute_force.great_circle_km(
                airports[origin], airports[destination]
            )
    expected = [
        (
            source,
            target,
            km,
            legs,
            brute_force.great_circle_km(airports[source], airports[target]),
        )
        for source in edge_weights
        for target, (km, legs) in brute_force.shortest_paths(
            edge_weights, source
        ).items()
        if target != source
    ]
    assert_rows(queries.shortest_route_distances(spark, dataset), expected)


@pytest.fixture(scope="module")
def earliest_arrivals(flown):
    valid_hours = range(25)
    valid_rows = [
        row
        for row in flown
        if not row["diverted"]
        and {row["departure_hour"], row["arrival_hour"]} <= {*valid_hours}
    ]
    hub = find_busiest_origin(valid_rows)
    timetable = []
    for row in valid_rows:
        departs_at = (
            datetime.datetime.combine(row["flight_date"], datetime.time())
            + row["departure_hour"] * HOUR
        )
        duration = row["arrival_hour"] - row["departure_hour"]
        timetable.append(
            (
                departs_at,
                departs_at + (duration + 24 * (duration < 0)) * HOUR,
                *route(row),
            )
        )
    expected = []
    for month_start in {row["flight_date"].replace(day=1) for row in valid_rows}:
        ready_at = {hub: datetime.datetime.combine(month_start, datetime.time())}
        for departs_at, arrives_at, origin, destination in sorted(timetable):
            if origin in ready_at and ready_at[origin] <= departs_at:
                ready_at[destination] = min(
                    ready_at.get(destination, datetime.datetime.max), arrives_at + HOUR
                )
        expected += [
            (month_start, code, time - HOUR)
            for code, time in ready_at.items()
            if code != hub
        ]
    return expected


def test_earliest_arrivals(spark, dataset, earliest_arrivals):
    assert_rows(queries.earliest_arrival_from_hub(spark, dataset), earliest_arrivals)


def test_earliest_arrivals_with_multiple_edge_blocks(spark, dataset, earliest_arrivals):
    flights_df = read_table(spark, dataset, FLIGHTS)
    assert_rows(
        reach.compute_earliest_arrivals(
            flights_df, edges_per_block=flights_df.count() * 2 // 3
        ),
        earliest_arrivals,
    )


def test_minimum_connection_time_is_one_hour(spark):
    flights = [
        *[make_flight("AAA-BBB", departure_hour=8, arrival_hour=10)] * 3,
        make_flight("BBB-CCC", departure_hour=10, arrival_hour=11),
        make_flight("BBB-CCC", departure_hour=11, arrival_hour=15),
    ]
    arrivals_df = reach.compute_earliest_arrivals(
        make_table_df(spark, FLIGHTS, flights)
    )
    assert_rows(
        arrivals_df.selectExpr("airport", "hour(arrives_at)"),
        [("BBB", 10), ("CCC", 15)],
    )


def test_communities_cover_all_airports_and_meet_greedy_modularity_baseline(
    spark, dataset, flown
):
    result_rows = queries.airport_communities(spark, dataset).collect()
    community_by_airport = {row.airport: row.community for row in result_rows}
    movements = Counter(code for row in flown for code in route(row))
    community_sizes = Counter(community_by_airport.values())
    assert sorted((row.airport, row.movements) for row in result_rows) == sorted(
        movements.items()
    )
    assert all(
        row.community_size == community_sizes[row.community] for row in result_rows
    )
    assert all(movements[row.community] >= row.movements for row in result_rows)
    edge_weights = Counter(map(route, flown))
    assert (
        round(
            brute_force.modularity(edge_weights, community_by_airport)
            - brute_force.greedy_modularity(edge_weights),
            12,
        )
        >= 0
    )
