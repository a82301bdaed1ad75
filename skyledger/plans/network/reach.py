"""Shortest paths between airports, measured in legs, kilometres or hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, min_by, struct, trunc

from skyledger.functions.geo import great_circle
from skyledger.functions.measures import is_completed
from skyledger.functions.schedule import (
    arrival_clock,
    clock_date,
    clock_time,
    departure_clock,
    flight_month,
    has_valid_hours,
    midnight_clock,
)
from skyledger.operators.graph.blocks import GROWING_EDGES_PER_BLOCK
from skyledger.operators.graph.paths import shortest_path_costs
from skyledger.operators.joins import (
    DESTINATION,
    ORIGIN,
    broadcast_if_small,
    with_route_airports,
)
from skyledger.plans.network.structure import build_route_edges
from skyledger.schemas import ROUTE_COLUMNS
from skyledger.scratch import materialize

# Path cost is metres * _COST_PER_METRE + legs, so the leg count only breaks ties between equal distances.
_COST_PER_METRE = 2**20


def _find_hubs(routes: DataFrame) -> DataFrame:
    """Return each graph's ``hub``: the origin with the most flights, with ties broken by the smallest code."""
    origins = routes.groupBy("graph", "src").agg(F.sum("weight").alias("departures"))
    return origins.groupBy("graph").agg(
        min_by("src", struct(-col("departures"), "src")).alias("hub")
    )


def compute_min_legs_from_hubs(flights: DataFrame) -> DataFrame:
    """Return the minimum legs on each airline from its hub to each airport it serves, or null if unreachable."""
    routes = materialize(
        build_route_edges(flights, "airline").withColumnRenamed("airline", "graph")
    )
    hubs = materialize(_find_hubs(routes))
    edges = routes.selectExpr("graph", "src", "dst", "1L AS length")
    path_costs = shortest_path_costs(
        edges, hubs.selectExpr("graph", "hub AS search", "hub AS node", "0L AS cost")
    )
    nodes = routes.select(
        "graph", explode(array("src", "dst")).alias("node")
    ).distinct()
    nodes_with_costs = nodes.join(broadcast_if_small(hubs), "graph").join(
        path_costs, ["graph", "node"], "left"
    )
    return nodes_with_costs.selectExpr(
        "graph AS airline", "node AS airport", "hub", "int(cost) AS legs"
    )


def compute_shortest_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the shortest-path km, its leg count and the great-circle km for each connected pair of airports."""
    routes = build_route_edges(flights).toDF(*ROUTE_COLUMNS, "weight")
    routes_with_coords = with_route_airports(routes, airports, "latitude", "longitude")
    edge_cost = (great_circle(ORIGIN, DESTINATION) * 1000).cast(
        "bigint"
    ) * _COST_PER_METRE + 1
    edges = materialize(
        routes_with_coords.select(lit(""), *ROUTE_COLUMNS, edge_cost).toDF(
            "graph", "src", "dst", "length"
        )
    )
    source_nodes = edges.selectExpr(
        "graph", "src AS search", "src AS node", "0L AS cost"
    ).distinct()

    paths = (
        shortest_path_costs(edges, source_nodes)
        .filter("search != node")
        .selectExpr(
            "search AS origin_airport",
            "node AS destination_airport",
            f"CAST((cost div {_COST_PER_METRE}) * 0.001 AS DECIMAL(18,3)) AS network_km",
            f"int(cost % {_COST_PER_METRE}) AS legs",
        )
    )
    direct_km = great_circle(ORIGIN, DESTINATION).alias("direct_km")
    return with_route_airports(paths, airports, "latitude", "longitude").select(
        *paths.columns, direct_km
    )


def compute_earliest_arrivals(
    flights: DataFrame,
    transfer_hours: int = 1,
    edges_per_block: int = GROWING_EDGES_PER_BLOCK,
) -> DataFrame:
    """Return the earliest arrival at each other airport, starting from the busiest one on the first of each month."""
    valid_flights = flights.filter(is_completed() & has_valid_hours()).withColumn(
        "graph", lit("")
    )
    valid_flights = valid_flights.withColumnsRenamed(
        {"origin_airport": "src", "destination_airport": "dst"}
    )
    timetable = valid_flights.groupBy(
        "graph", "src", "dst", flight_month(), departure_clock().alias("departs")
    ).agg(
        F.min(arrival_clock() + transfer_hours).alias("ready"),
        count("*").alias("weight"),
    )
    timetable = materialize(timetable)
    monthly_searches = (
        timetable.select("graph", "flight_month")
        .distinct()
        .select(
            "graph",
            col("flight_month").cast("string").alias("search"),
            _find_hubs(timetable).select("hub").scalar().alias("node"),
            midnight_clock("flight_month").alias("cost"),
        )
    )
    source_nodes = materialize(monthly_searches)
    path_costs = shortest_path_costs(
        timetable.drop("flight_month", "weight"),
        source_nodes,
        _prune_late_arrivals,
        edges_per_block,
    )
    return path_costs.join(source_nodes, ["search", "node"], "left_anti").select(
        col("search").cast("date").alias("start_date"),
        col("node").alias("airport"),
        clock_time(col("cost") - transfer_hours).alias("arrives_at"),
    )


def _prune_late_arrivals(timetable: DataFrame, costs: DataFrame) -> DataFrame:
    """Prune flights that land after the best known arrival at their destination in their departure month's search.

    Searches from earlier months can match that arrival by waiting at the hub, and later ones start after the
    flight departs, so no optimal path needs it. This prunes all but the first few days of each month.
    """
    best_arrivals = broadcast_if_small(
        costs.selectExpr("date(search) AS month", "node AS dst", "cost")
    )
    with_month = timetable.withColumn(
        "month", trunc(clock_date(col("departs")), "month")
    )
    return (
        with_month.join(best_arrivals, ["month", "dst"], "left")
        .filter("cost IS NULL OR ready <= cost")
        .select(*timetable.columns)
    )
