"""Passenger itinerary analyses: connecting flights and replacements for cancelled flights."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    last,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.measures import is_completed, total, totals
from skyledger.functions.schedule import (
    arrival_clock,
    clock_date,
    clock_time,
    departure_clock,
    has_valid_hours,
    is_valid_hour,
    midnight_clock,
)
from skyledger.operators.joins import broadcast_if_small
from skyledger.schemas import ROUTE_COLUMNS
from skyledger.scratch import materialize

_HUB = ["airline", "airport"]
_WORD_BITS = 64
_ROWS_PER_TASK = 2**17


def find_replacement_flights(flights: DataFrame) -> DataFrame:
    """For each cancelled flight, find the next completed flight on the same route and the wait time.

    Flights are pre-aggregated to one row per route and hour before sorting, so each window partition
    is bounded by the date range regardless of the route's traffic.
    """
    valid_flights = flights.filter(is_valid_hour(col("departure_hour"))).withColumn(
        "departs", departure_clock()
    )
    candidate = when(is_completed(), struct("departs", "airline", "flight_number"))
    slots = valid_flights.groupBy(*ROUTE_COLUMNS, "departs").agg(
        F.min(candidate).alias("offer"), bool_or("cancelled").alias("is_wanted")
    )
    later_slots_window = (
        Window.partitionBy(*ROUTE_COLUMNS)
        .orderBy(desc("departs"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    replacements = slots.withColumn(
        "next", last("offer", ignorenulls=True).over(later_slots_window)
    ).filter("is_wanted")
    return (
        valid_flights.filter("cancelled")
        .join(replacements, [*ROUTE_COLUMNS, "departs"], "left")
        .select(
            "airline",
            "flight_number",
            *ROUTE_COLUMNS,
            clock_time(col("departs")).alias("departs_at"),
            col("next.airline").alias("next_airline"),
            col("next.flight_number").alias("next_flight_number"),
            (col("next.departs") - col("departs")).alias("wait_hours"),
        )
    )


def connections(flights: DataFrame, min_wait: int = 1, max_wait: int = 3) -> DataFrame:
    """Compute the connection count, distinct market count and average wait per airline and airport.

    A connection pairs an arrival with a same-airline departure ``min_wait`` to ``max_wait`` hours later
    that doesn't return to the arrival's origin. The number of pairs is quadratic in a hub's traffic, so
    they are never enumerated. Counts are products of hourly totals, and each hour's reachable
    destinations are encoded as a bitmap that is OR-ed per origin.
    """
    valid_flights = flights.filter(is_completed() & has_valid_hours())
    time_cols = (departure_clock().alias("departs"), arrival_clock().alias("hour"))
    timetable = materialize(
        valid_flights.groupBy("airline", *ROUTE_COLUMNS, *time_cols).count()
    )
    connecting_arrivals = _aggregate_connections(
        timetable, *sorted((min_wait, max_wait))
    )

    def weight_by_arrivals(name: str) -> Column:
        return col("arrivals") * col(name)

    per_origin = connecting_arrivals.groupBy(*_HUB, "spoke", "word").agg(
        F.sum(weight_by_arrivals("departures")).alias("connections"),
        F.sum(weight_by_arrivals("waits")).alias("waits"),
        bit_count(bit_or("bits")).alias("markets"),
    )
    per_hub = per_origin.groupBy(*_HUB).agg(*totals("connections", "markets", "waits"))
    average_wait = (col("waits") / col("connections")).alias("average_wait")
    return per_hub.select(*_HUB, "connections", "markets", average_wait)


def _aggregate_connections(
    timetable: DataFrame, min_wait: int, max_wait: int
) -> DataFrame:
    """Return the ``arrivals`` that have a connection, with their onward ``departures`` count and total ``waits``.

    Emits one row per ``word`` of the hub's bitmap, whose ``bits`` encode the reachable destinations.
    Both windows are partitioned within a day and hub, so they reuse the movements' shuffle.
    """
    is_departure = isnotnull("place")
    word_index = expr(f"place div {_WORD_BITS}")
    departure_count = when(is_departure, col("count"))
    departure_aggs = {
        "departures": F.sum(departure_count),
        "hours": F.sum(departure_count * col("hour")),
        "bits": bit_or(expr(f"shiftleft(1L, place % {_WORD_BITS})")),
    }
    spoke_window, word_window = (
        Window.partitionBy("day", *_HUB, key)
        .orderBy("hour")
        .rangeBetween(min_wait, max_wait)
        for key in ("spoke", "word")
    )
    return_trip_cols = {
        f"{name}_back": agg.over(spoke_window) for name, agg in departure_aggs.items()
    }
    return_trip_cols["word_back"] = F.max(word_index).over(spoke_window)
    word_indices = when(is_departure, array(word_index)).otherwise(
        expr("sequence(0, words - 1)")
    )
    onward_cols = {
        name: agg.over(word_window) - expr(f"if(word = word_back, {name}_back, 0)")
        for name, agg in departure_aggs.items()
    }
    return (
        _build_hub_movements(timetable, min_wait, max_wait)
        .withColumns(return_trip_cols)
        .withColumn("word", explode(word_indices))
        .withColumns(onward_cols)
        .filter(~is_departure & (col("departures") > 0))
        .withColumn("waits", expr("hours - departures * hour"))
        .selectExpr(
            *_HUB, "spoke", "count AS arrivals", "departures", "waits", "word", "bits"
        )
    )


def _build_hub_movements(
    timetable: DataFrame, min_wait: int, max_wait: int
) -> DataFrame:
    """Union arrivals with their candidate connecting departures, partitioned by ``day`` and hub.

    ``spoke`` is the flight's other airport, and ``hour`` is relative to the day's midnight. For departures,
    ``place`` is the destination's index in the hub's bitmap. For arrivals, ``words`` is that bitmap's word count.
    """
    route_keys, hour = [*_HUB, "spoke"], col("hour")
    inbound = timetable.selectExpr(
        "airline",
        "destination_airport AS airport",
        "origin_airport AS spoke",
        "count",
        "hour",
    )
    outbound = timetable.selectExpr(
        "airline",
        "origin_airport AS airport",
        "destination_airport AS spoke",
        "count",
        "departs AS hour",
    )
    hub_window = Window.partitionBy(*_HUB)
    bitmap_cols = {
        "place": row_number().over(hub_window.orderBy("spoke")) - 1,
        "words": ceil(count("*").over(hub_window) / _WORD_BITS),
    }
    routes = materialize(
        outbound.groupBy(*route_keys)
        .agg(count("*").alias("slots"))
        .withColumns(bitmap_cols)
    )
    lookup = broadcast_if_small(routes)
    bit_positions = lookup.select(*route_keys, "place")
    hubs = lookup.filter("place = 0").select(*_HUB, "words")

    arrival_days = explode(
        sequence(clock_date(hour - max_wait), clock_date(hour - min_wait))
    )
    arrivals = inbound.join(hubs, _HUB).withColumn("day", clock_date(hour))
    departures = outbound.join(bit_positions, route_keys).withColumn(
        "day", arrival_days
    )
    movements = arrivals.unionByName(departures, allowMissingColumns=True).dropna(
        subset="hour"
    )
    return movements.withColumn("hour", hour - midnight_clock("day")).repartition(
        _estimate_num_partitions(routes, hubs), "day", *_HUB
    )


def _estimate_num_partitions(routes: DataFrame, hubs: DataFrame) -> int:
    """Estimate the windows' partition count. ``slots`` are sorted once at the origin and per bitmap word at the destination."""
    inbound_routes = routes.selectExpr("airline", "spoke AS airport", "slots").join(
        hubs, _HUB, "left"
    )
    estimated_rows = inbound_routes.agg(
        total(col("slots") * (1 + zeroifnull("words")))
    ).first()[0]
    return max(
        routes.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_rows / _ROWS_PER_TASK),
    )
