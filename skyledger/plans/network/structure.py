"""Graph analyses of the flight network: PageRank, connected components and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from skyledger.functions.measures import is_operated, total
from skyledger.operators.graph.blocks import GROWING_EDGES_PER_BLOCK
from skyledger.operators.graph.communities import detect_communities
from skyledger.operators.graph.components import connected_components
from skyledger.operators.graph.pagerank import pagerank
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import materialize


def build_route_edges(flights: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate operated flights into ``src``, ``dst`` route edges, weighted by flight count."""
    edges = flights.filter(is_operated()).withColumnsRenamed(
        {"origin_airport": "src", "destination_airport": "dst"}
    )
    return edges.groupBy(*group_cols, "src", "dst").agg(count("*").alias("weight"))


def compute_airport_pagerank(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank ``score``, with routes weighted by flight count."""
    return pagerank(build_route_edges(flights)).withColumnRenamed("node", "airport")


def find_airline_components(flights: DataFrame) -> DataFrame:
    """Find the connected component of each airport within each airline's route network."""
    edges = build_route_edges(flights, "airline").selectExpr(
        "airline AS graph", "src", "dst"
    )
    return connected_components(edges).withColumnsRenamed(
        {"graph": "airline", "node": "airport"}
    )


def find_aircraft_pools(flights: DataFrame) -> DataFrame:
    """Assign each aircraft a ``pool``: its connected component, linked by shared airline and flight number.

    Linking each aircraft to the minimum tail number per flight number yields the same components as
    linking all pairs, with only one edge per assignment.
    """
    service_keys = ["airline", "flight_number"]
    assignments = materialize(flights.select(*service_keys, "tail_number").distinct())
    representatives = materialize(
        assignments.groupBy(*service_keys).agg(F.min("tail_number").alias("dst"))
    )
    joined = assignments.join(broadcast_if_small(representatives), service_keys)
    edges = joined.selectExpr("'' AS graph", "tail_number AS src", "dst").distinct()
    pools = connected_components(edges, GROWING_EDGES_PER_BLOCK)
    return pools.selectExpr(
        "node AS tail_number", "component AS pool", "component_size AS pool_size"
    )


def detect_airport_communities(flights: DataFrame) -> DataFrame:
    """Return each airport's ``community``, named after its busiest airport, and the community's size.

    ``movements`` counts the airport's take-offs and landings. ``internal_share`` is the fraction of them
    to or from the same community, so a low value indicates a gateway airport.
    """
    routes = materialize(build_route_edges(flights))
    community_labels = broadcast_if_small(materialize(detect_communities(routes)))
    edges = routes.union(routes.select("dst", "src", "weight"))
    for endpoint in ("src", "dst"):
        edges = edges.join(
            community_labels.toDF(endpoint, f"{endpoint}_label"), endpoint
        )
    internal_weight = total(when(col("src_label") == col("dst_label"), col("weight")))
    airport_stats = edges.groupBy(col("src").alias("airport"), "src_label").agg(
        F.sum("weight").alias("movements"),
        (internal_weight / F.sum("weight")).alias("internal_share"),
    )
    communities = airport_stats.groupBy("src_label").agg(
        min_by("airport", struct(-col("movements"), "airport")).alias("community"),
        count("*").alias("community_size"),
    )
    joined = airport_stats.join(communities, "src_label")
    return joined.select(
        "airport", "community", "community_size", "movements", "internal_share"
    )
