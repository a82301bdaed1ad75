"""Cluster airports into peer groups with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from skyledger.functions.measures import is_delayed
from skyledger.scratch import materialize

_NUM_RESTARTS = 20
_SAFETY_STEPS = 5000


def airport_peer_groups(flights: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each airport's delayed, cancelled and long-haul shares, and its cluster based on those shares.

    No cluster is empty. There are fewer than ``num_clusters`` only if there are fewer distinct profiles.
    """
    feature_conditions = {
        "delayed_share": is_delayed(),
        "cancelled_share": "cancelled",
        "long_haul_share": "is_long_haul",
    }
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in feature_conditions.items()
    )
    airports = materialize(
        flights.groupBy("origin_airport").agg(*shares).orderBy("origin_airport")
    )
    profiles = airports.withColumn("profile", array(*feature_conditions))

    distinct_profiles = [
        row.profile
        for row in profiles.select("profile")
        .distinct()
        .orderBy("profile")
        .take(num_clusters + 1)
    ]
    if len(distinct_profiles) <= num_clusters:
        profile_rank = sum(
            (
                (col("profile") > lit(profile)).cast("int")
                for profile in distinct_profiles
            ),
            lit(0),
        )
        return profiles.withColumn("cluster_no", profile_rank).drop("profile")

    # Run to full convergence so that every airport is closest to the centroid of its own cluster.
    features = airports.withColumn(
        "features", array_to_vector(array(*feature_conditions))
    )
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster_no", tol=1e-12, maxIter=_SAFETY_STEPS
    )
    for seed in range(_NUM_RESTARTS):
        model = kmeans.setSeed(seed).fit(features)
        if model.summary.numIter >= _SAFETY_STEPS:
            raise RuntimeError(
                f"k-means did not converge within {_SAFETY_STEPS} steps."
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features).drop("features")
    raise RuntimeError(
        f"k-means left a group empty in each of {_NUM_RESTARTS} attempts."
    )
