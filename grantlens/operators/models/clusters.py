"""Clustering of employees by access profile, as an alternative to grouping by department."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.operators.roles.profiles import (
    build_active_profiles,
    build_group_roles,
    count_holders_by_group,
)
from grantlens.policy import Policy
from grantlens.sources.snapshot import Snapshot

_CLUSTER_KEY = ["cluster_id"]


def cluster_profiles(snapshot: Snapshot, num_clusters: int, seed: int) -> DataFrame:
    """Assign a k-means `cluster_id` to each non-empty active profile."""
    profiles = materialize(
        build_active_profiles(snapshot)
        .filter(F.size("names") > 0)
        .select("employee_id", "names")
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    # Profiles contain only catalogued entitlement names, so this vocabulary size covers all of them.
    vectorizer = CountVectorizer(
        inputCol="names", outputCol="features", vocabSize=snapshot.entitlements.count()
    )
    vectors = vectorizer.fit(profiles).transform(profiles)
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, predictionCol="cluster_id", tol=0.01, solver="row"
    ).fit(vectors)
    return materialize(model.transform(vectors).drop("features"))


def compute_centroid_distances(clustered_profiles: DataFrame) -> DataFrame:
    """Compute each employee's squared Euclidean distance from their cluster centroid.

    If `s` is the fraction of the cluster holding an entitlement name, the distance is the sum of
    ``s * s`` over all names plus ``1 - 2 * s`` for each name held, which avoids dense vectors.
    """
    share = F.col("holders") / F.col("headcount")
    centroid_terms = count_holders_by_group(clustered_profiles, _CLUSTER_KEY).select(
        "cluster_id",
        "entitlement_name",
        (1 - 2 * share).alias("if_held"),
        F.sum(share * share)
        .over(Window.partitionBy("cluster_id"))
        .alias("if_nothing_held"),
    )
    assignments = clustered_profiles.select(
        "employee_id", "cluster_id", F.explode("names").alias("entitlement_name")
    )
    distance = F.greatest(F.max("if_nothing_held") + F.sum("if_held"), F.lit(0.0))
    return (
        lookup(
            assignments, materialize(centroid_terms), ["cluster_id", "entitlement_name"]
        )
        .groupBy("employee_id", "cluster_id")
        .agg(distance.alias("distance"))
    )


def compute_cluster_roles(clustered_profiles: DataFrame, policy: Policy) -> DataFrame:
    """Return each cluster's member count and the entitlement names that meet the role threshold."""
    roles = build_group_roles(clustered_profiles, _CLUSTER_KEY, policy.role_threshold)
    return roles.toDF("cluster_id", "members", "entitlement_names")
