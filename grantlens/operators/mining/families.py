"""Clustering of employees with identical or near-identical access."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.components import connected_components
from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.operators.mining.coding import encode_profiles
from grantlens.operators.roles.profiles import (
    DEPARTMENT_KEY,
    build_active_profiles,
    deduplicate_profiles,
)
from grantlens.sources.snapshot import Snapshot


def access_profiles(snapshot: Snapshot) -> DataFrame:
    """Return each distinct set of entitlement names held by active employees, including the empty set."""
    return (
        deduplicate_profiles(build_active_profiles(snapshot), DEPARTMENT_KEY)
        .groupBy(F.col("names").alias("entitlement_names"))
        .agg(
            F.min("profile_id").alias("profile_id"),
            F.sum("employees").alias("employees"),
            F.count("*").alias("departments"),
        )
        .select("profile_id", "entitlement_names", "employees", "departments")
    )


def access_profile_families(snapshot: Snapshot) -> DataFrame:
    """Group employees into connected components, linking profiles that differ by at most one extra name.

    Edges never cross departments, and employees without access are excluded.
    """
    profiles = materialize(encode_profiles(snapshot).filter(F.size("names") > 0))
    nodes = materialize(
        deduplicate_profiles(profiles, DEPARTMENT_KEY).withColumnRenamed(
            "profile_id", "node"
        )
    )
    components = connected_components(_build_profile_edges(nodes))
    labelled_nodes = materialize(
        nodes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_stats = labelled_nodes.groupBy("component").agg(
        F.min("node").alias("family_id"), F.sum("employees").alias("family_size")
    )
    members = lookup(profiles, labelled_nodes, ["department", "names"])
    members = members.select("employee_id", "department", "component")
    return lookup(members, component_stats, "component", costly=True).drop("component")


def _build_profile_edges(nodes: DataFrame) -> DataFrame:
    """Link each profile to its subsets with one name fewer, using one lookup per name instead of all pairs.

    A profile's fingerprint is the XOR of its name hashes, so removing a name takes one more XOR.
    Matches are then verified against the actual names to rule out hash collisions.
    """
    zero = F.lit(0).cast("bigint")
    fingerprint = F.aggregate(
        "names", zero, lambda acc, name: acc.bitwiseXOR(F.xxhash64(name))
    )
    fingerprinted = nodes.withColumn("fingerprint", fingerprint)
    subset_fingerprints = fingerprinted.withColumn(
        "dropped", F.explode("names")
    ).select(
        "department",
        "node",
        "dropped",
        F.col("fingerprint").bitwiseXOR(F.xxhash64("dropped")).alias("fingerprint"),
    )
    neighbours = fingerprinted.select(
        "department",
        "fingerprint",
        F.col("node").alias("neighbour"),
        F.col("names").alias("fewer"),
    )
    matches = lookup(subset_fingerprints, neighbours, ["department", "fingerprint"])
    candidate_edges = lookup(
        matches, nodes.select("node", "names"), "node", costly=True
    )
    return candidate_edges.filter(
        F.array_remove("names", F.col("dropped")) == F.col("fewer")
    )
