"""Role hierarchy built from shared access profiles, where each role inherits from its subsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize, materialize_compacted
from grantlens.functions.sets import collect_sorted_set
from grantlens.operators.mining.coding import encode_profiles, decode_name
from grantlens.operators.mining.containment import match_profiles_to_roles
from grantlens.operators.roles.profiles import deduplicate_profiles
from grantlens.sources.snapshot import Snapshot


def role_hierarchy(snapshot: Snapshot, min_employees: int) -> DataFrame:
    """Return each shared profile as a role, with its direct parents (`inherits_from`), `own_names` and `depth`."""
    shared_profiles = deduplicate_profiles(encode_profiles(snapshot)).filter(
        F.col("employees") >= min_employees
    )
    roles = materialize(
        shared_profiles.filter(F.size("names") > 0).withColumnRenamed(
            "profile_id", "role_id"
        )
    )
    grants = roles.select("role_id", F.explode("names").alias("name"))
    parents = _find_direct_parents(_find_ancestors(grants))

    inherited = lookup(
        parents, roles.select(F.col("role_id").alias("ancestor"), "names"), "ancestor"
    )
    own_grants = grants.join(
        inherited.select("role_id", F.explode("names").alias("name")),
        ["role_id", "name"],
        "anti",
    )
    return (
        union_by_name(
            [
                roles.drop("names"),
                parents,
                _compute_role_depths(parents),
                decode_name(own_grants, snapshot, "name"),
            ]
        )
        .groupBy("role_id")
        .agg(
            F.max("employees").alias("employees"),
            collect_sorted_set("ancestor").alias("inherits_from"),
            collect_sorted_set("name").alias("own_names"),
            F.zeroifnull(F.max("steps")).alias("depth"),
        )
    )


def _find_ancestors(grants: DataFrame) -> DataFrame:
    """Pair each role with the roles that are proper subsets of it, skipping proper subsets of its *base*.

    With names sorted by ascending frequency, the base is the longest proper suffix that is itself a role,
    and is found with an equi-join. Every other parent is anchored on a name before that suffix, so the
    frequent names, which would match most roles, are not considered as anchors.
    """
    rarest_first = collect_sorted_set(F.struct("count", "name"))["name"]
    roles = materialize(
        lookup(grants, materialize(grants.groupBy("name").count()), "name")
        .groupBy("role_id")
        .agg(rarest_first.alias("names"))
    )
    anchored = roles.select("role_id", "names", F.col("names")[0]).toDF(
        "ancestor", "role", "anchor"
    )

    suffixes = roles.select("*", F.posexplode("names")).filter(F.col("pos") > 0)
    suffixes = suffixes.select(
        "role_id",
        "pos",
        F.slice("names", F.col("pos") + 1, F.size("names")).alias("role"),
    )
    bases = materialize(
        lookup(suffixes, anchored, "role")
        .groupBy("role_id")
        .agg(F.min_by("ancestor", "pos").alias("base"), F.min("pos").alias("dropped"))
    )

    is_in_prefix = F.array_position("names", F.col("anchor")) <= F.coalesce(
        "dropped", F.size("names")
    )
    matches = match_profiles_to_roles(
        lookup(roles, bases, "role_id", "left", even=True), anchored
    ).filter(is_in_prefix)
    pairs = union_by_name(
        [bases.withColumnRenamed("base", "ancestor"), matches]
    ).select("role_id", "ancestor")
    return materialize(pairs.filter(F.col("role_id") != F.col("ancestor")))


def _find_direct_parents(ancestors: DataFrame) -> DataFrame:
    """Return the role-ancestor pairs with no intermediate role (the transitive reduction).

    Checking two hops is enough: if intermediate roles exist, the smallest is paired with both ends.
    """
    first_hops = ancestors.withColumnRenamed("ancestor", "via")
    two_hops = lookup(first_hops, ancestors.withColumnRenamed("role_id", "via"), "via")
    pairs = (
        union_by_name([ancestors, two_hops])
        .groupBy("role_id", "ancestor")
        .agg(F.count("via").alias("between"))
    )
    return materialize_compacted(pairs.filter(F.col("between") == 0).drop("between"))


def _compute_role_depths(parents: DataFrame) -> DataFrame:
    """Return the length (`steps`) of the longest path to a root for each role that has a parent.

    Each iteration keeps the edges whose parent still has a parent edge of its own, adding one level of depth.
    """
    levels = [parents]
    while not (edges := levels[-1]).isEmpty():
        child_roles = edges.select(F.col("role_id").alias("ancestor"))
        levels.append(
            materialize_compacted(lookup(edges, child_roles, "ancestor", "semi"))
        )
    depths = union_by_name(
        edges.withColumn("steps", F.lit(depth))
        for depth, edges in enumerate(levels, start=1)
    )
    return depths.groupBy("role_id").agg(F.max("steps").alias("steps"))
