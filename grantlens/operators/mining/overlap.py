"""Pairwise overlap and similarity between department roles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.staging import materialize
from grantlens.functions.sets import jaccard, intersection_size
from grantlens.operators.mining.containment import (
    build_anchored_roles,
    match_profiles_to_roles,
)
from grantlens.operators.roles.profiles import (
    DEPARTMENT_KEY,
    build_active_profiles,
    count_holders_by_group,
)
from grantlens.policy import Policy
from grantlens.sources.snapshot import Snapshot

_TILES_PER_SIDE = 16


def compute_role_overlap(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Return the shared name count, Jaccard similarity and outside members for each pair of department roles.

    `outside_members` counts employees of `other_department` who hold the whole role of `department`. Only
    the pair matrix is quadratic, and only in the number of departments; employees join to roles on the anchor.
    """
    profiles = materialize(build_active_profiles(snapshot))
    holder_counts = count_holders_by_group(profiles, DEPARTMENT_KEY)
    roles = materialize(
        build_anchored_roles(holder_counts, DEPARTMENT_KEY, policy.role_threshold)
    )
    pair_key = ["department", "other_department"]
    other_profiles = profiles.select(
        F.col("department").alias("other_department"), "names"
    )
    member_counts = (
        match_profiles_to_roles(other_profiles, roles).groupBy(*pair_key).count()
    )
    return (
        _build_department_pairs(roles.select("department", "role"))
        .join(member_counts, pair_key, "left")
        .select(
            *pair_key,
            intersection_size("role", "other_role")
            .cast("bigint")
            .alias("shared_names"),
            jaccard("role", "other_role").alias("similarity"),
            F.zeroifnull("count").alias("outside_members"),
        )
    )


def _build_department_pairs(roles: DataFrame) -> DataFrame:
    """Return all pairs of distinct departments, using a tiled self-join so that no task needs every role."""
    tile_index = F.pmod(F.hash("department"), _TILES_PER_SIDE)
    all_tiles = F.explode(F.sequence(F.lit(0), F.lit(_TILES_PER_SIDE - 1)))
    left = roles.select(
        "*", tile_index.alias("tile_row"), all_tiles.alias("tile_column")
    )
    right = roles.select("*", all_tiles, tile_index).toDF(
        "other_department", "other_role", "tile_row", "tile_column"
    )
    pairs = left.join(right, ["tile_row", "tile_column"])
    return pairs.filter(F.col("department") != F.col("other_department"))
