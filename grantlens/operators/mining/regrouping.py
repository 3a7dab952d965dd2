"""Iterative role refinement: assign employees to their nearest role and recompute roles until convergence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import DEFAULT_BROADCAST_LIMIT, lookup
from grantlens.distributed.skew import get_shuffle_partitions
from grantlens.distributed.staging import (
    estimate_size_in_bytes,
    materialize,
    materialize_compacted,
)
from grantlens.functions.sets import intersection_size
from grantlens.operators.mining.coding import encode_profiles
from grantlens.operators.roles.profiles import (
    DEPARTMENT_KEY,
    deduplicate_profiles,
    build_group_roles,
)
from grantlens.policy import Policy
from grantlens.sources.snapshot import Snapshot


def refined_role_groups(
    snapshot: Snapshot,
    policy: Policy,
    max_passes: int,
    block_bytes: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Return each active employee's final `role_group` and their `distance` to its role.

    The initial groups are the departments. Distance is the size of the symmetric difference between a
    profile and a role. Employees move only to a strictly nearer role, with ties broken by group name.

    Roles are broadcast in blocks of about `block_bytes`, so only the aggregated counts are shuffled.
    """
    if max_passes < 1:
        raise ValueError(f"max_passes must be at least 1, got {max_passes}")
    profiles = materialize(encode_profiles(snapshot))
    # Employees with the same department and access always move together, so deduplicate them into one row.
    assignments = deduplicate_profiles(profiles, DEPARTMENT_KEY).withColumn(
        "role_group", F.col("department")
    )
    # Profiles are expensive to process relative to their size, so Spark must not coalesce these partitions.
    assignments = materialize(
        assignments.repartition(get_shuffle_partitions(assignments), "profile_id")
    )
    for _ in range(max_passes):
        roles = materialize_compacted(
            build_group_roles(assignments, ["role_group"], policy.role_threshold)
        )
        assignments = _assign_to_nearest_role(
            assignments, roles, blocks=1 + estimate_size_in_bytes(roles) // block_bytes
        )
        if assignments.filter("moved").isEmpty():
            break
    return lookup(profiles, assignments, ["department", "names"]).select(
        "employee_id", "department", "role_group", F.col("distance").cast("bigint")
    )


def _assign_to_nearest_role(
    profiles: DataFrame, roles: DataFrame, blocks: int
) -> DataFrame:
    """Scan the profiles once for each block of roles, keeping the nearest role seen so far."""

    def score_role(role: Column) -> Column:
        distance = (
            F.size("names")
            + F.size(role["role"])
            - 2 * intersection_size("names", role["role"])
        )
        moved = role["role_group"] != F.col("role_group")
        return F.struct(
            distance.alias("distance"),
            moved.alias("moved"),
            role["role_group"].alias("role_group"),
        )

    nearest = F.lit(None)
    for block in range(blocks):
        block_roles = roles.filter(F.pmod(F.xxhash64("role_group"), blocks) == block)
        with_roles = profiles.withColumn(
            "offers",
            block_roles.agg(F.collect_list(F.struct("role_group", "role"))).scalar(),
        )
        nearest = F.least(nearest, F.array_min(F.transform("offers", score_role)))
        profiles = materialize(with_roles.withColumn("nearest", nearest).drop("offers"))
        nearest = F.col("nearest")
    return profiles.select("department", "names", "employees", "nearest.*")
