"""Mining of a small set of overlapping roles that reproduces existing access without granting any more."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize, materialize_compacted
from grantlens.functions.sets import collect_sorted_set
from grantlens.operators.mining.coding import encode_profiles, decode_name, decode_names
from grantlens.operators.mining.containment import match_profiles_to_roles
from grantlens.operators.roles.profiles import deduplicate_profiles
from grantlens.sources.snapshot import Snapshot

# Names held by at least this share of employees are processed first. Otherwise they would split every
# team's role into one variant per combination.
_COMPANY_WIDE_THRESHOLD = 0.3


def mine_minimal_role_set(
    snapshot: Snapshot, min_members: int, min_share: float
) -> DataFrame:
    """Return one row per active employee and role, plus one with a null `role_id` for their exceptions.

    The union of an employee's `entitlement_names` is exactly their current access. Finding the smallest
    such role set is NP-hard, so this is a heuristic: each iteration assigns every profile the largest
    shared combination of its uncovered names, until no candidate qualifies. A role must have
    `min_members` and replace `min_share` of all grants, so there are at most ``1 / min_share`` roles; a
    lower share gives more roles and fewer exceptions. A role's ID is a digest of its names, so it is
    stable across runs.
    """
    employees = materialize(encode_profiles(snapshot).select("employee_id", "names"))
    # Employees with identical access get identical roles, so deduplicate them into one row.
    initial_state = {
        "unexplained": F.col("names"),
        "roles": F.array().cast("array<array<bigint>>"),
    }
    profiles = materialize(deduplicate_profiles(employees).withColumns(initial_state))
    totals = (
        F.zeroifnull(F.sum(F.col("employees") * weight))
        for weight in (1, F.size("names"))
    )
    headcount, total_grants = profiles.agg(*totals).first()
    members = F.col("members")
    is_eligible = (members >= min_members) & (
        members * F.col("size") >= max(2 * min_members, min_share * total_grants)
    )

    profiles = (
        _extract_next_role(
            profiles, max(min_members, _COMPANY_WIDE_THRESHOLD * headcount), is_eligible
        )
        or profiles
    )
    while updated_profiles := _extract_next_role(profiles, min_members, is_eligible):
        profiles = updated_profiles

    profile_ids = lookup(employees, profiles.select("names", "profile_id"), "names")
    role_grants = lookup(
        profile_ids,
        materialize(_build_role_grants(profiles, is_eligible, snapshot)),
        "profile_id",
        costly=True,
    )
    return role_grants.select("employee_id", "role_id", "entitlement_names")


def _extract_next_role(
    profiles: DataFrame, min_support: float, is_eligible: Column
) -> DataFrame | None:
    """Sort each profile's uncovered names by support and assign the longest eligible prefix or suffix as a role.

    Returns None if no profile gets a role. Candidates are keyed by the XOR of their name hashes, so
    each name costs two small rows regardless of profile size.
    """
    uncovered = profiles.select(
        "profile_id", "employees", F.explode("unexplained").alias("name")
    )
    support = (
        uncovered.groupBy("name")
        .agg(F.sum("employees").alias("demand"))
        .filter(F.col("demand") >= min_support)
    )
    with_direction = lookup(uncovered, materialize(support), "name").withColumn(
        "side", F.explode(F.lit([1, -1]))
    )
    sort_keys = (
        F.col(column) * F.col("side").cast("decimal(1)")
        for column in ("demand", "name")
    )
    window = (
        Window.partitionBy("profile_id", "side")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_columns = {
        "size": F.row_number().over(window),
        "candidate": F.bit_xor(F.xxhash64("name")).over(window),
    }
    prefixes = materialize_compacted(with_direction.withColumns(prefix_columns))
    candidates = prefixes.filter(F.col("size") > 1)

    def select_best(votes: DataFrame) -> DataFrame:
        roles = (
            votes.groupBy("candidate", "size")
            .agg(F.sum("employees").alias("members"))
            .filter(is_eligible)
        )
        by_profile = lookup(
            candidates, materialize(roles), "candidate", "semi"
        ).groupBy("profile_id", "employees")
        return by_profile.agg(
            F.max(F.struct("size", "candidate", "side")).alias("best")
        ).select("*", "best.*")

    # Smaller roles lose members to larger ones, so recheck eligibility using only each profile's first choice.
    selections = materialize(
        select_best(select_best(candidates)).select(
            "profile_id", "side", F.col("size").alias("taken")
        )
    )
    if selections.isEmpty():
        return None
    selected_names = lookup(prefixes, selections, ["profile_id", "side"]).filter(
        F.col("size") <= F.col("taken")
    )
    roles = selected_names.groupBy("profile_id").agg(
        collect_sorted_set("name").alias("role")
    )
    updates = {
        "unexplained": F.array_except("unexplained", F.coalesce("role", F.array())),
        "roles": F.array_compact(F.array_append("roles", F.col("role"))),
    }
    return materialize(
        profiles.join(roles, "profile_id", "left").withColumns(updates).drop("role")
    )


def _build_role_grants(
    profiles: DataFrame, is_eligible: Column, snapshot: Snapshot
) -> DataFrame:
    """Return each profile's roles and exceptions, after assigning uncovered names to roles where possible."""
    assigned = profiles.select("profile_id", F.explode("roles").alias("role"))
    roles = assigned.select("role", F.array_max("role").alias("anchor")).distinct()
    roles = materialize(roles.withColumn("key", F.xxhash64("role")))
    name_assignments = materialize(_assign_uncovered_names(profiles, roles))
    overlapping = lookup(
        name_assignments.select("profile_id", "key").distinct(), roles, "key"
    )

    # A name that matches no role becomes a singleton role if it meets the eligibility thresholds.
    unassigned = name_assignments.filter(F.col("key").isNull()).withColumn(
        "role", F.array("name")
    )
    singletons = unassigned.groupBy("role").agg(
        F.sum("employees").alias("members"), F.lit(1).alias("size")
    )
    singletons = materialize(singletons.filter(is_eligible))
    memberships = union_by_name(
        [assigned, overlapping, lookup(unassigned, singletons, "role", "semi")]
    )
    decoded_roles = materialize(
        _decode_roles(union_by_name([roles, singletons]).select("role"), snapshot)
    )
    exceptions = (
        decode_name(lookup(unassigned, singletons, "role", "anti"), snapshot, "name")
        .groupBy("profile_id")
        .agg(collect_sorted_set("name").alias("entitlement_names"))
    )
    role_grants = lookup(
        memberships.select("profile_id", "role"), decoded_roles, "role"
    )
    return union_by_name(
        [role_grants.select("profile_id", "role_id", "entitlement_names"), exceptions]
    )


def _assign_uncovered_names(profiles: DataFrame, roles: DataFrame) -> DataFrame:
    """Map each uncovered name to the `key` of the largest fully held role that contains it, or null if none."""
    profile_columns = ["profile_id", "employees"]
    uncovered = profiles.select(
        *profile_columns, F.explode("unexplained").alias("name")
    )
    candidates = match_profiles_to_roles(profiles.drop("roles"), roles).select(
        *profile_columns,
        F.explode(F.array_intersect("unexplained", "role")).alias("name"),
        F.struct(F.size("role"), "key").alias("offer"),
    )
    return (
        union_by_name([uncovered, candidates])
        .groupBy(*profile_columns, "name")
        .agg(F.max("offer")["key"].alias("key"))
    )


def _decode_roles(roles: DataFrame, snapshot: Snapshot) -> DataFrame:
    digest = F.substring(F.sha2(F.to_json("entitlement_names"), 256), 1, 16)
    return decode_names(
        roles.withColumn("codes", F.col("role")), snapshot, "codes"
    ).withColumn("role_id", digest)
