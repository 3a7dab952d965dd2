"""Access changes needed to migrate employees to their department's role."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.functions.findings import is_cross_department
from grantlens.functions.sets import intersection_size
from grantlens.operators.detail import with_application
from grantlens.operators.roles.department import build_department_roles
from grantlens.operators.roles.profiles import (
    build_active_profiles,
    get_employee_entitlements,
    aggregate_profiles,
)
from grantlens.policy import GRANT, MOVER, REVOKE, Policy
from grantlens.sources.snapshot import Snapshot


def find_role_gaps(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Find the role entitlement names that each active employee lacks, and the id to grant for each.

    If several entitlements share a name, the one with the most holders in the department is chosen.
    """
    profiles = materialize(
        aggregate_profiles(
            get_employee_entitlements(snapshot), entitlement_ids=F.col("entitlement_id")
        )
    )
    missing_entitlements = lookup(
        profiles, build_department_roles(profiles, policy), "department"
    ).select(
        "employee_id",
        F.explode(F.array_except("role", "names")).alias("entitlement_name"),
        "department",
    )
    most_common_entitlements = materialize(
        _get_most_common_entitlements(profiles, snapshot)
    )
    return lookup(
        missing_entitlements,
        most_common_entitlements,
        ["department", "entitlement_name"],
    ).select(*missing_entitlements.columns, "entitlement_id")


def find_role_exceptions(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Return the share of each active employee's access covered by the role, and the entitlements outside it."""
    profiles = materialize(build_active_profiles(snapshot))
    held_count = F.size("names")
    in_role_count = intersection_size("names", "role")
    return lookup(
        profiles, build_department_roles(profiles, policy), "department"
    ).select(
        "employee_id",
        "department",
        held_count.cast("bigint").alias("names_held"),
        in_role_count.cast("bigint").alias("names_in_role"),
        F.array_except("names", "role").alias("exceptions"),
        F.try_divide(in_role_count, held_count).alias("explained_share"),
    )


def build_mover_transition_plan(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """List each mover's missing role entitlements to grant and cross-department ones outside the role to revoke."""
    movers = aggregate_profiles(
        with_application(get_employee_entitlements(snapshot, MOVER), snapshot, "left"),
        foreign_names=F.when(is_cross_department(policy), F.col("entitlement_name")),
    )
    # A department with only movers has no role, so default to an empty one.
    role = F.coalesce("role", F.array())
    changes = F.concat(
        _to_change_structs(F.array_except(role, "names"), GRANT),
        _to_change_structs(F.array_except("foreign_names", role), REVOKE),
    )
    roles = build_department_roles(build_active_profiles(snapshot), policy)
    return (
        lookup(movers, roles, "department", "left")
        .select("employee_id", "department", F.inline(changes))
        .select("employee_id", "entitlement_name", "department", "change_type")
    )


def _get_most_common_entitlements(profiles: DataFrame, snapshot: Snapshot) -> DataFrame:
    assignments = profiles.select(
        "department", F.explode("entitlement_ids").alias("entitlement_id")
    )
    holder_counts = assignments.groupBy("department", "entitlement_id").count()
    most_common_id = F.min_by(
        "entitlement_id", F.struct(-F.col("count"), "entitlement_id")
    )
    return (
        lookup(holder_counts, snapshot.entitlements, "entitlement_id")
        .groupBy("department", "entitlement_name")
        .agg(most_common_id.alias("entitlement_id"))
    )


def _to_change_structs(entitlement_names: Column, change_type: str) -> Column:
    change_type_column = F.lit(change_type).alias("change_type")
    return F.transform(
        entitlement_names,
        lambda name: F.struct(name.alias("entitlement_name"), change_type_column),
    )
