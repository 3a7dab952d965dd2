"""One baseline role per department: the entitlement names whose coverage of active employees meets the threshold.

The threshold applies to each name independently, so it is possible that no employee holds the full role.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.functions.sets import contains_all
from grantlens.functions.shares import format_coverage
from grantlens.operators.detail import get_employees_by_status
from grantlens.operators.roles.profiles import (
    DEPARTMENT_KEY,
    build_active_profiles,
    build_group_roles,
    count_holders_by_group,
    meets_role_threshold,
)
from grantlens.policy import ACTIVE, Policy
from grantlens.sources.snapshot import Snapshot


def get_active_access(snapshot: Snapshot) -> DataFrame:
    """Return the role mining input: active employees' assignments of catalogued entitlements."""
    active_assignments = lookup(
        snapshot.assignments, get_employees_by_status(snapshot, ACTIVE), "employee_id"
    )
    return lookup(active_assignments, snapshot.entitlements, "entitlement_id").select(
        "employee_id", "department", "entitlement_id", "entitlement_name"
    )


def count_department_employees(snapshot: Snapshot) -> DataFrame:
    """Count active employees per department, including those with no access."""
    return (
        get_employees_by_status(snapshot, ACTIVE)
        .groupBy("department")
        .agg(F.count("*").alias("total_employees"))
    )


def entitlement_coverage(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Compute the fraction of each department holding each entitlement name, and whether it meets the role threshold."""
    return count_holders_by_group(
        build_active_profiles(snapshot), DEPARTMENT_KEY
    ).select(
        "department",
        "entitlement_name",
        "holders",
        F.col("headcount").alias("total_dept_employees"),
        (F.col("holders") / F.col("headcount")).alias("coverage_pct"),
        meets_role_threshold(policy.role_threshold).alias("in_role"),
    )


def count_entitlement_holders(snapshot: Snapshot) -> DataFrame:
    """Count the distinct active employees holding each entitlement name in each department."""
    grouped_access = get_active_access(snapshot).groupBy(
        "department", "entitlement_name"
    )
    return grouped_access.agg(F.count_distinct("employee_id").alias("holders"))


def get_role_entitlements(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Return the coverage of the entitlement names included in each department's role."""
    return entitlement_coverage(snapshot, policy).filter("in_role").drop("in_role")


def build_department_roles(profiles: DataFrame, policy: Policy) -> DataFrame:
    """Return each department's `headcount` and possibly empty `role`, materialized so the result's size is known."""
    return materialize(
        build_group_roles(profiles, DEPARTMENT_KEY, policy.role_threshold)
    )


def build_role_definitions(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Return the name, entitlements and size of each non-empty role."""
    roles = build_group_roles(
        build_active_profiles(snapshot), DEPARTMENT_KEY, policy.role_threshold
    )
    role_size = F.size("role").cast("bigint")
    return roles.filter(role_size > 0).select(
        *_build_role_output_columns(), role_size.alias("role_size")
    )


def find_role_members(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Find the active employees who already hold every entitlement in their department's role."""
    profiles = materialize(build_active_profiles(snapshot))
    candidates = _join_department_role(
        profiles, build_department_roles(profiles, policy)
    )
    return candidates.filter(contains_all("names", "role")).select(
        "department", "employee_id"
    )


def business_roles(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Return the proposed roles sorted by department, with the number of employees who hold each in full."""
    profiles = materialize(build_active_profiles(snapshot))
    roles = build_department_roles(profiles, policy)
    covered_counts = (
        _join_department_role(profiles, roles)
        .groupBy("department")
        .agg(F.count_if(contains_all("names", "role")).alias("covered"))
    )
    return (
        lookup(covered_counts, roles, "department")
        .select(
            *_build_role_output_columns(),
            format_coverage("covered", "headcount").alias("employees_covered")
        )
        .orderBy("department")
    )


def _join_department_role(profiles: DataFrame, roles: DataFrame) -> DataFrame:
    return lookup(profiles, roles.filter(F.size("role") > 0), "department")


def _build_role_output_columns() -> list[Column]:
    return [
        F.col("department"),
        F.concat("department", F.lit(" Business Role")).alias("proposed_role_name"),
        F.array_join("role", ", ").alias("entitlements_included"),
    ]
