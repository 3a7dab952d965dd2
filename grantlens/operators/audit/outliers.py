"""Detect access outliers relative to an employee's other access or to their peers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.operators.detail import get_employees_by_status, with_assignment_count
from grantlens.operators.roles.profiles import (
    PEER_GROUP_KEY,
    build_active_profiles,
    count_holders_by_group,
)
from grantlens.policy import ACTIVE, MOVER
from grantlens.sources.snapshot import Snapshot

# Tukey's fence: counts more than this many interquartile ranges above the upper quartile are outliers.
_IQR_MULTIPLIER = 1.5


def redundant_access(snapshot: Snapshot) -> DataFrame:
    """Return employees with multiple entitlements in one application, identifying the most recently used.

    Group size is bounded by the number of entitlements in the application.
    """
    # Bitwise NOT reverses the id sort order, so ties on date resolve to the smallest id.
    recency = F.struct(
        "last_used_date", F.bitwise_not("entitlement_id").alias("flipped_id")
    )
    entitlement = F.struct(
        recency.alias("recency"), "entitlement_id", "entitlement_name"
    )
    latest = F.array_max("held.recency")
    latest_id = F.bitwise_not(latest["flipped_id"])
    assignments_by_employee = snapshot.assignments.repartition("employee_id")
    return (
        lookup(assignments_by_employee, snapshot.entitlements, "entitlement_id")
        .groupBy("employee_id", "app_id")
        .agg(
            F.count("*").alias("entitlements"),
            F.collect_list(entitlement).alias("held"),
        )
        .filter(F.col("entitlements") > 1)
        .select(
            "employee_id",
            "app_id",
            "entitlements",
            F.size(F.array_distinct("held.entitlement_name"))
            .cast("bigint")
            .alias("distinct_names"),
            latest_id.alias("keep_entitlement_id"),
            latest["last_used_date"].alias("last_used_date"),
            F.sort_array(F.array_remove("held.entitlement_id", latest_id)).alias(
                "other_entitlement_ids"
            ),
        )
    )


def peer_outlier_access(snapshot: Snapshot, max_share: float) -> DataFrame:
    """Find entitlement names held by at most `max_share` of active employees with the same department and title."""
    profiles = materialize(build_active_profiles(snapshot))
    holder_counts = count_holders_by_group(profiles, PEER_GROUP_KEY)
    rare_entitlements = materialize(
        holder_counts.filter(F.col("holders") / F.col("headcount") <= max_share)
    )
    employee_entitlements = profiles.select(
        "employee_id", *PEER_GROUP_KEY, F.explode("names").alias("entitlement_name")
    )
    return lookup(
        employee_entitlements, rare_entitlements, [*PEER_GROUP_KEY, "entitlement_name"]
    ).select(
        "employee_id",
        "entitlement_name",
        *PEER_GROUP_KEY,
        "holders",
        F.col("headcount").alias("peers")
    )


def find_employees_with_excess_access(snapshot: Snapshot) -> DataFrame:
    """Return current employees whose assignment count is a high outlier for their department."""
    current_employees = get_employees_by_status(snapshot, ACTIVE, MOVER).select(
        "employee_id", "department"
    )
    assignment_counts = materialize(with_assignment_count(current_employees, snapshot))
    # The exact percentile stores one counter per distinct count, not one value per employee.
    quartiles = assignment_counts.groupBy("department").agg(
        F.percentile("assignments", 0.25).alias("q1"),
        F.percentile("assignments", 0.75).alias("q3"),
    )
    upper_fence = F.col("q3") + _IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return (
        lookup(assignment_counts, materialize(quartiles), "department")
        .filter(F.col("assignments") > upper_fence)
        .select("employee_id", "department", "assignments", "q1", "q3")
    )
