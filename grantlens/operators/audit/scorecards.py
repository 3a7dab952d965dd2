"""Access review metrics by department, application, month and dormancy threshold."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize
from grantlens.functions.dates import month_label
from grantlens.functions.findings import is_dormant
from grantlens.operators.audit.summary import aggregate_exposure
from grantlens.operators.detail import (
    enrich_assignments,
    get_employees_by_status,
    with_assignment_count,
)
from grantlens.policy import ACTIVE, LEAVER, MOVER, Policy
from grantlens.sources.snapshot import Snapshot


def build_department_risk_scorecard(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Compute the six summary metrics for each department that has employees or owns an application."""
    exposure = materialize(
        aggregate_exposure(
            enrich_assignments(snapshot, "left"), policy, by=["department"]
        )
    )
    used_apps = exposure.select(
        F.col("used_app_id").alias("app_id"), F.lit(True).alias("is_used")
    ).distinct()
    app_owners = snapshot.applications.select(
        "app_id", F.col("owner_department").alias("department")
    )
    metric_inputs = [
        snapshot.employees.select("department", "status"),
        exposure.dropna(subset="department"),
        app_owners.join(used_apps, "app_id", "left"),
    ]
    return (
        union_by_name(metric_inputs)
        .groupBy("department")
        .agg(
            F.count("status").alias("total_employees"),
            F.count_if(F.col("status") == ACTIVE).alias("active_employees"),
            F.count("leaver_id").alias("leavers_with_access"),
            F.zeroifnull(F.sum("dormant")).alias("dormant_assignments"),
            F.zeroifnull(F.sum("creep")).alias("mover_issues"),
            (F.count("app_id") - F.count("is_used")).alias("unused_applications"),
        )
    )


def build_application_scorecard(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Compute assignment and usage metrics per application. Idle means assigned but not recently used."""
    entitlement_usage = snapshot.assignments.groupBy("entitlement_id").agg(
        F.count("*").alias("assignments"),
        F.count_if(is_dormant(policy)).alias("dormant_assignments"),
        F.max("last_used_date").alias("last_used_date"),
    )
    app_usage = (
        snapshot.entitlements.join(entitlement_usage, "entitlement_id", "left")
        .groupBy("app_id")
        .agg(
            F.count("*").alias("entitlements"),
            F.count_if(F.col("assignments").isNull()).alias("unheld_entitlements"),
            F.sum("assignments").alias("assignments"),
            F.sum("dormant_assignments").alias("dormant_assignments"),
            F.max("last_used_date").alias("last_used_date"),
        )
    )
    no_recent_use = F.col("last_used_date").isNull() | is_dormant(policy)
    return (
        snapshot.applications.select("app_id")
        .join(app_usage, "app_id", "left")
        .join(_count_holders_by_status(snapshot), "app_id", "left")
        .fillna(0)
        .withColumn("is_idle", (F.col("assignments") > 0) & no_recent_use)
    )


def compute_offboarding_backlog(snapshot: Snapshot) -> DataFrame:
    """Count leavers by department and leave month, with a running total of those who still have access."""
    leave_month = F.coalesce(month_label("leave_date"), F.lit("unknown")).alias(
        "leave_month"
    )
    monthly_counts = (
        with_assignment_count(get_employees_by_status(snapshot, LEAVER), snapshot)
        .groupBy("department", leave_month)
        .agg(
            F.count("*").alias("leavers"),
            F.count_if(F.col("assignments") > 0).alias("leavers_with_access"),
            F.sum("assignments").alias("assignments"),
        )
    )
    # Each window partition has one row per month, and "unknown" sorts after all numeric month labels.
    cumulative_window = Window.partitionBy("department").orderBy("leave_month")
    return monthly_counts.withColumn(
        "backlog", F.sum("leavers_with_access").over(cumulative_window)
    )


def dormancy_threshold_sweep(
    snapshot: Snapshot, policy: Policy, thresholds: Sequence[int]
) -> DataFrame:
    """Compute the impact of revoking all dormant access at each threshold, in a single pass."""
    dormant_columns = {days: f"dormant_{days}" for days in thresholds}
    per_employee = snapshot.assignments.groupBy("employee_id").agg(
        F.count("*").alias("held"),
        *(
            F.count_if(is_dormant(replace(policy, dormant_days=days))).alias(column)
            for days, column in dormant_columns.items()
        ),
    )
    outcomes = [
        F.struct(
            F.lit(days).alias("min_days"),
            F.zeroifnull(F.sum(column)).alias("assignments"),
            F.count_if(F.col(column) > 0).alias("employees"),
            F.count_if(F.col(column) == F.col("held")).alias("employees_losing_all"),
        )
        for days, column in dormant_columns.items()
    ]
    return per_employee.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _count_holders_by_status(snapshot: Snapshot) -> DataFrame:
    employee_assignments = lookup(
        snapshot.assignments, snapshot.employees, "employee_id"
    )
    return (
        lookup(employee_assignments, snapshot.entitlements, "entitlement_id")
        .select("app_id", "employee_id", "status")
        .distinct()
        .groupBy("app_id")
        .agg(
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_holders")
                for status in (ACTIVE, MOVER, LEAVER)
            )
        )
    )
