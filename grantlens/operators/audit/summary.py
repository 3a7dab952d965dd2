"""The six summary metrics of an access review."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import union_by_name
from grantlens.functions.findings import is_dormant, is_leaver, is_privilege_creep
from grantlens.operators.audit.standard import mover_access, find_unused_applications
from grantlens.operators.detail import (
    access_detail,
    enrich_assignments,
    get_employees_by_status,
    with_assignment_count,
)
from grantlens.policy import ACTIVE, LEAVER, Policy
from grantlens.sources.snapshot import Snapshot

HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
INFO = "Info"


class Metric(NamedTuple):
    """Display metadata for a metric. The risk level depends on the finding type, not on its count."""

    label: str
    risk_level: str
    description: str


# Metric definitions in report order. `build_dormancy_metric` fills in the dormancy threshold.
TOTAL_EMPLOYEES = Metric("Total Employees", INFO, "Total employee headcount")
ACTIVE_EMPLOYEES = Metric("Active Employees", INFO, "Currently employed staff")
LEAVERS_WITH_ACCESS = Metric(
    "Leavers with Active Access", HIGH, "Former employees holding access"
)
DORMANT_ACCESS = Metric(
    "Dormant Access ({days}+ Days)", MEDIUM, "Access accounts unused in {span}"
)
UNUSED_APPLICATIONS = Metric(
    "Unused Applications", LOW, "Applications with zero active users"
)
MOVER_ISSUES = Metric(
    "Mover Privilege Creep Issues", MEDIUM, "Movers retaining old department access"
)


def build_dormancy_metric(policy: Policy) -> Metric:
    """Format the dormancy metric with the policy threshold, described in months if a multiple of 30 days."""
    days = policy.dormant_days
    span = f"{days}+ days" if days % 30 else f"{days // 30}+ months"
    return DORMANT_ACCESS._replace(
        label=DORMANT_ACCESS.label.format(days=days),
        description=DORMANT_ACCESS.description.format(span=span),
    )


def risk_summary(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Return all six metrics in report order, using a single pass over the assignments."""
    return compute_summary_metrics(
        enrich_assignments(snapshot, "left"), snapshot, policy
    )


def compute_summary_metrics(
    enriched: DataFrame, snapshot: Snapshot, policy: Policy
) -> DataFrame:
    """Compute the six metrics from enriched assignments that retain unmatched ids, or from `audit_evidence`."""
    dimensions = [
        snapshot.employees.select("status"),
        snapshot.applications.select("app_id"),
    ]
    metric_inputs = union_by_name([aggregate_exposure(enriched, policy), *dimensions])
    aggregates = {
        TOTAL_EMPLOYEES: F.count("status"),
        ACTIVE_EMPLOYEES: F.count_if(F.col("status") == ACTIVE),
        LEAVERS_WITH_ACCESS: F.count("leaver_id"),
        build_dormancy_metric(policy): F.zeroifnull(F.sum("dormant")),
        UNUSED_APPLICATIONS: F.count("app_id") - F.count("used_app_id"),
        MOVER_ISSUES: F.zeroifnull(F.sum("creep")),
    }
    return _aggregate_to_metric_rows(metric_inputs, aggregates)


def aggregate_exposure(
    enriched: DataFrame, policy: Policy, by: Sequence[str] = ()
) -> DataFrame:
    """Count `dormant` and `creep` findings, grouped by the `by` columns, leaver and in-use application.

    Each `by` group has one row per `leaver_id`, one per `used_app_id` with an active holder, and one
    for all other assignments. A plain count of either column therefore gives its distinct count.
    """
    is_in_use = (F.col("employee_status") == ACTIVE) & F.col("app_status").isNotNull()
    return enriched.groupBy(
        *by,
        F.when(is_leaver(), F.col("employee_id")).alias("leaver_id"),
        F.when(is_in_use, F.col("app_id")).alias("used_app_id"),
    ).agg(
        F.count_if(is_dormant(policy)).alias("dormant"),
        F.count_if(is_privilege_creep(policy)).alias("creep"),
    )


def count_total_employees(snapshot: Snapshot) -> DataFrame:
    """Count all employees, including leavers."""
    return _count_as_metric(snapshot.employees, TOTAL_EMPLOYEES)


def count_active_employees(snapshot: Snapshot) -> DataFrame:
    """Count active employees, excluding movers."""
    return _count_as_metric(get_employees_by_status(snapshot, ACTIVE), ACTIVE_EMPLOYEES)


def leavers_with_access(snapshot: Snapshot) -> DataFrame:
    """Count leavers with any assignment, even if its entitlement is missing from the catalogue."""
    leavers = with_assignment_count(get_employees_by_status(snapshot, LEAVER), snapshot)
    return _count_as_metric(
        leavers.filter(F.col("assignments") > 0), LEAVERS_WITH_ACCESS
    )


def count_dormant_assignments(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Count dormant assignments. Unlike the dormant access audit, this includes unmatched ids."""
    return _count_as_metric(
        snapshot.assignments.filter(is_dormant(policy)), build_dormancy_metric(policy)
    )


def count_unused_applications(snapshot: Snapshot) -> DataFrame:
    """Count applications that no active employee has access to."""
    unused_apps = find_unused_applications(
        access_detail(snapshot), snapshot.applications
    )
    return _count_as_metric(unused_apps, UNUSED_APPLICATIONS)


def mover_issues(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Count assignments (not employees) flagged as privilege creep."""
    return _count_as_metric(mover_access(access_detail(snapshot), policy), MOVER_ISSUES)


def _count_as_metric(df: DataFrame, metric: Metric) -> DataFrame:
    return _aggregate_to_metric_rows(df, {metric: F.count("*")})


def _aggregate_to_metric_rows(
    df: DataFrame, aggregates: dict[Metric, Column]
) -> DataFrame:
    metric_structs = [
        F.struct(
            F.lit(metric.label).alias("metric"),
            aggregate.alias("value"),
            F.lit(metric.risk_level).alias("risk_level"),
            F.lit(metric.description).alias("description"),
        )
        for metric, aggregate in aggregates.items()
    ]
    return df.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))
