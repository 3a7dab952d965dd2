"""Enrich assignments, changes and events with employee and application attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.functions.findings import finding_rules
from grantlens.policy import ACTIVE, Policy
from grantlens.sources.snapshot import Snapshot

DETAIL_COLUMNS = [
    "employee_id",
    "employee_name",
    "department",
    "employee_status",
    "leave_date",
    "app_id",
    "app_name",
    "owner_department",
    "app_status",
    "entitlement_id",
    "entitlement_name",
    "granted_date",
    "last_used_date",
]


def get_employees_by_status(snapshot: Snapshot, *statuses: str) -> DataFrame:
    """Return employees with any of the given statuses."""
    return snapshot.employees.filter(F.col("status").isin(*statuses))


def select_holders(snapshot: Snapshot) -> DataFrame:
    """Return employees with columns renamed to avoid ambiguity when joined to applications."""
    return snapshot.employees.withColumnsRenamed(
        {"name": "employee_name", "status": "employee_status"}
    )


def with_catalogue(df: DataFrame, snapshot: Snapshot, how: str = "inner") -> DataFrame:
    """Add the entitlement and application columns for each row's `entitlement_id`."""
    return with_application(
        lookup(df, snapshot.entitlements, "entitlement_id", how), snapshot, how
    )


def with_application(
    df: DataFrame, snapshot: Snapshot, how: str = "inner"
) -> DataFrame:
    """Add the application columns for each row's `app_id`."""
    applications = snapshot.applications.withColumnRenamed("status", "app_status")
    return lookup(df, applications, "app_id", how)


def enrich_assignments(
    snapshot: Snapshot, how: str = "inner", tasks: int | None = None
) -> DataFrame:
    """Join assignments to employees, entitlements and applications. A left join retains unmatched ids.

    Employees are joined first to keep catalogue text out of the only large shuffle. `tasks` sets the
    partition count of that shuffle.
    """
    employee_assignments = lookup(
        snapshot.assignments, select_holders(snapshot), "employee_id", how, tasks=tasks
    )
    return with_catalogue(employee_assignments, snapshot, how)


def access_detail(snapshot: Snapshot) -> DataFrame:
    """Return a denormalized row for each assignment with a matching employee, entitlement and application."""
    return enrich_assignments(snapshot).select(*DETAIL_COLUMNS)


def audit_evidence(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Materialize the minimal input for the standard audits and the summary so they can share one pass.

    The result contains the detail rows that have a finding, including those with unmatched ids, plus
    one marker row per application that represents its remaining assignments to active employees.
    """
    has_finding = F.greatest(*finding_rules(policy).values())
    passthrough_columns = ("employee_status", "app_id", "app_status")
    columns = (
        (
            name
            if name in passthrough_columns
            else F.when(F.col("has_finding"), F.col(name)).alias(name)
        )
        for name in DETAIL_COLUMNS
    )
    return materialize(
        enrich_assignments(snapshot, "left")
        .withColumn("has_finding", has_finding)
        .filter((F.col("employee_status") == ACTIVE) | F.col("has_finding"))
        .select(*columns)
        .distinct()
    )


def filter_fully_matched(enriched: DataFrame) -> DataFrame:
    """Filter left-joined rows to those with a matching employee, entitlement and application."""
    return enriched.dropna(subset=["employee_status", "app_status"])


def with_assignment_count(employees: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add an `assignments` count per employee, including entitlements missing from the catalogue."""
    counts = snapshot.assignments.groupBy("employee_id").agg(
        F.count("*").alias("assignments")
    )
    return employees.join(counts, "employee_id", "left").fillna({"assignments": 0})
