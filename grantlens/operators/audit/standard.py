"""The five standard audits. Each returns its rows sorted in report order.

A `detail` argument is the output of `access_detail`, computed directly or read from its stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.dates import days_between
from grantlens.functions.findings import is_dormant, is_leaver, is_privilege_creep
from grantlens.operators.detail import audit_evidence, filter_fully_matched
from grantlens.policy import ACTIVE, Policy
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot


def leaver_access(detail: DataFrame) -> DataFrame:
    """Return assignments still held by former employees, most recent leavers first."""
    return (
        detail.filter(is_leaver())
        .orderBy(F.desc_nulls_last("leave_date"), *ASSIGNMENT_KEY)
        .select(
            "employee_id",
            "employee_name",
            "department",
            "leave_date",
            "app_name",
            "entitlement_name",
            "granted_date",
            "last_used_date",
        )
    )


def dormant_access(detail: DataFrame, policy: Policy) -> DataFrame:
    """Return dormant assignments regardless of employee status, least recently used first."""
    return (
        detail.filter(is_dormant(policy))
        .orderBy("last_used_date", *ASSIGNMENT_KEY)
        .select(
            "employee_id",
            "employee_name",
            "department",
            "app_name",
            "entitlement_name",
            "last_used_date",
            days_between("last_used_date", F.lit(policy.as_of)).alias("days_inactive"),
        )
    )


def mover_access(detail: DataFrame, policy: Policy) -> DataFrame:
    """Return movers' assignments on applications owned by other departments (privilege creep).

    A snapshot does not record a mover's previous department, so any other non-exempt owner is flagged.
    """
    return (
        detail.filter(is_privilege_creep(policy))
        .orderBy(*ASSIGNMENT_KEY)
        .select(
            "employee_id",
            "employee_name",
            F.col("department").alias("current_department"),
            F.col("owner_department").alias("app_owner_department"),
            "app_name",
            "entitlement_name",
            "granted_date",
        )
    )


def find_unused_applications(detail: DataFrame, applications: DataFrame) -> DataFrame:
    """Return applications that no active employee has access to. Dormant access still counts as access."""
    used_apps = (
        detail.filter(F.col("employee_status") == ACTIVE).select("app_id").distinct()
    )
    return (
        applications.join(used_apps, "app_id", "anti")
        .select(
            "app_id",
            "app_name",
            "owner_department",
            F.col("status").alias("app_status"),
        )
        .orderBy("app_id")
    )


def entitlements_per_application(snapshot: Snapshot) -> DataFrame:
    """Count entitlements per application in descending order, including applications with none."""
    counts = snapshot.entitlements.groupBy("app_id").count()
    return (
        snapshot.applications.join(counts, "app_id", "left")
        .select(
            "app_id",
            "app_name",
            "owner_department",
            F.zeroifnull("count").alias("total_entitlements"),
        )
        .orderBy(F.desc("total_entitlements"), "app_id")
    )


def run_standard_audits(snapshot: Snapshot, policy: Policy) -> dict[str, DataFrame]:
    """Run all five audits in a single pass over the assignments and return the results keyed by name."""
    detail = filter_fully_matched(audit_evidence(snapshot, policy))
    return {
        "leaver_access": leaver_access(detail),
        "dormant_access": dormant_access(detail, policy),
        "unused_applications": find_unused_applications(detail, snapshot.applications),
        "mover_access": mover_access(detail, policy),
        "entitlements_per_application": entitlements_per_application(snapshot),
    }
