"""Jobs that audit a single snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import detail
from grantlens.operators.audit import (
    controls,
    findings,
    outliers,
    scorecards,
    standard,
    statistics,
)
from grantlens.policy import CURRENT_REVIEW_POLICY, Policy
from grantlens.sources.releases import publish, publish_dataset
from grantlens.sources.schemas import ASSIGNMENTS, CONFLICTING_LEVELS, REVIEW_DECISIONS
from grantlens.sources.snapshot import read_snapshot
from grantlens.sources.tables import read_table


def leaver_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the access that former employees still hold."""
    return standard.leaver_access(read_detail_for_sorting(spark, input_dir))


def dormant_access(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """List assignments past the dormancy threshold, with how long they have been unused."""
    return standard.dormant_access(
        read_detail_for_sorting(spark, input_dir, policy.dormant_cutoff), policy
    )


def unused_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the applications to which no active employee has access, as candidates for removal."""
    snapshot = read_snapshot(spark, input_dir)
    return standard.find_unused_applications(
        detail.access_detail(snapshot), snapshot.applications
    )


def mover_access(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """List access to other departments' applications held by employees who changed departments."""
    return standard.mover_access(read_detail_for_sorting(spark, input_dir), policy)


def entitlements_per_application(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the entitlements that each application defines."""
    return standard.entitlements_per_application(read_snapshot(spark, input_dir))


def access_detail(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish assignments joined to their employee, entitlement and application, for downstream audits."""
    return publish_dataset("access_detail", _read_detail(spark, input_dir), output_dir)


def revocation_worklist(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = CURRENT_REVIEW_POLICY,
) -> DataFrame:
    """Publish all assignments to revoke, partitioned by application owner.

    Department names may be empty, very long or differ only in case. The partition value is
    therefore a truncated slug of the name plus a hash, and the rows keep the exact name.
    """
    slug = F.substring(
        F.regexp_replace("owner_department", "[^A-Za-z0-9]+", "-"), 1, 40
    )
    partition_value = F.concat_ws(
        "-", slug, F.substring(F.sha2("owner_department", 256), 1, 16)
    )
    worklist = findings.build_revocation_worklist(
        read_snapshot(spark, input_dir), policy
    )
    # Rebalance so that small partitions produce one file and large ones are split across tasks.
    rebalanced = worklist.withColumn("owner", partition_value).hint(
        "rebalance", "owner"
    )
    return publish({"worklist": rebalanced}, output_dir, partition_by=["owner"])[
        "worklist"
    ].drop("owner")


def findings_by_privilege_level(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Count findings by privilege level, so that administrator access can be prioritised."""
    return findings.findings_by_privilege_level(read_snapshot(spark, input_dir), policy)


def riskiest_employees(
    spark: SparkSession,
    input_dir: str,
    policy: Policy = CURRENT_REVIEW_POLICY,
    per_department: int = 10,
) -> DataFrame:
    """List the employees with the highest access risk in each department."""
    return findings.riskiest_employees(
        read_snapshot(spark, input_dir), policy, per_department
    )


def audit_blind_spots(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """List risky access that the standard audits miss, with the reason."""
    return findings.audit_blind_spots(read_snapshot(spark, input_dir), policy)


def separation_of_duties(
    spark: SparkSession,
    input_dir: str,
    acting_levels: tuple[str, ...] = ("Administrator", "Editor", "Operator"),
    checking_levels: tuple[str, ...] = ("Approver", "auditor"),
) -> DataFrame:
    """Find employees who can both perform actions and approve or audit them in the same application."""
    snapshot = read_snapshot(spark, input_dir)
    return controls.separation_of_duties(snapshot, acting_levels, checking_levels)


def conflicting_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find employees who hold a pair of privilege levels listed in the conflicting levels table."""
    rules = read_table(spark, input_dir, CONFLICTING_LEVELS)
    return controls.conflicting_access(read_snapshot(spark, input_dir), rules)


def decision_scorecard(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Report how often each reviewer kept access that the audits had flagged."""
    decisions = read_table(spark, input_dir, REVIEW_DECISIONS)
    return controls.decision_scorecard(
        read_snapshot(spark, input_dir), decisions, policy
    )


def department_risk_scorecard(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Compute the six summary metrics per department."""
    return scorecards.build_department_risk_scorecard(
        read_snapshot(spark, input_dir), policy
    )


def application_scorecard(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Report assignment and usage metrics per application, and which are assigned but idle."""
    return scorecards.build_application_scorecard(
        read_snapshot(spark, input_dir), policy
    )


def offboarding_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each department's backlog of incompletely offboarded leavers over time."""
    return scorecards.compute_offboarding_backlog(read_snapshot(spark, input_dir))


def dormancy_threshold_sweep(
    spark: SparkSession,
    input_dir: str,
    policy: Policy = CURRENT_REVIEW_POLICY,
    limits: tuple[int, ...] = (30, 60, 90, 180, 270, 365),
) -> DataFrame:
    """Report what automatic revocation would remove at each dormancy threshold, given in days."""
    return scorecards.dormancy_threshold_sweep(
        read_snapshot(spark, input_dir), policy, limits
    )


def redundant_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find employees with multiple entitlements for one application, and recommend which to keep."""
    return outliers.redundant_access(read_snapshot(spark, input_dir))


def peer_outlier_access(
    spark: SparkSession, input_dir: str, max_share: float = 0.10
) -> DataFrame:
    """Find access that is rare among peers with the same department and job title."""
    return outliers.peer_outlier_access(read_snapshot(spark, input_dir), max_share)


def excess_access_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find active employees with far more entitlements than is typical for their department."""
    return outliers.find_employees_with_excess_access(read_snapshot(spark, input_dir))


def approx_inactivity_quantiles(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Estimate access inactivity quantiles per department, to calibrate the dormancy threshold."""
    return statistics.compute_inactivity_quantiles(
        read_snapshot(spark, input_dir), policy
    )


def audit_sample(
    spark: SparkSession, input_dir: str, per_department: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of each department's assignments for manual review."""
    return statistics.draw_audit_sample(
        read_snapshot(spark, input_dir), per_department, seed
    )


def read_detail_for_sorting(
    spark: SparkSession, folder: str, last_used_by: date | None = None
) -> DataFrame:
    """Read access detail for an audit to filter and sort, optionally skipping access used after `last_used_by`.

    A global sort samples its input before reading it. Spark pushes the audit's filter below the rebalance,
    so both passes read the shuffled findings and the tables are scanned and joined only once.
    """
    assignments = read_table(
        spark, folder, ASSIGNMENTS, last_used_by and {"last_used_date": last_used_by}
    )
    snapshot = read_snapshot(spark, folder).replacing({ASSIGNMENTS: assignments})
    return detail.access_detail(snapshot).hint("rebalance")


def _read_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    return detail.access_detail(read_snapshot(spark, input_dir))
