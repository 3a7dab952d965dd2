"""The access review report: a summary, four audit sections and the proposed roles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.concurrency import run_concurrently
from grantlens.operators.audit import standard
from grantlens.operators.audit.summary import HIGH, compute_summary_metrics
from grantlens.operators.detail import audit_evidence, filter_fully_matched
from grantlens.operators.roles.department import business_roles
from grantlens.policy import Policy
from grantlens.sources.snapshot import Snapshot


def build_leaver_section(detail: DataFrame) -> DataFrame:
    """Build the leaver access section, with every row marked as high risk."""
    leaver_access = standard.leaver_access(detail).drop("granted_date")
    return _rename_employee_name(leaver_access).withColumn("risk_level", F.lit(HIGH))


def build_dormant_section(detail: DataFrame, policy: Policy) -> DataFrame:
    """Build the dormant access section."""
    return _rename_employee_name(standard.dormant_access(detail, policy))


def build_mover_section(detail: DataFrame, policy: Policy) -> DataFrame:
    """Build the privilege creep section."""
    return _rename_employee_name(standard.mover_access(detail, policy))


def build_report_sections(snapshot: Snapshot, policy: Policy) -> dict[str, DataFrame]:
    """Return the six report sections keyed by title, in display order.

    Assignments are read in two concurrent scans: one for all the audits and one for the roles.
    """
    analyses = (audit_evidence, business_roles)
    spark = snapshot.assignments.sparkSession
    evidence, roles = run_concurrently(
        spark, analyses, lambda analysis: analysis(snapshot, policy)
    ).values()
    detail = filter_fully_matched(evidence)
    return {
        "Summary": compute_summary_metrics(evidence, snapshot, policy),
        "Leavers with Access": build_leaver_section(detail),
        "Unused Access": build_dormant_section(detail, policy),
        "Cleanup Candidates": standard.find_unused_applications(
            detail, snapshot.applications
        ),
        "Mover Issues": build_mover_section(detail, policy),
        "Proposed Business Roles": roles,
    }


def _rename_employee_name(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("employee_name", "name")
