"""Identify assignment-level findings, rank them and route them to owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.ranking import get_top_n_per_group
from grantlens.functions.conditions import (
    explode_matching_labels,
    first_matching_label,
    is_true,
)
from grantlens.functions.findings import (
    finding_rules,
    is_leaver,
    is_privilege_creep,
    privilege_level,
)
from grantlens.operators.audit.summary import HIGH, MEDIUM
from grantlens.operators.detail import enrich_assignments
from grantlens.policy import RETIRED, Policy
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot


def build_revocation_worklist(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Return one row per assignment to revoke, with its findings and the responsible owner."""
    return _get_flagged_assignments(snapshot, policy).select(
        *ASSIGNMENT_KEY,
        "app_id",
        "owner_department",
        "is_leaver",
        "is_dormant",
        "is_mover",
        F.when(F.col("is_leaver"), HIGH).otherwise(MEDIUM).alias("risk_level"),
    )


def riskiest_employees(snapshot: Snapshot, policy: Policy, top_n: int) -> DataFrame:
    """Return the `top_n` employees per department, ranked by high-risk and then medium-risk finding counts."""
    finding_counts = (
        _get_flagged_assignments(snapshot, policy)
        .groupBy("department", "employee_id")
        .agg(
            F.count_if("is_leaver").alias("high_findings"),
            (F.count_if("is_dormant") + F.count_if("is_mover")).alias(
                "medium_findings"
            ),
        )
    )
    order_by = [F.desc("high_findings"), F.desc("medium_findings"), "employee_id"]
    return get_top_n_per_group(finding_counts, ["department"], order_by, top_n).select(
        "department", "position", "employee_id", "high_findings", "medium_findings"
    )


def findings_by_privilege_level(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Count assignments, holders and findings by application owner and privilege level."""
    rules = finding_rules(policy)
    return (
        enrich_assignments(snapshot)
        .groupBy("owner_department", privilege_level().alias("level"))
        .agg(
            F.count("*").alias("assignments"),
            F.count_distinct("employee_id").alias("holders"),
            *(
                F.count_if(rule).alias(f"{name}_findings")
                for name, rule in rules.items()
            ),
        )
    )


def get_status_findings(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Return assignments flagged because of employee status, labelled ``leaver`` or ``mover``."""
    finding = first_matching_label(
        {"leaver": is_leaver(), "mover": is_privilege_creep(policy)}
    )
    return (
        enrich_assignments(snapshot)
        .filter(is_leaver() | is_privilege_creep(policy))
        .select(*ASSIGNMENT_KEY, "app_id", "department", finding.alias("finding"))
    )


def audit_blind_spots(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Return access risks that no standard audit specifically reports, one row per assignment and reason."""
    last_used = F.col("last_used_date")
    is_old_grant = F.col("granted_date") <= F.lit(policy.dormant_cutoff)
    reasons = {
        "unknown_employee": F.col("employee_status").isNull(),
        "uncatalogued": F.col("app_status").isNull(),
        "never_used": last_used.isNull() & is_old_grant,
        "retired_application": F.col("app_status") == RETIRED,
        "used_after_leaving": is_leaver() & (last_used > F.col("leave_date")),
    }
    all_assignments = enrich_assignments(snapshot, "left")
    return all_assignments.select(
        *ASSIGNMENT_KEY, explode_matching_labels(reasons).alias("reason")
    )


def _get_flagged_assignments(snapshot: Snapshot, policy: Policy) -> DataFrame:
    flags = {
        f"is_{name}": is_true(rule) for name, rule in finding_rules(policy).items()
    }
    return enrich_assignments(snapshot).withColumns(flags).filter(F.greatest(*flags))
