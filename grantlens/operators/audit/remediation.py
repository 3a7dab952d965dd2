"""Apply access review findings to a snapshot, splitting it into retained and removed rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import first_matching_label
from grantlens.functions.findings import finding_rules
from grantlens.operators.audit.standard import (
    run_standard_audits,
    find_unused_applications,
)
from grantlens.operators.detail import enrich_assignments
from grantlens.policy import Policy
from grantlens.sources.schemas import APPLICATIONS, ASSIGNMENTS, ENTITLEMENTS, Table
from grantlens.sources.snapshot import Snapshot


class Remediation(NamedTuple):
    """The remediated snapshot and the full rows removed from each affected table, with a `reason` column."""

    kept: Snapshot
    removed: dict[Table, DataFrame]


def remediate(snapshot: Snapshot, policy: Policy) -> Remediation:
    """Remove assignments flagged by the audits, then any applications left without an active holder.

    Removing an application cascades to its entitlements and remaining assignments. Employees are retained.
    """
    is_matched = F.col("employee_status").isNotNull() & F.col("app_status").isNotNull()
    finding = F.when(is_matched, first_matching_label(finding_rules(policy))).alias(
        "finding"
    )
    audited_assignments = materialize(
        enrich_assignments(snapshot, "left").select(
            *ASSIGNMENTS.columns, "employee_status", "app_id", finding
        )
    )
    unused_apps = find_unused_applications(
        audited_assignments.filter(F.col("finding").isNull()), snapshot.applications
    )
    unused_apps = materialize(
        unused_apps.select("app_id", F.lit("unused_application").alias("reason"))
    )
    tables_with_reasons = {
        table: lookup(snapshot[table], unused_apps, "app_id", "left")
        for table in (APPLICATIONS, ENTITLEMENTS)
    }
    tables_with_reasons[ASSIGNMENTS] = lookup(
        audited_assignments, unused_apps, "app_id", "left"
    ).withColumn("reason", F.coalesce("finding", "reason"))
    is_retained = F.col("reason").isNull()
    return Remediation(
        snapshot.replacing(
            {
                table: df.filter(is_retained).select(*table.columns)
                for table, df in tables_with_reasons.items()
            }
        ),
        {
            table: df.filter(~is_retained).select(*table.columns, "reason")
            for table, df in tables_with_reasons.items()
        },
    )


def list_audits_with_findings(snapshot: Snapshot, policy: Policy) -> list[str]:
    """Return the names of the standard audits with at least one finding."""
    audits = run_standard_audits(snapshot, policy)
    del audits["entitlements_per_application"]
    audit_names = union_by_name(
        df.select(F.lit(name).alias("audit")) for name, df in audits.items()
    )
    return sorted(row.audit for row in audit_names.distinct().collect())
