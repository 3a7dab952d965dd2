"""Compare findings between consecutive access reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.sizing import estimate_task_count
from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import explode_matching_labels
from grantlens.functions.findings import finding_rules, is_dormant
from grantlens.operators.detail import enrich_assignments
from grantlens.policy import LEAVER, MOVER, Policy
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot, parse_dates


def finding_trend(
    snapshot: Snapshot, policy: Policy, next_extract: Snapshot, next_policy: Policy
) -> DataFrame:
    """Label each finding from either review as ``resolved``, ``new`` or ``persisting``."""
    earlier_tasks = estimate_task_count(snapshot.assignments)
    later_tasks = estimate_task_count(next_extract.assignments)
    earlier = enrich_assignments(snapshot, tasks=earlier_tasks).select(
        explode_matching_labels(finding_rules(policy)).alias("finding"), *ASSIGNMENT_KEY
    )
    later = compute_unvalidated_findings(
        parse_dates(next_extract), next_policy, later_tasks
    )
    findings = union_by_name(
        [
            earlier.withColumn("is_later", F.lit(False)),
            later.withColumn("is_later", F.lit(True)),
        ]
    )
    # Force a shuffle so the comparison does not share task memory with the joins of both reviews.
    findings = findings.repartition(earlier_tasks + later_tasks, *ASSIGNMENT_KEY)
    trend = F.when(F.bool_and("is_later"), "new").when(
        F.bool_or("is_later"), "persisting"
    )
    return findings.groupBy("finding", *ASSIGNMENT_KEY).agg(
        trend.otherwise("resolved").alias("trend")
    )


def compute_unvalidated_findings(
    extract: Snapshot, policy: Policy, tasks: int | None = None
) -> DataFrame:
    """Return findings triggered by any combination of matching rows in tables that may have duplicate keys.

    To avoid join fan-out, each table is first aggregated by key to the values the rules need.
    A department/owner mismatch exists unless the minimum and maximum of both are all equal.
    Assignments are split into `tasks` partitions, estimated from their row count by default.
    """
    tasks = tasks or estimate_task_count(extract.assignments)
    employees = extract.employees.groupBy("employee_id").agg(
        F.bool_or(F.col("status") == LEAVER).alias("has_left"),
        _min_max(F.when(F.col("status") == MOVER, F.col("department"))).alias(
            "departments"
        ),
    )
    owner = F.col("owner_department")
    applications = extract.applications.groupBy("app_id").agg(
        _min_max(F.when(~owner.isin(*policy.exempt_owners), owner)).alias("owners")
    )
    catalogue = (
        extract.entitlements.join(applications, "app_id")
        .groupBy("entitlement_id")
        .agg(_min_max(F.col("owners.least"), F.col("owners.greatest")).alias("owners"))
    )
    assignments = extract.assignments.dropna(subset=ASSIGNMENT_KEY).repartition(
        tasks, *ASSIGNMENT_KEY
    )
    deduplicated = assignments.groupBy(*ASSIGNMENT_KEY).agg(
        F.min("last_used_date").alias("last_used_date")
    )
    departments = F.col("departments")
    owners = F.col("owners")
    rules = {
        "leaver": F.col("has_left"),
        "dormant": is_dormant(policy),
        "mover": (departments["least"] != owners["greatest"])
        | (departments["greatest"] != owners["least"]),
    }
    employee_assignments = lookup(
        deduplicated, employees, "employee_id", costly=True, tasks=tasks
    )
    enriched = lookup(employee_assignments, materialize(catalogue), "entitlement_id")
    return enriched.select(
        explode_matching_labels(rules).alias("finding"), *ASSIGNMENT_KEY
    )


def _min_max(min_col: Column, max_col: Column | None = None) -> Column:
    """Aggregate to a struct of the minimum and maximum, or null if there are no non-null values."""
    min_value = F.min(min_col)
    max_value = F.max(min_col if max_col is None else max_col)
    return F.when(
        min_value.isNotNull(),
        F.struct(min_value.alias("least"), max_value.alias("greatest")),
    )
