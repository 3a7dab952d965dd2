"""Merge changes into stored tables. The result is independent of arrival order and batching.

Each stored row records the change that produced it in the `CHANGE_ORDER` columns, so late-arriving
changes can be ordered relative to those already applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import is_true
from grantlens.functions.dates import to_utc_date
from grantlens.operators.history.timeline import (
    CHANGE_ORDER,
    get_latest_employee_records,
    build_employee_timeline,
)
from grantlens.sources.schemas import ASSIGNMENTS, EMPLOYEES, ASSIGNMENT_KEY


def merge_employees(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each employee's full row from their latest change. Employees are never deleted."""
    merged = get_latest_employee_records(build_employee_timeline(target, changes))
    return merged.select(*EMPLOYEES.columns, *CHANGE_ORDER)


def compact_access_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and drop those that precede the last revoke of their assignment key.

    All subsequent grants are retained because a late-arriving revoke may fall between any two of them.
    """
    changes = materialize(changes.distinct())
    sort_key = F.struct(*CHANGE_ORDER)
    revokes = changes.filter(~F.col("is_grant"))
    last_revokes = revokes.groupBy(*ASSIGNMENT_KEY).agg(
        F.max(sort_key).alias("last_revoke")
    )
    with_last_revoke = lookup(changes, last_revokes, ASSIGNMENT_KEY, "left")
    return with_last_revoke.filter(~is_true(sort_key < F.col("last_revoke"))).drop(
        "last_revoke"
    )


def merge_assignments(target: DataFrame, compacted_changes: DataFrame) -> DataFrame:
    """Apply the full set of compacted changes to the stored assignments.

    Snapshot rows keep their dates until revoked. Every other current assignment takes its
    `granted_date` from its first unrevoked grant and has a null `last_used_date`.
    """
    if "change_id" in target.columns:
        target = target.filter(F.col("change_id").isNull())
    revokes = compacted_changes.filter(~F.col("is_grant"))
    unrevoked = target.join(revokes, ASSIGNMENT_KEY, "anti")
    grants = get_first_live_grants(compacted_changes).withColumn(
        "granted_date", to_utc_date("changed_at")
    )
    merged = union_by_name([unrevoked, grants.join(unrevoked, ASSIGNMENT_KEY, "anti")])
    return merged.select(*ASSIGNMENTS.columns, *CHANGE_ORDER)


def get_first_live_grants(compacted_changes: DataFrame) -> DataFrame:
    """Return the first grant per assignment key in the compacted changes. Later grants are no-ops."""
    first_grant = F.min(F.struct(*CHANGE_ORDER)).alias("first")
    return (
        compacted_changes.filter("is_grant")
        .groupBy(*ASSIGNMENT_KEY)
        .agg(first_grant)
        .select(*ASSIGNMENT_KEY, "first.*")
    )


def get_latest_uses(usage_events: DataFrame) -> DataFrame:
    """Return the latest `event_time` per assignment key. Unassigned keys are kept, as their grant may arrive late."""
    return usage_events.groupBy(*ASSIGNMENT_KEY).agg(
        F.max("event_time").alias("event_time")
    )


def merge_uses(assignments: DataFrame, latest_uses: DataFrame) -> DataFrame:
    """Advance `last_used_date` on merged assignments, ignoring usage before the grant that created the row."""
    is_valid_use = ~is_true(F.col("event_time") < F.col("changed_at"))
    last_used = F.greatest(
        "last_used_date", F.when(is_valid_use, to_utc_date("event_time"))
    )
    return (
        assignments.join(latest_uses, ASSIGNMENT_KEY, "left")
        .withColumn("last_used_date", last_used)
        .drop("event_time")
    )
