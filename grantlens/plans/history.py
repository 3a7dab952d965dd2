"""Jobs that combine a snapshot with subsequent feeds and the next extract."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.joins import union_by_name
from grantlens.operators.audit import trend
from grantlens.operators.history import lifecycle, periods, reconciliation, timeline
from grantlens.plans.store import StoreUpdate
from grantlens.policy import NEXT_REVIEW_POLICY, CURRENT_REVIEW_POLICY, Policy
from grantlens.sources.releases import publish_dataset
from grantlens.sources.schemas import (
    ACCESS_CHANGES,
    ASSIGNMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    REVIEW_DECISIONS,
    USAGE_EVENTS,
)
from grantlens.sources.snapshot import read_extract, read_snapshot
from grantlens.sources.tables import find_dataset, read_published, read_raw, read_table


def merge_access_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge grants and revocations into the assignments in `output_dir`, and return the merged table.

    If `output_dir` has no snapshot, it is initialised from the one in `input_dir`. Later runs need only
    new feed records, in any order; the merge is idempotent.
    """
    update = StoreUpdate(spark, input_dir, output_dir)
    update.apply_access_changes()
    return update.publish()[ASSIGNMENTS.name].select(*ASSIGNMENTS.columns)


def merge_employee_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge joiners, movers and leavers into the employees in `output_dir`, and return the merged table.

    If `output_dir` has no snapshot, it is initialised from the one in `input_dir`. Later runs need only
    new feed records, in any order; the merge is idempotent.
    """
    update = StoreUpdate(spark, input_dir, output_dir)
    update.apply_employee_changes()
    return update.publish()[EMPLOYEES.name].drop("changed_at")


def employee_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each employee's department, title and status history. Reruns pick up late-arriving changes."""
    history = periods.employee_history(_read_employee_timeline(spark, input_dir))
    return publish_dataset("employee_history", history, output_dir)


def access_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the validity periods of each assignment. Reruns pick up late-arriving changes."""
    history = periods.access_history(_read_access_timeline(spark, input_dir))
    return publish_dataset("access_history", history, output_dir)


def access_as_of(
    spark: SparkSession, input_dir: str, day: date = NEXT_REVIEW_POLICY.as_of
) -> DataFrame:
    """List assignments as of the start of a UTC day after the snapshot, with the change that granted each."""
    return periods.access_as_of(_read_access_timeline(spark, input_dir), day)


def regranted_access(
    spark: SparkSession, input_dir: str, within_hours: int = 14 * 24
) -> DataFrame:
    """Find access regranted soon after revocation, a sign that it was still needed."""
    return periods.regranted_access(
        _read_access_timeline(spark, input_dir), within_hours
    )


def access_reconciliation(
    spark: SparkSession, input_dir: str, extract_day: date = NEXT_REVIEW_POLICY.as_of
) -> DataFrame:
    """Reconcile expected access with the next extract to find unapproved grants and failed revocations."""
    extract_assignments = read_extract(spark, input_dir).assignments
    return reconciliation.access_reconciliation(
        _read_access_timeline(spark, input_dir), extract_assignments, extract_day
    )


def finding_trend(
    spark: SparkSession,
    input_dir: str,
    policy: Policy = CURRENT_REVIEW_POLICY,
    extract_day: date = NEXT_REVIEW_POLICY.as_of,
) -> DataFrame:
    """Classify findings as new, resolved or still open in the next extract."""
    snapshot = read_snapshot(spark, input_dir)
    extract = read_extract(spark, input_dir)
    return trend.finding_trend(
        snapshot, policy, extract, replace(policy, as_of=extract_day)
    )


def previous_department_access(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """List access that employees retain to the applications of a department they actually left."""
    employees = _read_employee_timeline(spark, input_dir)
    access = _read_access_timeline(spark, input_dir)
    return lifecycle.previous_department_access(
        employees, access, read_snapshot(spark, input_dir), policy
    )


def offboarding_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how long it takes to revoke all access after an employee leaves."""
    return lifecycle.offboarding_lag(
        _read_employee_timeline(spark, input_dir),
        _read_access_timeline(spark, input_dir),
    )


def usage_without_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find successful uses of an entitlement that the employee did not hold at event time."""
    events = read_table(spark, input_dir, USAGE_EVENTS)
    return reconciliation.usage_without_access(
        _read_access_timeline(spark, input_dir), events
    )


def review_follow_up(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that access rejected in a review has a revocation in the feed and is absent from the next extract."""
    decisions = read_table(spark, input_dir, REVIEW_DECISIONS)
    extract_assignments = read_extract(spark, input_dir).assignments
    return reconciliation.review_follow_up(
        decisions, _read_access_changes(spark, input_dir), extract_assignments
    )


def daily_leaver_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = CURRENT_REVIEW_POLICY.as_of,
    last_day: date = NEXT_REVIEW_POLICY.as_of - timedelta(days=1),
) -> DataFrame:
    """Backfill daily metrics on leavers who still hold access, and return the rows in the date range.

    Previously published rows outside the range are preserved.
    """
    employees = _read_employee_timeline(spark, input_dir)
    access = _read_access_timeline(spark, input_dir)
    metrics = lifecycle.compute_daily_leaver_metrics(
        employees, access, first_day, last_day
    )
    in_range = F.col("day").between(first_day, last_day)
    if output_dir and find_dataset(spark, output_dir, "daily_leavers"):
        metrics = union_by_name(
            [
                metrics,
                read_published(spark, output_dir, "daily_leavers").filter(~in_range),
            ]
        )
    return publish_dataset("daily_leavers", metrics, output_dir).filter(in_range)


def _read_access_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    return timeline.get_valid_access_changes(read_raw(spark, input_dir, ACCESS_CHANGES))


def _read_access_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    assignments = read_table(spark, input_dir, ASSIGNMENTS)
    return timeline.build_access_timeline(
        assignments, _read_access_changes(spark, input_dir)
    )


def _read_employee_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    changes = timeline.get_valid_employee_changes(
        read_raw(spark, input_dir, EMPLOYEE_CHANGES)
    )
    return timeline.build_employee_timeline(
        read_table(spark, input_dir, EMPLOYEES), changes
    )
