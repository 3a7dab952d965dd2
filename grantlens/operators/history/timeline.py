"""Build timelines: the union of a snapshot table and its changes under a common schema.

Rows take effect in `CHANGE_ORDER`. Snapshot rows have nulls in those columns, so they sort before all
changes. Feeds can contain duplicate rows, which timeline operations must not double-count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import union_by_name
from grantlens.distributed.ranking import get_last_per_key
from grantlens.functions.conditions import missing_value_reason
from grantlens.functions.dates import utc_midnight
from grantlens.policy import GRANT, REVOKE, SUCCESS
from grantlens.sources.schemas import EMPLOYEE_CHANGES, EMPLOYEES, ASSIGNMENT_KEY

CHANGE_ORDER = ["changed_at", "change_id"]


def get_valid_access_changes(feed: DataFrame) -> DataFrame:
    """Return valid grants and revokes from the raw feed, with an `is_grant` flag."""
    is_grant = (F.col("change_type") == GRANT).alias("is_grant")
    return feed.filter(_access_change_rejection_reason().isNull()).select(
        *ASSIGNMENT_KEY, *CHANGE_ORDER, is_grant
    )


def get_rejected_access_changes(feed: DataFrame) -> DataFrame:
    """Return distinct invalid access changes from the raw feed, with a `rejection` reason."""
    return _get_rejected_rows(feed, _access_change_rejection_reason())


def get_valid_employee_changes(feed: DataFrame) -> DataFrame:
    """Return valid rows from the raw feed, cast to the schema. An unparseable date does not invalidate a row."""
    valid_changes = feed.filter(_employee_change_rejection_reason().isNull())
    return EMPLOYEE_CHANGES.typed(valid_changes).select(
        *EMPLOYEES.columns, *CHANGE_ORDER
    )


def get_rejected_employee_changes(feed: DataFrame) -> DataFrame:
    """Return distinct invalid employee changes from the raw feed, with a `rejection` reason."""
    return _get_rejected_rows(feed, _employee_change_rejection_reason())


def get_successful_uses(feed: DataFrame) -> DataFrame:
    """Return the assignment key and `event_time` of each valid, successful event in the raw feed."""
    return (
        feed.filter(F.col("outcome") == SUCCESS)
        .select(*ASSIGNMENT_KEY, "event_time")
        .dropna()
    )


def get_rejected_events(feed: DataFrame) -> DataFrame:
    """Return distinct raw events that are missing required values, with a `rejection` reason."""
    return _get_rejected_rows(
        feed, missing_value_reason(*ASSIGNMENT_KEY, "outcome", "event_time")
    )


def build_access_timeline(assignments: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the snapshot's assignments, treated as grants, with valid access changes."""
    return union_by_name(
        [changes, assignments.select(*ASSIGNMENT_KEY, F.lit(True).alias("is_grant"))]
    )


def build_employee_timeline(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the snapshot's employees with valid employee changes."""
    return union_by_name([employees, changes])


def filter_before_day(timeline: DataFrame, day: date) -> DataFrame:
    """Return snapshot rows and the changes made before the start of `day` (UTC)."""
    return timeline.filter(
        F.col("changed_at").isNull() | (F.col("changed_at") < utc_midnight(day))
    )


def get_held_pairs(timeline: DataFrame) -> DataFrame:
    """Return assignment keys whose latest timeline row is a grant, with that grant's timestamp and id."""
    return (
        get_last_per_key(timeline, ASSIGNMENT_KEY, CHANGE_ORDER)
        .filter("is_grant")
        .drop("is_grant")
    )


def get_latest_employee_records(timeline: DataFrame) -> DataFrame:
    """Return the latest timeline record for each employee."""
    return get_last_per_key(timeline, ["employee_id"], CHANGE_ORDER)


def _access_change_rejection_reason() -> Column:
    unknown_type = F.when(
        ~F.col("change_type").isin(GRANT, REVOKE), "unknown_change_type"
    )
    return F.coalesce(
        missing_value_reason(*ASSIGNMENT_KEY, "change_type", "changed_at"), unknown_type
    )


def _employee_change_rejection_reason() -> Column:
    return missing_value_reason(*EMPLOYEES.required, "changed_at")


def _get_rejected_rows(feed: DataFrame, rejection_reason: Column) -> DataFrame:
    return (
        feed.withColumn("rejection", rejection_reason)
        .filter(F.col("rejection").isNotNull())
        .distinct()
    )
