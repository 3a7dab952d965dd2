"""Convert timelines to validity periods for point-in-time audits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.ordered import OrderedScan
from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import is_true
from grantlens.operators.history.merge import (
    compact_access_changes,
    get_first_live_grants,
)
from grantlens.operators.history.timeline import CHANGE_ORDER, filter_before_day
from grantlens.sources.schemas import ASSIGNMENT_KEY

_VERSIONED_COLUMNS = ["department", "job_title", "status"]
_PAIR_SCAN = OrderedScan(ASSIGNMENT_KEY, CHANGE_ORDER)
_MICROSECONDS_PER_HOUR = 3600 * 10**6


def employee_history(timeline: DataFrame) -> DataFrame:
    """Build a gapless, versioned SCD Type 2 history of each employee's department, job title and status.

    When changes share a timestamp, only the last applies. A null `valid_from` marks a version from
    the snapshot, and a null `valid_to` marks the current version.
    """
    scan = OrderedScan(["employee_id"], ["changed_at"])
    records = timeline.groupBy("employee_id", "changed_at").agg(
        F.max_by(F.struct(*_VERSIONED_COLUMNS), F.struct("change_id")).alias("state")
    )
    records = scan.max_before(
        scan.cut(materialize(records)), F.struct("changed_at", "state"), "previous"
    )
    version_starts = records.filter(~F.col("state").eqNullSafe(F.col("previous.state")))
    version_starts = scan.sum_before(version_starts, F.lit(1), "earlier")
    # Each state change opens a new version and closes the previous one.
    boundaries = version_starts.withColumn("opens", F.explode(F.lit([True, False])))
    is_start = F.col("opens")
    version = (F.col("earlier") + is_start.cast("int")).cast("int").alias("version")
    return (
        boundaries.groupBy("employee_id", version)
        .agg(
            F.max(F.when(is_start, F.col("state"))).alias("state"),
            F.max(F.when(is_start, F.col("changed_at"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("changed_at"))).alias("valid_to"),
        )
        .filter(F.col("version") > 0)
        .select("employee_id", "version", "state.*", "valid_from", "valid_to")
    )


def access_history(timeline: DataFrame) -> DataFrame:
    """Build numbered validity periods for each assignment key.

    Redundant grants and revokes are ignored. A null `held_from` means the access dates from the
    snapshot, and a null `held_until` means it is still held.
    """
    is_grant = F.col("is_grant")
    changed_at = F.col("changed_at")
    # Transitions alternate, starting with a grant, so each grant and the next revoke form one period.
    transitions = _PAIR_SCAN.sum_before(
        _get_state_transitions(timeline), F.lit(1), "earlier"
    )
    period = (F.shiftright("earlier", 1) + 1).cast("int").alias("period")
    return transitions.groupBy(*ASSIGNMENT_KEY, period).agg(
        F.max(F.when(is_grant, changed_at)).alias("held_from"),
        F.max(F.when(~is_grant, changed_at)).alias("held_until"),
    )


def access_as_of(timeline: DataFrame, day: date) -> DataFrame:
    """Return assignments held at the start of a UTC day, with each period's opening grant (null for snapshot rows)."""
    return get_first_live_grants(
        compact_access_changes(filter_before_day(timeline, day))
    ).withColumnRenamed("changed_at", "granted_at")


def regranted_access(timeline: DataFrame, within_hours: int) -> DataFrame:
    """Return effective revokes paired with the grant that restored access less than `within_hours` later."""
    transitions = _PAIR_SCAN.max_before(
        _get_state_transitions(timeline), F.struct(*CHANGE_ORDER), "revoke"
    )
    gap_hours = (
        F.unix_micros("changed_at") - F.unix_micros("revoke.changed_at")
    ) / _MICROSECONDS_PER_HOUR
    return transitions.filter(F.col("is_grant") & (gap_hours < within_hours)).select(
        F.col("revoke.change_id").alias("revoke_change_id"),
        *ASSIGNMENT_KEY,
        F.col("revoke.changed_at").alias("revoked_at"),
        F.col("change_id").alias("grant_change_id"),
        F.col("changed_at").alias("regranted_at"),
        gap_hours.alias("gap_hours"),
    )


def _get_state_transitions(timeline: DataFrame) -> DataFrame:
    """Drop no-op changes: grants of access already held and revokes of access not held."""
    changes = _PAIR_SCAN.max_before(
        _PAIR_SCAN.cut(timeline), F.struct(*CHANGE_ORDER, "is_grant"), "previous"
    )
    return changes.filter(F.col("is_grant") != is_true(F.col("previous.is_grant")))
