"""Mover and leaver audits that require change history in addition to a snapshot."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.ranking import get_last_per_key
from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import is_true
from grantlens.functions.dates import to_utc_date
from grantlens.functions.findings import is_cross_department
from grantlens.operators.detail import with_catalogue
from grantlens.operators.history.timeline import (
    CHANGE_ORDER,
    get_latest_employee_records,
    get_held_pairs,
)
from grantlens.policy import LEAVER, Policy
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot

_MICROSECONDS_PER_HOUR = 3_600_000_000


def previous_department_access(
    employee_timeline: DataFrame,
    access_timeline: DataFrame,
    snapshot: Snapshot,
    policy: Policy,
) -> DataFrame:
    """Return assignments that current employees retain on applications owned by their former departments."""
    records = employee_timeline.select(
        "employee_id", "department", "status", *CHANGE_ORDER
    )
    current_employees = get_latest_employee_records(records).filter(
        F.col("status") != LEAVER
    )
    department_history = records.select(
        "employee_id", F.col("department").alias("owner_department")
    )
    former_departments = materialize(
        current_employees.join(department_history.distinct(), "employee_id")
        .filter(is_cross_department(policy))
        .select("employee_id", "department", "owner_department")
    )
    mover_timeline = lookup(access_timeline, former_departments, "employee_id", "semi")
    current_access = with_catalogue(get_held_pairs(mover_timeline), snapshot).select(
        *ASSIGNMENT_KEY, "app_id", "owner_department"
    )
    return lookup(
        current_access,
        former_departments,
        ["employee_id", "owner_department"],
        costly=True,
    ).select(
        *ASSIGNMENT_KEY,
        "app_id",
        F.col("department").alias("current_department"),
        F.col("owner_department").alias("former_department"),
    )


def offboarding_lag(
    employee_timeline: DataFrame, access_timeline: DataFrame
) -> DataFrame:
    """Compute each new leaver's assignment count at departure and the hours taken to revoke them all."""
    changed_at = F.col("changed_at")
    left_at = F.col("left_at")
    # Inside a struct, the snapshot's null timestamp is the minimum, so dropna excludes pre-existing leavers.
    departures = materialize(
        employee_timeline.filter(F.col("status") == LEAVER)
        .groupBy("employee_id")
        .agg(F.min(F.struct("changed_at"))["changed_at"].alias("left_at"))
        .dropna()
    )
    is_after_departure = is_true(changed_at > left_at)
    access_at_departure = (
        lookup(access_timeline, departures, "employee_id")
        .groupBy(*ASSIGNMENT_KEY, "left_at")
        .agg(
            F.max(
                F.when(~is_after_departure, F.struct(*CHANGE_ORDER, "is_grant"))
            ).alias("on_leaving"),
            F.min(F.when(is_after_departure & ~F.col("is_grant"), changed_at)).alias(
                "revoked_at"
            ),
        )
        .filter("on_leaving.is_grant")
    )
    held_count = F.count("entitlement_id")
    revoked_count = F.count("revoked_at")
    cleared_at = F.when(
        held_count == revoked_count, F.coalesce(F.max("revoked_at"), left_at)
    )
    lag_hours = (
        F.unix_micros("cleared_at") - F.unix_micros(left_at)
    ) / _MICROSECONDS_PER_HOUR
    return (
        union_by_name([departures, access_at_departure])
        .groupBy("employee_id", "left_at")
        .agg(
            held_count.alias("held"),
            revoked_count.alias("revoked"),
            cleared_at.alias("cleared_at"),
        )
        .withColumn("lag_hours", lag_hours)
    )


def compute_daily_leaver_metrics(
    employee_timeline: DataFrame,
    access_timeline: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count leavers, leavers with access and their assignments at the end of each day in a date range.

    Deltas are computed only for days on which an employee has a change, then summed across employees
    and accumulated over the range, so a longer range adds little cost.
    """
    if last_day < first_day:
        raise ValueError(f"the range from {first_day} to {last_day} is empty")
    day = F.greatest(to_utc_date("changed_at"), F.lit(first_day)).alias("day")

    def get_end_of_day_state(
        timeline: DataFrame, keys: list[str], state: Column
    ) -> DataFrame:
        dated_states = timeline.select(
            *keys, day, *CHANGE_ORDER, state.cast("int").alias("state")
        )
        in_range = dated_states.filter(F.col("day") <= F.lit(last_day))
        return get_last_per_key(in_range, [*keys, "day"], CHANGE_ORDER)

    is_leaver = F.col("status") == LEAVER
    leaver_ids = materialize(
        employee_timeline.filter(is_leaver).select("employee_id").distinct()
    )
    daily_status = get_end_of_day_state(
        lookup(employee_timeline, leaver_ids, "employee_id"), ["employee_id"], is_leaver
    )
    daily_access = get_end_of_day_state(
        lookup(access_timeline, leaver_ids, "employee_id"),
        ASSIGNMENT_KEY,
        F.col("is_grant"),
    )
    deltas = _compute_daily_deltas(daily_status, daily_access)

    metrics = [column for column in deltas.columns if column != "day"]
    first_day_row = employee_timeline.sparkSession.range(1).select(
        F.lit(first_day).alias("day")
    )
    return (
        union_by_name([deltas, first_day_row])
        .withColumn("day", F.explode(F.sequence("day", F.lit(last_day))))
        .groupBy("day")
        .agg(*(F.zeroifnull(F.sum(metric)).alias(metric) for metric in metrics))
    )


def _compute_daily_deltas(
    daily_status: DataFrame, daily_access: DataFrame
) -> DataFrame:
    """Compute the daily change in each metric. Each window partition has at most one row per day."""
    employee_window = Window.partitionBy("employee_id").orderBy("day")
    access_deltas = daily_access.select(
        "employee_id",
        "day",
        _delta_from_previous("state", ASSIGNMENT_KEY).alias("gained"),
    )
    daily_changes = (
        union_by_name([daily_status, access_deltas])
        .groupBy("employee_id", "day")
        .agg(F.max("state").alias("state"), F.sum("gained").alias("gained"))
    )
    is_leaver = F.zeroifnull(F.last("state", ignorenulls=True).over(employee_window))
    assignment_count = F.zeroifnull(F.sum("gained").over(employee_window))
    metric_exprs = {
        "leavers": is_leaver,
        "leavers_with_access": is_leaver * (assignment_count > 0).cast("int"),
        "assignments": is_leaver * assignment_count,
    }
    return (
        daily_changes.withColumns(metric_exprs)
        .select(
            "day",
            *(
                _delta_from_previous(metric, ["employee_id"]).alias(metric)
                for metric in metric_exprs
            ),
        )
        .groupBy("day")
        .agg(*(F.sum(metric).alias(metric) for metric in metric_exprs))
    )


def _delta_from_previous(column: str, keys: list[str]) -> Column:
    return F.col(column) - F.lag(column, default=0).over(
        Window.partitionBy(*keys).orderBy("day")
    )
