"""Streaming checks of usage events and new grants against the snapshot."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.functions.conditions import first_matching_label
from grantlens.functions.dates import days_between, to_utc_date
from grantlens.functions.findings import is_leaver, is_privilege_creep
from grantlens.operators.detail import (
    select_holders,
    get_employees_by_status,
    with_catalogue,
)
from grantlens.operators.roles.department import build_department_roles
from grantlens.operators.roles.profiles import build_active_profiles
from grantlens.policy import (
    GRANT,
    LEAVER,
    RETIRED,
    SUCCESS,
    CURRENT_REVIEW_POLICY,
    Policy,
)
from grantlens.sources.schemas import (
    ACCESS_CHANGES,
    EMPLOYEES,
    ASSIGNMENT_KEY,
    USAGE_EVENTS,
)
from grantlens.sources.snapshot import Snapshot, read_snapshot
from grantlens.streaming.ranges import Ranges
from grantlens.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamRun
from grantlens.streaming.tables import SEED_BATCH_ID, StreamTable

ALERTS = StreamTable(
    "alerts",
    "event_id bigint, employee_id bigint, entitlement_id bigint, app_name string, "
    "event_time timestamp, days_since_leaving bigint",
    order="event_time",
    period="week",
)
VERDICTS = StreamTable(
    "verdicts",
    "change_id bigint, employee_id bigint, entitlement_id bigint, verdict string, received_at timestamp",
    order="received_at",
    period="week",
)
_EMPLOYEE_LOOKUP = StreamTable(
    "people",
    "employee_id bigint, department string, status string, leave_date date",
    order="employee_id",
)


def stream_leaver_use_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per successful usage event by a former employee, and return all alerts."""
    run = StreamRun(spark, input_dir, output_dir, pace)
    alerts_table = run.open(ALERTS)
    filter_snapshot = _build_snapshot_filter(run, read_snapshot(spark, input_dir))

    def write_alerts(events: DataFrame, batch_id: int) -> None:
        alerts_table.append_unseen(
            find_leaver_uses(events, filter_snapshot(events)), ["event_id"], batch_id
        )

    successes = run.follow(USAGE_EVENTS).filter(F.col("outcome") == SUCCESS)
    run.consume(
        successes.select("event_id", *ASSIGNMENT_KEY, "event_time").dropna(
            subset="event_time"
        ),
        write_alerts,
    )
    return alerts_table.read().drop("batch")


def stream_grant_screening(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = CURRENT_REVIEW_POLICY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Assign each new grant one verdict using the audit rules and mined roles, and return all verdicts."""
    run = StreamRun(spark, input_dir, output_dir, pace)
    snapshot = read_snapshot(spark, input_dir)
    roles = build_department_roles(build_active_profiles(snapshot), policy)
    verdicts = run.open(VERDICTS)
    filter_snapshot = _build_snapshot_filter(run, snapshot)

    def write_verdicts(grants: DataFrame, batch_id: int) -> None:
        verdicts.append_unseen(
            with_verdict(grants, filter_snapshot(grants), roles, policy),
            ["change_id"],
            batch_id,
        )

    grants = run.follow(ACCESS_CHANGES).filter(F.col("change_type") == GRANT)
    run.consume(
        grants.select("change_id", *ASSIGNMENT_KEY, "received_at"), write_verdicts
    )
    return verdicts.read().drop("received_at", "batch")


def find_leaver_uses(events: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return usage events by leavers, enriched with the application (if known) and days since leaving."""
    leavers = get_employees_by_status(snapshot, LEAVER).select(
        "employee_id", "leave_date"
    )
    return with_catalogue(
        lookup(events, leavers, "employee_id"), snapshot, "left"
    ).withColumn(
        "days_since_leaving", days_between("leave_date", to_utc_date("event_time"))
    )


def with_verdict(
    grants: DataFrame, snapshot: Snapshot, roles: DataFrame, policy: Policy
) -> DataFrame:
    """Add a `verdict` column with the label of the first rule that matches each grant."""
    verdict_rules = {
        "unknown": F.col("employee_status").isNull() | F.col("app_status").isNull(),
        "leaver": is_leaver(),
        "retired": F.col("app_status") == RETIRED,
        "mover": is_privilege_creep(policy),
        "in_role": F.array_contains("role", F.col("entitlement_name")),
        "exception": F.lit(True),
    }
    employees = select_holders(snapshot).select(
        "employee_id", "department", "employee_status"
    )
    enriched = with_catalogue(
        lookup(grants, employees, "employee_id", "left"), snapshot, "left"
    )
    return lookup(enriched, roles, "department", "left").withColumn(
        "verdict", first_matching_label(verdict_rules)
    )


def _build_snapshot_filter(
    run: StreamRun, snapshot: Snapshot
) -> Callable[[DataFrame], Snapshot]:
    """Return a function that restricts the snapshot's employees to a micro-batch's ID ranges.

    Employees are written once, sorted by ID, so each micro-batch reads only the pages it needs.
    """
    employees = run.open(_EMPLOYEE_LOOKUP)
    employees.append(snapshot.employees, SEED_BATCH_ID)
    return lambda batch_df: snapshot.replacing(
        {EMPLOYEES: employees.read(within=Ranges.of(batch_df, "employee_id"))}
    )
