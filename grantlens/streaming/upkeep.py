"""Incrementally maintain findings and roles from the employee and access change feeds.

Each micro-batch computes the before and after state of only the employees it affects. The batch
rules run on both states, and the delta is applied to the stored table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.concurrency import run_concurrently
from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize
from grantlens.operators.audit.findings import get_status_findings
from grantlens.operators.history.timeline import (
    CHANGE_ORDER,
    build_access_timeline,
    build_employee_timeline,
    get_valid_access_changes,
    get_valid_employee_changes,
)
from grantlens.operators.roles.profiles import (
    DEPARTMENT_KEY,
    build_active_profiles,
    meets_role_threshold,
    count_holders_and_employees,
    with_headcount,
)
from grantlens.policy import CURRENT_REVIEW_POLICY, Policy
from grantlens.sources.schemas import (
    ACCESS_CHANGES,
    ASSIGNMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    ASSIGNMENT_KEY,
)
from grantlens.sources.snapshot import Snapshot, read_snapshot
from grantlens.streaming.ranges import Ranges
from grantlens.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamRun
from grantlens.streaming.tables import SEED_BATCH_ID, StreamTable

FINDINGS = StreamTable(
    "findings",
    "employee_id bigint, entitlement_id bigint, app_id bigint, department string, finding string",
    key=ASSIGNMENT_KEY,
)
ROLES = StreamTable(
    "roles",
    "department string, entitlement_name string, holders bigint, headcount bigint, drift string",
    key=("department", "entitlement_name"),
)
_HOLDER_COUNTS = StreamTable(
    "tallies",
    "department string, entitlement_name string, holders bigint",
    merged=False,
)
_CHANGES = StreamTable(
    "changes",
    "employee_id bigint, changed_at timestamp, change_id bigint, department string, "
    "job_title string, status string, entitlement_id bigint, is_grant boolean",
    order="employee_id",
)
_EMPLOYEE_ATTRIBUTES = ["department", "job_title", "status"]


def stream_open_findings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = CURRENT_REVIEW_POLICY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the leaver and mover audits as a stream and return the open findings."""
    run = StreamRun(spark, input_dir, output_dir, pace)
    snapshot = read_snapshot(spark, input_dir)
    change_log = ChangeLog(run, snapshot)
    findings_table = run.open(FINDINGS)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        before, after = change_log.advance(changes_df, batch_id)
        findings_table.replace(
            get_status_findings(before, policy),
            get_status_findings(after, policy),
            batch_id,
        )

    findings_table.upsert(get_status_findings(snapshot, policy), SEED_BATCH_ID)
    run.consume(change_log.stream, process_batch)
    return findings_table.current()


def stream_role_upkeep(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = CURRENT_REVIEW_POLICY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain department roles, labelling each entitlement name ``added``, ``dropped`` or ``kept``.

    The underlying holder counts have only one row per department and entitlement name, so each
    batch writes them in full.
    """
    run = StreamRun(spark, input_dir, output_dir, pace)
    snapshot = read_snapshot(spark, input_dir)
    change_log = ChangeLog(run, snapshot)
    counts_table = run.open(_HOLDER_COUNTS)
    roles_table = run.open(ROLES)

    def count_holders(state: Snapshot) -> DataFrame:
        return count_holders_and_employees(build_active_profiles(state), DEPARTMENT_KEY)

    def compute_drift_at(batch_id: int) -> DataFrame:
        return _compute_role_drift(
            counts_table.read_batch(SEED_BATCH_ID),
            counts_table.read_batch(batch_id),
            policy,
        )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        before, after = change_log.advance(changes_df, batch_id)
        previous_df = counts_table.read_batch(batch_id - 1)
        combined_df = union_by_name(
            [
                previous_df,
                count_holders(after),
                count_holders(before).withColumn("holders", -F.col("holders")),
            ]
        )
        totals_df = combined_df.groupBy("department", "entitlement_name").agg(
            F.sum("holders").alias("holders")
        )
        counts_table.append(totals_df.filter(F.col("holders") > 0), batch_id)
        roles_table.replace(
            roles_table.resolve(roles_table.read(before=batch_id)),
            compute_drift_at(batch_id),
            batch_id,
        )

    counts_table.append(count_holders(snapshot), SEED_BATCH_ID)
    run.consume(change_log.stream, process_batch)
    return (
        roles_table.current()
        if roles_table.next_batch() > 0
        else compute_drift_at(SEED_BATCH_ID)
    )


class ChangeLog:
    """A log of the initial snapshot and all later changes. `stream` is the union of both change feeds."""

    def __init__(self, run: StreamRun, snapshot: Snapshot):
        self._snapshot = snapshot
        self._table = run.open(_CHANGES)
        employee_changes_df = get_valid_employee_changes(run.follow(EMPLOYEE_CHANGES))
        access_changes_df = get_valid_access_changes(run.follow(ACCESS_CHANGES))
        self.stream = union_by_name([employee_changes_df, access_changes_df]).select(
            *self._table.columns
        )
        seed_df = build_employee_timeline(
            snapshot.employees,
            build_access_timeline(
                snapshot.assignments, self._table.read(SEED_BATCH_ID)
            ),
        )
        self._table.append(seed_df, SEED_BATCH_ID)

    def advance(
        self, changes_df: DataFrame, batch_id: int
    ) -> tuple[Snapshot, Snapshot]:
        """Append a micro-batch and return before and after snapshots of the affected employees."""
        self._table.append(changes_df, batch_id)
        affected_ids_df = (
            self._table.read_batch(batch_id).select("employee_id").distinct()
        )
        history_df = self._table.read(
            batch_id + 1, Ranges.of(affected_ids_df, "employee_id")
        )
        is_access_change = F.col("entitlement_id").isNotNull()
        timelines = {
            EMPLOYEES: history_df.filter(~is_access_change),
            ASSIGNMENTS: history_df.filter(is_access_change),
        }
        value_columns = {EMPLOYEES: _EMPLOYEE_ATTRIBUTES, ASSIGNMENTS: ["is_grant"]}
        states = run_concurrently(
            changes_df.sparkSession,
            timelines,
            lambda table: _get_before_and_after_states(
                timelines[table],
                table.key,
                value_columns[table],
                affected_ids_df,
                batch_id,
            ),
        )

        def build_snapshot(state_column: str) -> Snapshot:
            employees_df = (
                states[EMPLOYEES]
                .select("employee_id", f"{state_column}.*")
                .dropna(subset="status")
            )
            assignments_df = (
                states[ASSIGNMENTS]
                .filter(f"{state_column}.is_grant")
                .select(*ASSIGNMENT_KEY)
            )
            return self._snapshot.replacing(
                {EMPLOYEES: employees_df, ASSIGNMENTS: assignments_df}
            )

        return build_snapshot("before"), build_snapshot("after")


def _get_before_and_after_states(
    timeline_df: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
    affected_ids_df: DataFrame,
    batch_id: int,
) -> DataFrame:
    state = F.struct(*CHANGE_ORDER, *value_columns)
    is_current_batch = F.col("batch") == batch_id
    history_df = timeline_df.select(*key, *CHANGE_ORDER, *value_columns, "batch")
    return materialize(
        lookup(history_df, affected_ids_df, "employee_id", "semi")
        .groupBy(*key)
        .agg(
            F.max(F.when(~is_current_batch, state)).alias("before"),
            F.max(state).alias("after"),
        )
    )


def _compute_role_drift(start: DataFrame, end: DataFrame, policy: Policy) -> DataFrame:
    is_in_role = meets_role_threshold(policy.role_threshold) & (F.col("holders") > 0)
    baseline_df = with_headcount(start, DEPARTMENT_KEY).select(
        "department", "entitlement_name", is_in_role.alias("was_in_role")
    )
    combined_df = (
        union_by_name([baseline_df, end])
        .groupBy("department", "entitlement_name")
        .agg(
            F.zeroifnull(F.sum("holders")).alias("holders"),
            F.bool_or("was_in_role").alias("was_in_role"),
        )
    )
    was_in_role = F.col("was_in_role")
    drift = (
        F.when(was_in_role & is_in_role, "kept")
        .when(was_in_role, "dropped")
        .when(is_in_role, "added")
    )
    return (
        with_headcount(combined_df, DEPARTMENT_KEY)
        .select(
            "department",
            "entitlement_name",
            "holders",
            "headcount",
            drift.alias("drift"),
        )
        .dropna()
    )
