"""Incremental updates to the dormancy audit from usage events.

Duplicates do not affect min or max aggregates, so neither job stores event history for deduplication.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import is_true
from grantlens.functions.dates import days_between, to_utc_date
from grantlens.functions.findings import is_dormant
from grantlens.policy import NEXT_REVIEW_POLICY, SUCCESS, CURRENT_REVIEW_POLICY, Policy
from grantlens.sources.schemas import ASSIGNMENTS, ASSIGNMENT_KEY, USAGE_EVENTS
from grantlens.sources.tables import read_table
from grantlens.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamRun
from grantlens.streaming.tables import SEED_BATCH_ID, StreamTable

LAST_USES = StreamTable(
    "assignments",
    "employee_id bigint, entitlement_id bigint, last_used_date date, is_dormant boolean",
    key=ASSIGNMENT_KEY,
    order="employee_id",
)
REACTIVATIONS = StreamTable(
    "reactivations",
    "employee_id bigint, entitlement_id bigint, event_id bigint, event_time timestamp, days_inactive bigint",
    key=ASSIGNMENT_KEY,
)
_FIRST_USES = StreamTable(
    "first_uses",
    "employee_id bigint, entitlement_id bigint, last_used_date date, "
    "first struct<event_time: timestamp, event_id: bigint>",
    key=ASSIGNMENT_KEY,
    order="employee_id",
)


def stream_last_used_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = NEXT_REVIEW_POLICY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each assignment's last-used date and whether it will be dormant at the next review.

    Only newer dates are written, so a late event never overwrites a more recent date.
    """
    run = StreamRun(spark, input_dir, output_dir, pace)
    assignments_df = read_table(spark, input_dir, ASSIGNMENTS).select(
        *ASSIGNMENT_KEY, "last_used_date"
    )
    last_uses_table = run.open(LAST_USES)

    def upsert_assignments(df: DataFrame, batch_id: int) -> None:
        last_uses_table.upsert(
            df.withColumn("is_dormant", is_true(is_dormant(policy))), batch_id
        )

    def update_last_used(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize(
            batch_df.groupBy(*ASSIGNMENT_KEY).agg(
                F.max(to_utc_date("event_time")).alias("day")
            )
        )
        matched_df = last_uses_table.current_of(
            latest_df.select(*ASSIGNMENT_KEY), batch_id
        ).join(latest_df, ASSIGNMENT_KEY)
        updates_df = matched_df.filter(
            ~is_true(F.col("day") <= F.col("last_used_date"))
        )
        upsert_assignments(
            updates_df.withColumn("last_used_date", F.col("day")), batch_id
        )

    upsert_assignments(assignments_df, SEED_BATCH_ID)
    run.consume(_uses(run), update_last_used)
    return last_uses_table.current()


def stream_dormant_reactivation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = CURRENT_REVIEW_POLICY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Flag assignments whose first usage event in the feed occurred after they became dormant.

    The earliest event is kept as state, so a late event with an earlier timestamp can correct or retract
    the flag. State is kept only for assignments that have a last-used date.
    """
    run = StreamRun(spark, input_dir, output_dir, pace)
    assignments_df = read_table(spark, input_dir, ASSIGNMENTS).dropna(
        subset="last_used_date"
    )
    first_uses_table = run.open(_FIRST_USES)
    reactivations_table = run.open(REACTIVATIONS)

    def days_inactive_before(event_col: str) -> Column:
        return days_between("last_used_date", to_utc_date(f"{event_col}.event_time"))

    def update_reactivations(batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = materialize(
            batch_df.groupBy(*ASSIGNMENT_KEY).agg(
                F.min(F.struct("event_time", "event_id")).alias("use")
            )
        )
        state_df = first_uses_table.current_of(
            earliest_df.select(*ASSIGNMENT_KEY), batch_id
        )
        updates_df = materialize(
            state_df.join(earliest_df, ASSIGNMENT_KEY).filter(
                ~is_true(F.col("first") <= F.col("use"))
            )
        )
        first_uses_table.upsert(updates_df.withColumn("first", F.col("use")), batch_id)
        is_flagged, was_flagged = (
            days_inactive_before(event_col) >= policy.dormant_days
            for event_col in ("use", "first")
        )
        flag_changes_df = updates_df.filter(is_flagged | was_flagged).select(
            *ASSIGNMENT_KEY,
            "use.*",
            days_inactive_before("use").alias("days_inactive"),
            (~is_flagged).alias("removed"),
        )
        reactivations_table.upsert(flag_changes_df, batch_id)

    first_uses_table.upsert(
        assignments_df.withColumn("first", F.lit(None)), SEED_BATCH_ID
    )
    run.consume(_uses(run), update_reactivations)
    return reactivations_table.current()


def _uses(run: StreamRun) -> DataFrame:
    successful_events_df = run.follow(USAGE_EVENTS).filter(F.col("outcome") == SUCCESS)
    return successful_events_df.select(
        "event_id", *ASSIGNMENT_KEY, "event_time"
    ).dropna()
