"""Match new grants to their first usage event, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.ordered import OrderedScan
from grantlens.distributed.staging import materialize
from grantlens.functions.dates import shift_timestamp
from grantlens.operators.history.timeline import get_valid_access_changes
from grantlens.policy import SUCCESS
from grantlens.sources.schemas import ACCESS_CHANGES, ASSIGNMENT_KEY, USAGE_EVENTS
from grantlens.streaming.ranges import Ranges
from grantlens.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamRun
from grantlens.streaming.tables import StreamTable

GRANTS = StreamTable(
    "grants",
    "change_id bigint, employee_id bigint, entitlement_id bigint, granted_at timestamp, "
    "first_used_at timestamp",
    key=("change_id",),
    order="granted_at",
    period="week",
)
_USES = StreamTable(
    "uses",
    "employee_id bigint, entitlement_id bigint, event_time timestamp",
    order="event_time",
    period="week",
)
_GRANT_COLUMNS = ["change_id", *ASSIGNMENT_KEY, "granted_at"]


def stream_grant_first_use(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    within_hours: int = 14 * 24,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each grant's first use within `within_hours` of being granted, or null if there is none.

    Access that is not used soon after it is granted was probably never needed.
    """
    run = StreamRun(spark, input_dir, output_dir, pace)
    max_delay = timedelta(hours=within_hours)
    events_table = run.open(_USES)
    grants_table = run.open(GRANTS)

    def update_first_uses(batch_df: DataFrame, batch_id: int) -> None:
        events_table.append(batch_df.filter(F.col("change_id").isNull()), batch_id)
        new_events_df = events_table.read_batch(batch_id)
        new_grants_df = materialize(
            batch_df.dropna(subset="change_id").select(*_GRANT_COLUMNS).distinct()
        )
        candidate_grants_df = new_grants_df.withColumn(
            "first_used_at", F.lit(None).cast("timestamp")
        )
        candidate_events_df = new_events_df
        if batch_id > 0:
            # Only new events can update stored grants, but new grants may also match stored events.
            versions_df = grants_table.read(
                batch_id, Ranges.of(new_events_df, "event_time").widened(back=max_delay)
            )
            matched_df = lookup(
                versions_df,
                new_events_df.select(*ASSIGNMENT_KEY).distinct(),
                ASSIGNMENT_KEY,
                "semi",
            )
            candidate_grants_df = materialize(
                union_by_name([candidate_grants_df, grants_table.resolve(matched_df)])
                .groupBy(*_GRANT_COLUMNS)
                .agg(F.min("first_used_at").alias("first_used_at"))
            )
            stored_events_df = events_table.read(
                batch_id,
                Ranges.of(new_grants_df, "granted_at").widened(ahead=max_delay),
            )
            candidate_events_df = union_by_name(
                [new_events_df, stored_events_df.drop("batch")]
            )
        grants_table.upsert(
            _with_first_use(candidate_grants_df, candidate_events_df, max_delay),
            batch_id,
        )

    grants_df = get_valid_access_changes(run.follow(ACCESS_CHANGES)).filter("is_grant")
    successful_events_df = run.follow(USAGE_EVENTS).filter(F.col("outcome") == SUCCESS)
    streams = [
        grants_df.withColumnRenamed("changed_at", "granted_at").select(*_GRANT_COLUMNS),
        successful_events_df.select(*events_table.columns).dropna(),
    ]
    run.consume(union_by_name(streams), update_first_uses)
    return grants_table.current()


def _with_first_use(
    grants_df: DataFrame, events_df: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Set `first_used_at` to the earlier of its current value and the assignment's next use within `max_delay`.

    This is a forward as-of join: grants and events are scanned together in descending time order, so each
    grant matches at most one event.
    """
    matched_events_df = lookup(
        events_df, grants_df.select(*ASSIGNMENT_KEY).distinct(), ASSIGNMENT_KEY, "semi"
    )
    timeline_df = union_by_name([grants_df, matched_events_df]).withColumn(
        "at", F.coalesce("granted_at", "event_time")
    )
    # Usage events have a null change_id, so they sort before grants with the same timestamp.
    scan = OrderedScan(ASSIGNMENT_KEY, [F.desc("at"), "change_id"])
    next_use_df = scan.min_before(
        scan.cut(materialize(timeline_df)), F.col("event_time"), "next_use"
    )
    next_use_in_window = F.when(
        F.col("next_use") < shift_timestamp("granted_at", max_delay), F.col("next_use")
    )
    return next_use_df.dropna(subset="change_id").select(
        *_GRANT_COLUMNS,
        F.least("first_used_at", next_use_in_window).alias("first_used_at")
    )
