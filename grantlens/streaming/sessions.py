"""Sessionize usage events, allowing late events to extend or merge sessions.

Spark's session windows require a watermark and process each account in a single task. This job instead
pre-aggregates events into time slots the length of the session gap, since no session can split within one.
A continuously active account is thus reduced to a few dozen rows per day, regardless of event volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.skew import get_shuffle_partitions
from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import is_true
from grantlens.functions.dates import shift_timestamp, time_bucket_start
from grantlens.policy import SUCCESS
from grantlens.sources.schemas import USAGE_EVENTS
from grantlens.streaming.ranges import Ranges
from grantlens.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamRun
from grantlens.streaming.tables import AppendTable, StreamTable

SESSIONS = StreamTable(
    "sessions",
    "employee_id bigint, session_start timestamp, session_end timestamp, events bigint, entitlements bigint",
    key=("employee_id", "session_start"),
    order="session_end",
    since="session_start",
    period="week",
)
# Store one row per session and distinct entitlement, so there is no limit on entitlements per account.
_ENTITLEMENTS = StreamTable(
    "entitlements",
    "employee_id bigint, session_start timestamp, entitlement_id bigint",
    order="session_start",
)
_USES = StreamTable(
    "uses",
    "event_id bigint, employee_id bigint, entitlement_id bigint, event_time timestamp",
    order="event_time",
    period="week",
)


def stream_usage_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = 30,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Group each account's successful usage events into sessions, splitting on gaps longer than `gap_minutes`."""
    run = StreamRun(spark, input_dir, output_dir, pace)
    gap = timedelta(minutes=gap_minutes)
    events_table = run.open(_USES)
    entitlements_table = run.open(_ENTITLEMENTS)
    sessions_table = run.open(SESSIONS)

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        events_table.append_unseen(batch_df, ["event_id"], batch_id)
        new_events_df = events_table.read_batch(batch_id).withColumn(
            "slot", time_bucket_start("event_time", gap)
        )
        intervals_df = _aggregate_time_slots(new_events_df).withColumn(
            "is_stored", F.lit(False)
        )
        if batch_id > 0:
            # session_end never decreases, so a range that overlaps any version also overlaps the latest.
            search_ranges = Ranges.of(new_events_df, "event_time").widened(
                back=gap, ahead=gap
            )
            accounts_df = new_events_df.select("employee_id").distinct()
            versions_df = sessions_table.read(batch_id, search_ranges).join(
                accounts_df, "employee_id", "semi"
            )
            intervals_df = union_by_name(
                [
                    intervals_df,
                    sessions_table.resolve(versions_df).withColumn(
                        "is_stored", F.lit(True)
                    ),
                ]
            )
        sessionized_df = _assign_sessions(intervals_df, gap)
        # The first batch has no stored sessions, so avoid scanning for them.
        stored_sessions_df = (
            sessionized_df.filter("is_stored")
            if batch_id > 0
            else sessionized_df.limit(0)
        )
        entitlements_df = _get_session_entitlements(
            sessionized_df,
            stored_sessions_df,
            new_events_df,
            entitlements_table,
            batch_id,
        )
        entitlements_table.append(entitlements_df.filter(~F.col("is_stored")), batch_id)
        sessions_table.upsert(
            _build_session_changes(sessionized_df, stored_sessions_df, entitlements_df),
            batch_id,
        )

    successful_events_df = run.follow(USAGE_EVENTS).filter(F.col("outcome") == SUCCESS)
    run.consume(
        successful_events_df.select(*events_table.columns).dropna(
            subset=["employee_id", "event_time"]
        ),
        update_sessions,
    )
    return sessions_table.current()


def _aggregate_time_slots(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("employee_id", "slot").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("events"),
    )


def _assign_sessions(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Assign the same `joined_start` to new slots and stored sessions that are within `gap` of each other."""
    start = F.col("session_start")
    window = Window.partitionBy("employee_id").orderBy("session_start", "is_stored")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        intervals_df.withColumn(
            "continues", is_true(start <= shift_timestamp(max_previous_end, gap))
        ).withColumn(
            "joined_start", F.max(F.when(~F.col("continues"), start)).over(window)
        )
    )


def _are_slots_balanced(slots_df: DataFrame) -> bool:
    """Return True if no slot exceeds the average partition size. Uses slot counts to avoid scanning the events."""
    max_events, total_events = slots_df.agg(
        F.zeroifnull(F.max("events")), F.zeroifnull(F.sum("events"))
    ).first()
    return max_events * get_shuffle_partitions(slots_df) <= total_events


def _get_session_entitlements(
    sessionized_df: DataFrame,
    stored_sessions_df: DataFrame,
    new_events_df: DataFrame,
    entitlements_table: AppendTable,
    batch_id: int,
) -> DataFrame:
    """Return each merged session's distinct entitlements, flagging those already stored under its start time."""
    slots_df = sessionized_df.filter(~F.col("is_stored"))
    join_keys = ["employee_id", "slot"]
    new_entitlements_df = lookup(
        new_events_df.dropna(subset="entitlement_id"),
        slots_df.select(*join_keys, "joined_start"),
        join_keys,
        even=_are_slots_balanced(slots_df),
    )
    stored_entitlements_df = lookup(
        entitlements_table.read(
            batch_id, Ranges.of(stored_sessions_df, "session_start")
        ),
        stored_sessions_df,
        SESSIONS.key,
    )
    is_already_stored = is_true(
        F.col("is_stored") & (F.col("session_start") == F.col("joined_start"))
    )
    return materialize(
        union_by_name([new_entitlements_df, stored_entitlements_df])
        .groupBy(
            "employee_id",
            F.col("joined_start").alias("session_start"),
            "entitlement_id",
        )
        .agg(F.bool_or(is_already_stored).alias("is_stored"))
    )


def _build_session_changes(
    sessionized_df: DataFrame, stored_sessions_df: DataFrame, entitlements_df: DataFrame
) -> DataFrame:
    """Return upserts for sessions with new events, and tombstones for those whose start time moved earlier."""
    intervals_df = sessionized_df.withColumn("session_start", F.col("joined_start"))
    upserts_df = (
        union_by_name([intervals_df, entitlements_df])
        .groupBy(*SESSIONS.key)
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.count("entitlement_id").alias("entitlements"),
            F.bool_and("is_stored").alias("unchanged"),
        )
        .filter(~F.col("unchanged"))
    )
    deletes_df = stored_sessions_df.filter(
        F.col("session_start") != F.col("joined_start")
    )
    return union_by_name(
        [
            upserts_df.withColumn("removed", F.lit(False)),
            deletes_df.withColumn("removed", F.lit(True)),
        ]
    )
