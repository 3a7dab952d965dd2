"""Exact counts per time window, updated whenever a late event arrives.

Each event produces *dedup keys* made up of a window, a `kind` and an `id`. Each key is stored once,
so counting the keys of one kind gives the distinct count of events, users or entitlements. Keys are
stored as rows rather than sets, so a hot window can be spread across any number of tasks.
"""

import dataclasses
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.joins import union_by_name
from grantlens.distributed.staging import materialize
from grantlens.functions.dates import time_bucket_start
from grantlens.operators.detail import with_catalogue
from grantlens.policy import DENIED, SUCCESS
from grantlens.sources.schemas import ASSIGNMENT_KEY, USAGE_EVENTS
from grantlens.sources.snapshot import read_snapshot
from grantlens.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamRun
from grantlens.streaming.tables import AppendTable, KeyedTable, StreamTable

HOURLY_ACTIVITY = StreamTable(
    "hourly_activity",
    "app_id bigint, hour_start timestamp, events bigint, successes bigint, denials bigint, users bigint",
    key=("app_id", "hour_start"),
    order="hour_start",
)
BURSTS = StreamTable(
    "bursts",
    "employee_id bigint, window_start timestamp, denials bigint, entitlements bigint",
    key=("employee_id", "window_start"),
)
_DENIAL_TOTALS = dataclasses.replace(BURSTS, name="totals", order="window_start")
_ACTIVITY_DEDUP_KEYS = StreamTable(
    "marks",
    "app_id bigint, hour_start timestamp, kind string, id bigint",
    order="hour_start",
    period="week",
)
_DENIAL_DEDUP_KEYS = StreamTable(
    "marks",
    "employee_id bigint, window_start timestamp, kind string, id bigint",
    order="window_start",
    period="week",
)


def stream_application_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of events, successes, denials and distinct users per application and UTC hour."""
    run = StreamRun(spark, input_dir, output_dir, pace)
    snapshot = read_snapshot(spark, input_dir)
    window_key = HOURLY_ACTIVITY.key
    dedup_table = run.open(_ACTIVITY_DEDUP_KEYS)
    hourly_table = run.open(HOURLY_ACTIVITY)

    outcome = F.col("outcome")
    event_kind = F.when(outcome.isin(SUCCESS, DENIED), outcome).otherwise("other")
    user_id = F.when(outcome == SUCCESS, F.col("employee_id"))
    kind = F.col("kind")
    count_conditions = {
        "events": kind != "user",
        "successes": kind == SUCCESS,
        "denials": kind == DENIED,
        "users": kind == "user",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys_df = with_catalogue(batch_df, snapshot).select(
            *window_key,
            _explode_dedup_keys(
                (event_kind, F.col("event_id")), (F.lit("user"), user_id)
            ),
        )
        _update_window_totals(
            dedup_table, dedup_keys_df, hourly_table, count_conditions, batch_id
        )

    hour_start = time_bucket_start("event_time", timedelta(hours=1)).alias("hour_start")
    events_df = run.follow(USAGE_EVENTS).dropna(subset="event_time")
    run.consume(
        events_df.select("event_id", *ASSIGNMENT_KEY, "outcome", hour_start),
        process_batch,
    )
    return hourly_table.current()


def stream_denied_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_denials: int = 5,
    window_minutes: int = 10,
    step_minutes: int = 5,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Flag each sliding window in which an account is denied at least `min_denials` times."""
    run = StreamRun(spark, input_dir, output_dir, pace)
    window_key = BURSTS.key
    dedup_table = run.open(_DENIAL_DEDUP_KEYS)
    totals_table = run.open(_DENIAL_TOTALS)
    bursts_table = run.open(BURSTS)
    count_conditions = {
        "denials": F.col("kind") == DENIED,
        "entitlements": F.col("kind") == "entitlement",
    }

    def process_batch(dedup_keys_df: DataFrame, batch_id: int) -> None:
        _update_window_totals(
            dedup_table, dedup_keys_df, totals_table, count_conditions, batch_id
        )
        bursts_table.upsert(
            totals_table.read_batch(batch_id).filter(F.col("denials") >= min_denials),
            batch_id,
        )

    sliding_window = F.window(
        "event_time", f"{window_minutes} minutes", f"{step_minutes} minutes"
    )
    denials_df = (
        run.follow(USAGE_EVENTS)
        .filter((F.col("outcome") == DENIED) & F.col("employee_id").isNotNull())
        .withColumn("window_start", sliding_window["start"])
    )
    denial_keys = _explode_dedup_keys(
        (F.lit(DENIED), F.col("event_id")),
        (F.lit("entitlement"), F.col("entitlement_id")),
    )
    run.consume(denials_df.select(*window_key, denial_keys), process_batch)
    return bursts_table.current()


def _explode_dedup_keys(*kinds_and_ids: tuple[Column, Column]) -> Column:
    key_structs = (
        F.struct(kind.alias("kind"), value.alias("id")) for kind, value in kinds_and_ids
    )
    return F.inline(F.array(*key_structs))


def _update_window_totals(
    dedup_table: AppendTable,
    dedup_keys_df: DataFrame,
    totals_table: KeyedTable,
    count_conditions: Mapping[str, Column],
    batch_id: int,
) -> None:
    """Append unseen dedup keys and add their counts to the per-window totals."""
    dedup_table.append_unseen(
        dedup_keys_df.dropna(subset="id"), dedup_table.columns, batch_id
    )
    count_exprs = (
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    )
    counts_df = (
        dedup_table.read_batch(batch_id).groupBy(*totals_table.key).agg(*count_exprs)
    )
    if batch_id > 0:
        counts_df = materialize(counts_df)
        combined_df = union_by_name(
            [
                counts_df,
                totals_table.current_of(counts_df.select(*totals_table.key), batch_id),
            ]
        )
        counts_df = combined_df.groupBy(*totals_table.key).agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )
    totals_table.upsert(counts_df, batch_id)
