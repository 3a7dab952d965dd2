"""Ingest the usage feed into a validated, deduplicated table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.concurrency import run_concurrently
from grantlens.distributed.joins import union_by_name
from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import missing_value_reason
from grantlens.functions.dates import shift_timestamp, to_utc_date
from grantlens.sources.schemas import ASSIGNMENT_KEY, USAGE_EVENTS, to_ddl
from grantlens.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamRun
from grantlens.streaming.tables import StreamTable

EVENTS = StreamTable(
    "events", to_ddl(USAGE_EVENTS.columns), order="event_time", period="day"
)
QUARANTINE = StreamTable(
    "quarantine",
    f"{EVENTS.schema}, rejection string",
    order="received_at",
    period="week",
)

_LATENESS_THRESHOLD = timedelta(hours=1)


def stream_usage_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write deduplicated usage events partitioned by event date, quarantining those with a missing ID or time.

    Returns counts of accepted, rejected, and accepted but late events per received date.
    """
    run = StreamRun(spark, input_dir, output_dir, pace)
    events_table = run.open(EVENTS)
    quarantine_table = run.open(QUARANTINE)
    is_accepted = F.col("rejection").isNull()

    def write_events(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the rejected events so that each pass over them does not rescan the whole batch.
        outputs = {
            events_table: batch_df.filter(is_accepted),
            quarantine_table: materialize(batch_df.filter(~is_accepted)),
        }
        run_concurrently(
            spark,
            outputs,
            lambda table: table.append_unseen(outputs[table], ["event_id"], batch_id),
        )

    rejection_reason = missing_value_reason(*ASSIGNMENT_KEY, "event_time")
    run.consume(
        run.follow(USAGE_EVENTS).withColumn("rejection", rejection_reason), write_events
    )

    is_late = F.col("received_at") > shift_timestamp("event_time", _LATENESS_THRESHOLD)
    return (
        union_by_name([events_table.read(), quarantine_table.read()])
        .groupBy(to_utc_date("received_at").alias("received_day"))
        .agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted).alias("rejected"),
            F.count_if(is_accepted & is_late).alias("late"),
        )
    )
