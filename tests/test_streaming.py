"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import threading
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from grantlens.distributed.files import Location
from grantlens.jobs import JOBS
from grantlens.streaming import dormancy, first_use, ingest, sessions
from grantlens.streaming.ranges import Ranges
from grantlens.streaming.runner import TriggerConfig
from grantlens.streaming.tables import MERGE_EVERY_SETTING, StreamTable
from tests import organisations
from tests.organisations import QUARTER_START, TABLES
from tests.support import as_tuples, assert_matches_definition

pytestmark = pytest.mark.side_by_side

STREAMS = [job for job in JOBS if job.startswith("stream_")]
FEEDS = ["usage_events", "access_changes", "employee_changes"]
ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)

# The table each job writes last in a micro-batch, so a failure injected there occurs after its other writes.
LAST_WRITTEN_TABLES = {
    "alerts",
    "assignments",
    "bursts",
    "events",
    "findings",
    "grants",
    "hourly_activity",
    "reactivations",
    "roles",
    "sessions",
    "verdicts",
}


def append_feed_file(input_dir, feed, rows):
    feed_dir = Path(input_dir) / f"{feed}.parquet"
    organisations.write_rows(
        feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet", feed, rows
    )


def make_usage_event(event_id, time_offset, entitlement_id=1):
    event_time = QUARTER_START + time_offset
    return event_id, 1, entitlement_id, "success", event_time, event_time, None


def naive_timestamp_at(time_offset):
    return (QUARTER_START + time_offset).replace(tzinfo=None)


def without_feeds(tables):
    return {name: rows for name, rows in tables.items() if name not in FEEDS}


@pytest.fixture(scope="module")
def outputs_to_stop():
    """Yield a set of output directories whose jobs will fail once, just before committing the third micro-batch."""
    original_move_to = Location.move_to
    output_dirs = set()

    def move_with_injected_failure(self, target):
        table_dir = Path(target.path).parent
        if (
            target.path.endswith("batch=2")
            and table_dir.name in LAST_WRITTEN_TABLES
            and table_dir.parent in output_dirs
        ):
            output_dirs.remove(table_dir.parent)
            raise OSError("stopped by the test")
        original_move_to(self, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", move_with_injected_failure)
        yield output_dirs


@pytest.mark.parametrize("job", STREAMS)
def test_handles_out_of_order_batches_and_failure_after_compaction(
    spark, tmp_path, outputs_to_stop, job
):
    session = spark.newSession()
    session.conf.set(MERGE_EVERY_SETTING, "2")
    tables = organisations.make_edge_case_tables(seed=1)
    input_dir = organisations.write(tmp_path / "in", without_feeds(tables))
    outputs_to_stop.add(tmp_path / "out")

    def run_job():
        return JOBS[job](
            session, input_dir, str(tmp_path / "out"), pace=ONE_FILE_PER_BATCH
        )

    for chunk_index in range(4):
        for feed in FEEDS:
            append_feed_file(input_dir, feed, tables[feed][chunk_index::4])
        if chunk_index == 2:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_job()
            assert list(tmp_path.glob("out/*/merged=0_to_1"))
    assert_matches_definition(job, run_job(), input_dir)


@pytest.mark.parametrize("job", STREAMS)
def test_handles_ordered_batches_followed_by_duplicates_and_empty_file(
    spark, tmp_path, job
):
    tables = organisations.make_edge_case_tables(seed=2)
    input_dir = organisations.write(tmp_path / "in", without_feeds(tables))
    for feed in FEEDS:
        rows = sorted(
            tables[feed],
            key=itemgetter(list(TABLES[feed].columns).index("received_at")),
        )
        midpoint = len(rows) // 2
        for chunk in (rows[:midpoint], rows[midpoint:] + rows[:20], []):
            append_feed_file(input_dir, feed, chunk)
    assert_matches_definition(
        job, JOBS[job](spark, input_dir, pace=ONE_FILE_PER_BATCH), input_dir
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    start, middle, end = (timedelta(minutes=minutes) for minutes in (0, 30, 60))
    append_feed_file(
        input_dir,
        "usage_events",
        [make_usage_event(1, start), make_usage_event(2, end, entitlement_id=2)],
    )
    assert sessions.stream_usage_sessions(spark, input_dir, output_dir).count() == 2
    append_feed_file(
        input_dir,
        "usage_events",
        [make_usage_event(3, middle, entitlement_id=None), make_usage_event(1, start)],
    )
    merged_df = sessions.stream_usage_sessions(spark, input_dir, output_dir)
    assert as_tuples(merged_df) == [
        (1, naive_timestamp_at(start), naive_timestamp_at(end), 3, 2)
    ]


def test_late_event_with_earlier_timestamp_retracts_reactivation(spark, tmp_path):
    assignments = {"access_assignments": [(1, 1, "2024-01-01", "2026-03-06")]}
    input_dir = organisations.write(tmp_path / "in", assignments)
    output_dir = str(tmp_path / "out")
    append_feed_file(
        input_dir, "usage_events", [make_usage_event(1, timedelta(days=1))]
    )
    reactivations_df = dormancy.stream_dormant_reactivation(
        spark, input_dir, output_dir
    )
    assert as_tuples(reactivations_df) == [
        (1, 1, 1, naive_timestamp_at(timedelta(days=1)), 180)
    ]
    append_feed_file(
        input_dir, "usage_events", [make_usage_event(2, timedelta(hours=23))]
    )
    assert dormancy.stream_dormant_reactivation(spark, input_dir, output_dir).isEmpty()


def test_usage_event_matches_late_arriving_grant(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    in_window = timedelta(days=14, microseconds=-1)
    past_window = timedelta(days=14)
    append_feed_file(
        input_dir,
        "usage_events",
        [
            make_usage_event(1, in_window),
            make_usage_event(2, past_window, entitlement_id=2),
        ],
    )
    append_feed_file(input_dir, "access_changes", [])
    assert first_use.stream_grant_first_use(spark, input_dir, output_dir).isEmpty()
    grants = [
        (grant_id, 1, grant_id, "grant", QUARTER_START, QUARTER_START, None)
        for grant_id in (1, 2)
    ]
    append_feed_file(input_dir, "access_changes", grants)
    first_use_df = first_use.stream_grant_first_use(
        spark, input_dir, output_dir
    ).select("change_id", "first_used_at")
    assert dict(as_tuples(first_use_df)) == {1: naive_timestamp_at(in_window), 2: None}


def test_range_read_prunes_week_partitions(spark, tmp_path):
    table = StreamTable("log", "at timestamp", order="at", period="week").open(
        spark, str(tmp_path)
    )
    days_df = spark.range(70, numPartitions=1).select(
        F.timestamp_seconds(F.col("id") * 86_400).alias("at")
    )
    table.append(days_df, 0)
    _, *later_week_files = sorted(tmp_path.glob("log/batch=0/week=*/*.parquet"))
    # Corrupt the other week partitions so the read fails unless they are pruned.
    for path in later_week_files:
        path.write_text("not Parquet")
    assert (
        later_week_files
        and table.read(within=Ranges.of(days_df.limit(3), "at")).count() == 3
    )


@pytest.mark.parametrize("history", [50_000, 500_000])
def test_key_lookup_scan_is_bounded_regardless_of_table_size(spark, tmp_path, history):
    table = StreamTable("log", "id bigint", order="id").open(spark, str(tmp_path))
    table.append(spark.range(history, 0, -1, numPartitions=1), 0)
    matched_df = table.read(within=Ranges.of(spark.range(500, 50_000, 20_000), "id"))
    assert len(matched_df.collect()) == 3
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 3000


def test_ranges_cover_all_values_of_sparse_key(spark):
    ids_df = (
        spark.range(100_000)
        .select(F.xxhash64("id").alias("id"))
        .union(spark.range(2**63 - 2, 2**63 - 1))
    )
    ranges = Ranges.of(ids_df, "id")
    assert (
        len(ranges.bounds) <= 128
        and ids_df.filter(~ranges.overlap("id", "id")).isEmpty()
    )


def test_reads_only_compacted_directories_and_latest_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MERGE_EVERY_SETTING, "2")
    table = StreamTable(
        "state", "id bigint, value bigint", key=["id"], order="id"
    ).open(session, str(tmp_path))
    for batch_id in range(7):
        batch_df = session.range(batch_id, 8).withColumn("value", F.lit(batch_id))
        table.upsert(
            batch_df.withColumn("removed", F.expr("id = 3 AND value = 3")), batch_id
        )
    # Corrupt the files superseded by compaction so the read fails if it opens any of them.
    for path in (
        *tmp_path.glob("state/batch=[0-5]/*.parquet"),
        *tmp_path.glob("state/merged=0_to_1/*.parquet"),
    ):
        path.write_text("not Parquet")
    assert sorted(as_tuples(table.current())) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 6),
    ]


def test_resume_fails_when_checkpoint_is_missing(spark, awkward, tmp_path):
    (tmp_path / "sessions" / "batch=0").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        sessions.stream_usage_sessions(spark, awkward, str(tmp_path))


def test_empty_feed_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / "usage_events.parquet").mkdir()
    assert sessions.stream_usage_sessions(spark, str(tmp_path)).isEmpty()


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    input_dir = str(tmp_path / "in")
    output_dir = tmp_path / "out"
    append_feed_file(input_dir, "usage_events", [make_usage_event(1, timedelta())])
    job_args = (session, input_dir, str(output_dir), TriggerConfig(every="1 second"))
    job_thread = threading.Thread(
        target=ingest.stream_usage_ingest, args=job_args, daemon=True
    )
    job_thread.start()
    while job_thread.is_alive() and not session.streams.active:
        job_thread.join(0.1)
    (query,) = session.streams.active
    try:
        query.processAllAvailable()
        # Move the file in atomically, as producers must, so the stream never reads a partially written file.
        organisations.write_rows(
            tmp_path / "next", "usage_events", [make_usage_event(2, timedelta(days=1))]
        )
        (tmp_path / "next").rename(f"{input_dir}/usage_events.parquet/next.parquet")
        query.processAllAvailable()
        assert ingest.EVENTS.open(spark, str(output_dir)).current().count() == 2
    finally:
        query.stop()
        job_thread.join()
    day_dirs = sorted(
        str(path.relative_to(output_dir / "events"))
        for path in output_dir.glob("events/batch=*/day=*")
    )
    assert day_dirs == ["batch=0/day=2026-09-01", "batch=1/day=2026-09-02"]
