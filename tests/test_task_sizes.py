"""Tests that larger inputs increase task count rather than task size, without changing results."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from grantlens.jobs import JOBS
from grantlens.sources.schemas import USAGE_EVENTS
from grantlens.streaming.runner import AVAILABLE_NOW, StreamRun
from grantlens.streaming.tables import StreamTable
from tests.support import (
    as_tuples,
    assert_matches_definition,
    assert_same_rows,
    get_sample_tables_dir,
)

pytestmark = pytest.mark.side_by_side

ROWS_PER_TASK = 1000


def create_small_task_session(spark):
    session = spark.newSession()
    session.conf.set("spark.grantlens.rowsPerTask", ROWS_PER_TASK)
    return session


def get_max_rows_per_task(output_dir):
    row_counts_by_task = Counter()
    for path in output_dir.rglob("part-*.parquet"):
        row_counts_by_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return max(row_counts_by_task.values())


def test_large_micro_batch_is_deduplicated_in_small_tasks(spark, tmp_path):
    job = "stream_application_activity"
    input_dir = get_sample_tables_dir("sf0.01")
    assert_matches_definition(
        job,
        JOBS[job](create_small_task_session(spark), input_dir, str(tmp_path)),
        input_dir,
    )
    assert get_max_rows_per_task(tmp_path / "marks") < 2 * ROWS_PER_TASK


@pytest.mark.parametrize("broadcast_limit", [-1, 10 << 20])
def test_skewed_and_null_timestamps_and_reused_ids_are_deduplicated_in_small_tasks(
    spark, tmp_path, broadcast_limit
):
    session = create_small_task_session(spark)
    session.conf.set("spark.grantlens.broadcastLimitBytes", broadcast_limit)
    epoch_expr = "CASE id % 3 WHEN 0 THEN 1800000000 WHEN 1 THEN id * 600 - 1000000 END"
    df = session.range(9000).selectExpr(
        "nullif(id, 6) AS id", f"timestamp_seconds({epoch_expr}) AS at", "'a' AS note"
    )
    df = df.union(df.filter("id < 50").selectExpr("id", "at", "NULL"))
    table = StreamTable(
        "log", "id bigint, at timestamp, note string", order="at", period="week"
    )
    stored_table = table.open(session, str(tmp_path))
    stored_table.append_unseen(df.union(df), ["id"], 0)
    assert_same_rows(stored_table.current(), as_tuples(df))
    assert get_max_rows_per_task(tmp_path) < ROWS_PER_TASK


@pytest.mark.parametrize("own_size, stream_size", [("1g", str(16 << 20)), ("1m", "1m")])
def test_stream_caps_max_partition_bytes_and_restores_config(
    spark, awkward, tmp_path, own_size, stream_size
):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    observed_sizes = []
    session.conf.set(config_key, own_size)
    run = StreamRun(session, awkward, str(tmp_path), AVAILABLE_NOW)
    run.consume(
        run.follow(USAGE_EVENTS),
        lambda batch_df, batch_id: observed_sizes.append(session.conf.get(config_key)),
    )
    assert (observed_sizes, session.conf.get(config_key)) == ([stream_size], own_size)


@pytest.mark.parametrize("broadcast_limit", [-1, 10 << 20])
def test_finding_trend_is_computed_in_small_tasks(spark, broadcast_limit):
    session = create_small_task_session(spark)
    input_dir = get_sample_tables_dir("sf0.01")
    session.conf.set("spark.grantlens.broadcastLimitBytes", broadcast_limit)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    trend_df = JOBS["finding_trend"](session, input_dir)
    assert_matches_definition("finding_trend", trend_df, input_dir)
    assert (
        max(Counter(trend_df.selectExpr("spark_partition_id()").collect()).values())
        < ROWS_PER_TASK
    )


def test_access_history_is_built_in_small_tasks(spark, tmp_path):
    job = "access_history"
    input_dir = get_sample_tables_dir("sf0.01")
    assert_matches_definition(
        job,
        JOBS[job](create_small_task_session(spark), input_dir, str(tmp_path)),
        input_dir,
    )
    assert get_max_rows_per_task(tmp_path) < 2 * ROWS_PER_TASK
