"""Check that jobs avoid redundant reads and unnecessary intermediate rows."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from grantlens.distributed import joins
from grantlens.distributed.joins import lookup
from grantlens.jobs import JOBS
from grantlens.operators.mining import containment, hierarchy
from grantlens.plans import mining
from grantlens.streaming import ingest
from grantlens.streaming.runner import StreamRun
from tests import organisations
from tests.support import assert_matches_definition, assert_same_rows, get_physical_plan


def write_uses(path, count, interval):
    """Write evenly spaced usage events for one account, with a null entitlement ID in every tenth event."""
    timestamps = [organisations.QUARTER_START + i * interval for i in range(count)]
    events = [
        (i, 1, i % 10 or None, "success", ts, ts, None)
        for i, ts in enumerate(timestamps)
    ]
    return organisations.write(path, {"usage_events": events})


def test_role_hierarchy_avoids_joining_all_ancestor_pairs(spark, tmp_path, monkeypatch):
    profiles = [list(range(size)) for size in range(1, 16)]
    input_dir = organisations.write(
        tmp_path,
        organisations.make_snapshot_from_profiles(
            [("Sales", profile) for profile in profiles * 2]
        ),
    )
    join_row_counts = []

    def lookup_spy(*args, **kwargs):
        joined_df = lookup(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    for module in (containment, hierarchy):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    assert_matches_definition(
        "role_hierarchy", mining.role_hierarchy(spark, input_dir), input_dir
    )
    assert max(join_row_counts) <= sum(map(len, profiles))


@pytest.mark.parametrize(
    "job, passes", [("stream_usage_sessions", 2), ("stream_usage_ingest", 3)]
)
def test_micro_batch_has_no_redundant_scans(spark, tmp_path, monkeypatch, job, passes):
    session = spark.newSession()
    input_dir = write_uses(tmp_path, 200, timedelta(minutes=20))
    session.conf.set("spark.grantlens.rowsPerTask", 15)
    rows_read = spark.sparkContext.accumulator(0)
    original_follow = StreamRun.follow

    @F.udf("boolean")
    def count_row(event_id):
        rows_read.add(1)
        return True

    monkeypatch.setattr(
        StreamRun,
        "follow",
        lambda run, feed: original_follow(run, feed).filter(count_row("event_id")),
    )
    assert_matches_definition(job, JOBS[job](session, input_dir), input_dir)
    assert rows_read.value == passes * 200


@pytest.mark.parametrize(
    "apart, searched", [(timedelta(minutes=20), False), (timedelta(), True)]
)
def test_hot_key_detection_runs_only_for_skewed_time_buckets(
    shuffling_spark, tmp_path, monkeypatch, apart, searched
):
    job = "stream_usage_sessions"
    input_dir = write_uses(tmp_path, 200, apart)
    original_hot_keys = joins.hot_keys
    checked_keys = []
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda df, keys: checked_keys.append(keys) or original_hot_keys(df, keys),
    )
    assert_matches_definition(job, JOBS[job](shuffling_spark, input_dir), input_dir)
    assert (["employee_id", "slot"] in checked_keys) == searched


def test_first_batch_is_partitioned_by_day_with_one_shuffle_and_few_files(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    input_dir = write_uses(tmp_path / "in", 240, timedelta(hours=1))
    session.conf.set("spark.grantlens.rowsPerTask", 108)
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    ingest.stream_usage_ingest(session, input_dir, str(tmp_path / "out"))
    assert len(plans) == 2 and not any("REBALANCE" in plan for plan in plans)
    num_days, num_tasks = 10, 4
    assert (
        num_days
        <= len(list(tmp_path.glob("out/events/batch=0/day=*/*.parquet")))
        < num_days + num_tasks
    )


def test_events_missing_required_fields_are_quarantined_once(spark, tmp_path):
    ts = organisations.QUARTER_START
    events = [
        (1, None, 1, "success", ts, ts, None),
        (2, 1, None, None, ts, ts, ""),
        (3, 1, 1, "denied", None, None, None),
        (None, None, None, None, None, ts, None),
        (4, 1, 1, None, ts, ts, None),
    ]
    input_dir = organisations.write(tmp_path / "in", {"usage_events": events * 2})
    output_dir = str(tmp_path / "out")
    assert_same_rows(
        ingest.stream_usage_ingest(spark, input_dir, output_dir),
        [(ts.date(), 1, 3, 0), (None, 0, 1, 0)],
    )
    quarantined_df = (
        ingest.QUARANTINE.open(spark, output_dir)
        .current()
        .select("event_id", "rejection")
    )
    missing_columns = {
        1: "employee_id",
        2: "entitlement_id",
        3: "event_time",
        None: "employee_id",
    }
    assert_same_rows(
        quarantined_df,
        [
            (event_id, f"missing_{column}")
            for event_id, column in missing_columns.items()
        ],
    )
