"""Tests for persisted job outputs and how reruns affect them."""

import csv
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantlens import Policy, read_extract, read_snapshot
from grantlens.jobs import JOBS
from grantlens.operators.audit import standard
from grantlens.plans import audits, history, loading, models, reports
from grantlens.policy import NEXT_REVIEW_POLICY
from grantlens.sources.releases import get_current_release
from grantlens.sources.schemas import SNAPSHOT_TABLES
from grantlens.sources.snapshot import find_differing_tables
from grantlens.sources.tables import read_published
from tests import organisations
from tests.organisations import QUARTER_START
from tests.support import (
    DEFINITIONS,
    as_tuples,
    assert_matches_definition,
    assert_same_rows,
    run_sql,
)

pytestmark = pytest.mark.side_by_side


def list_part_files(spark, output_dir, dataset):
    return sorted(
        (Path(get_current_release(spark, str(output_dir))) / dataset).glob("part-*")
    )


def read_csv_rows(spark, output_dir, section):
    (path,) = list_part_files(spark, output_dir, f"{section}.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_stored_audits_preserve_sort_order_across_part_files(
    shuffling_spark, awkward, tmp_path
):
    audits_df = reports.audit_suite(shuffling_spark, awkward, str(tmp_path))
    for audit, _ in as_tuples(audits_df):
        part_files = list_part_files(shuffling_spark, tmp_path, f"{audit}.parquet")
        assert len(part_files) > 1
        stored_rows = as_tuples(
            pa.concat_tables(pq.ParquetFile(path).read() for path in part_files)
        )
        assert stored_rows == as_tuples(JOBS[audit](shuffling_spark, awkward))


def test_stored_access_detail_is_reusable_by_downstream_audits(
    spark, awkward, tmp_path
):
    audits.access_detail(spark, awkward, str(tmp_path))
    detail_df = read_published(spark, str(tmp_path), "access_detail")
    assert_matches_definition(
        "mover_access", standard.mover_access(detail_df, Policy()), awkward
    )


def test_csv_report_keeps_header_when_rerun_empties_section(spark, tidy, tmp_path):
    reports.access_review_report(spark, tidy, str(tmp_path), "csv")
    assert read_csv_rows(spark, tmp_path, "leavers_with_access")[:2] == [
        "employee_id name department leave_date app_name entitlement_name last_used_date risk_level".split(),
        [
            "11",
            "Employee 11",
            "Finance",
            "2025-06-30",
            "Ledger",
            "Ledger - User",
            "2025-07-28",
            "HIGH",
        ],
    ]
    assert [
        row[1] for row in read_csv_rows(spark, tmp_path, "summary")
    ] == "value 20 16 2 2 4 2".split()
    header, *dormant_rows = read_csv_rows(spark, tmp_path, "unused_access")
    assert len(dormant_rows) == 2

    counts_df = reports.access_review_report(
        spark, tidy, str(tmp_path), "csv", Policy(dormant_days=999)
    )
    assert (3, "Unused Access", 0) in as_tuples(counts_df)
    assert read_csv_rows(spark, tmp_path, "unused_access") == [header]


def test_worklist_is_partitioned_by_owner_and_rerun_leaves_no_stale_partitions(
    spark, awkward, tidy, tmp_path
):
    for input_dir in (awkward, tidy):
        worklist_df = audits.revocation_worklist(spark, input_dir, str(tmp_path))
        owners = {row.owner_department for row in worklist_df.collect()}
        partition_dirs = Path(get_current_release(spark, str(tmp_path))).glob(
            "worklist.parquet/owner=*"
        )
        partition_owners = [
            pq.read_table(path)["owner_department"].unique().to_pylist()
            for path in partition_dirs
        ]
        assert sorted(partition_owners) == sorted([owner] for owner in owners)


def test_load_quarantines_rejected_rows_and_is_idempotent(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    loading.load_snapshot(spark, awkward, output_dir)
    loaded_rows = as_tuples(read_published(spark, output_dir, "access_assignments"))
    rejected_rows = read_published(
        spark, output_dir, "access_assignments_quarantine"
    ).collect()
    assert len({row[:2] for row in loaded_rows}) == len(loaded_rows)
    source_count = read_extract(spark, awkward).assignments.count()
    assert (
        len(loaded_rows) + sum(row.row_count for row in rejected_rows) == source_count
    )
    assert {row.reason for row in rejected_rows} == {
        "missing_employee_id",
        "missing_entitlement_id",
        "missing_granted_date",
        "extra_copy",
        "key_conflict",
    }
    loading.load_snapshot(spark, awkward, output_dir)
    assert_same_rows(
        read_published(spark, output_dir, "access_assignments"), loaded_rows
    )


def test_loaded_snapshot_is_valid_input_for_downstream_jobs(spark, awkward, tmp_path):
    summary_df = reports.extract_to_report(spark, awkward, str(tmp_path))
    recomputed_df = reports.risk_summary(
        spark, str(tmp_path / "snapshot"), NEXT_REVIEW_POLICY
    )
    assert as_tuples(summary_df) == as_tuples(recomputed_df.select("metric", "value"))
    assert (
        len(
            list(
                Path(get_current_release(spark, str(tmp_path / "report"))).glob(
                    "*.parquet"
                )
            )
        )
        == 6
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
@pytest.mark.parametrize("feed", ["access_changes", "employee_changes"])
def test_incremental_merges_match_single_merge(spark, awkward, tmp_path, feed, order):
    tables = organisations.make_edge_case_tables()
    job = f"merge_{feed}"
    for step, chunk_index in enumerate(order):
        initial_tables = tables if step == 0 else {}
        input_dir = organisations.write(
            tmp_path / str(step), {**initial_tables, feed: tables[feed][chunk_index::3]}
        )
        merged_df = JOBS[job](spark, input_dir, str(tmp_path / "pieces"))
    assert_matches_definition(job, merged_df, awkward)

    JOBS[job](spark, awkward, str(tmp_path / "whole"))
    quarantined_rows = as_tuples(
        read_published(spark, str(tmp_path / "whole"), f"{feed}_quarantine")
    )
    assert "missing_changed_at" in {row[-1] for row in quarantined_rows}
    assert len({row[0] for row in quarantined_rows}) == len(quarantined_rows)
    assert_same_rows(
        read_published(spark, str(tmp_path / "pieces"), f"{feed}_quarantine"),
        quarantined_rows,
    )


@pytest.mark.parametrize("subject", ["access", "employee"])
def test_rerun_with_late_arriving_changes_corrects_history(
    spark, awkward, tmp_path, subject
):
    tables = organisations.make_edge_case_tables()
    job = f"{subject}_history"
    output_dir = str(tmp_path / "out")
    tables[f"{subject}_changes"] = tables[f"{subject}_changes"][::2]
    JOBS[job](spark, organisations.write(tmp_path / "early", tables), output_dir)
    JOBS[job](spark, awkward, output_dir)
    assert_matches_definition(job, read_published(spark, output_dir, job), awkward)


def test_backfill_overwrites_only_requested_date_range(spark, awkward, empty, tmp_path):
    start_date = date(2026, 9, 15)
    end_date = date(2026, 10, 18)
    history.daily_leaver_backfill(spark, empty, str(tmp_path))
    assert (
        history.daily_leaver_backfill(
            spark, awkward, str(tmp_path), start_date, end_date
        ).count()
        == 34
    )
    quarter_rows = as_tuples(run_sql(awkward, DEFINITIONS["daily_leaver_backfill"]))
    expected_rows = [
        row if start_date <= row[0] <= end_date else (row[0], 0, 0, 0)
        for row in quarter_rows
    ]
    assert_same_rows(
        read_published(spark, str(tmp_path), "daily_leavers"), expected_rows
    )


def make_small_extract():
    clean_tables = organisations.make_clean_tables()
    return {
        "staged_employees": clean_tables["employees"][:5],
        "staged_applications": clean_tables["applications"],
        "staged_entitlements": clean_tables["entitlements"],
        "staged_assignments": [(1, 1, "2024-01-01", None), (1, 3, "2024-01-01", None)],
        "employee_changes": [
            (
                1,
                1,
                "Ada",
                "Finance",
                "Analyst",
                "leaver",
                "2024-01-01",
                None,
                *[QUARTER_START] * 2,
            )
        ],
        "access_changes": [
            (1, 1, 1, "revoke", QUARTER_START, QUARTER_START, None),
            (2, 1, 5, "grant", QUARTER_START, QUARTER_START, None),
        ],
    }


def test_load_supersedes_unversioned_snapshot_and_supports_in_place_merges_and_audits(
    spark, tmp_path
):
    snapshot_dir = organisations.write(
        tmp_path / "store", organisations.make_clean_tables()
    )
    input_dir = organisations.write(tmp_path / "in", make_small_extract())
    loading.load_snapshot(spark, input_dir, snapshot_dir)
    assert read_snapshot(spark, snapshot_dir).employees.count() == 5
    history.merge_employee_changes(spark, input_dir, snapshot_dir)
    history.merge_access_changes(spark, input_dir, snapshot_dir)
    audits.access_detail(spark, snapshot_dir, snapshot_dir)
    leaver_access_df = audits.leaver_access(spark, snapshot_dir).select(
        "employee_name", "entitlement_name"
    )
    assert as_tuples(leaver_access_df) == [
        ("Ada", "Chat - User"),
        ("Ada", "CRM - User"),
    ]

    loading.load_snapshot(spark, input_dir, snapshot_dir)
    assert audits.leaver_access(spark, snapshot_dir).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_published(spark, snapshot_dir, "live_changes")
    assert read_published(spark, snapshot_dir, "access_detail").count() == 2
    assert pq.read_table(f"{snapshot_dir}/employees.parquet").num_rows == 20


@pytest.mark.parametrize(
    "job", ["write_tables", "csv_snapshot_round_trip", "json_snapshot_round_trip"]
)
def test_export_supersedes_unversioned_snapshot(spark, awkward, tmp_path, job):
    snapshot_dir = organisations.write(tmp_path, organisations.make_clean_tables())
    JOBS[job](spark, awkward, snapshot_dir, replace=True)
    assert (
        find_differing_tables(
            read_snapshot(spark, snapshot_dir), read_snapshot(spark, awkward)
        )
        == []
    )


def test_initial_merge_publishes_complete_snapshot(spark, tmp_path):
    input_dir = organisations.write(
        tmp_path / "in", organisations.make_clean_tables() | make_small_extract()
    )
    history.merge_employee_changes(spark, input_dir, str(tmp_path / "out"))
    assert (
        audits.leaver_access(spark, str(tmp_path / "out"))
        .filter("employee_name = 'Ada'")
        .count()
        == 2
    )


def test_job_cannot_overwrite_datasets_owned_by_another_job(spark, empty, tmp_path):
    models.revocation_model(spark, empty, str(tmp_path))
    with pytest.raises(FileExistsError, match="another job"):
        models.future_use_model(spark, empty, str(tmp_path))


def test_incremental_snapshot_updates_with_late_rows_match_single_update(
    spark, awkward, tmp_path
):
    tables = organisations.make_edge_case_tables()
    incr_dir = str(tmp_path / "steps")
    full_dir = str(tmp_path / "whole")
    early_feeds = {
        feed: tables[feed][::2]
        for feed in ("usage_events", "access_changes", "employee_changes")
    }
    october_policy = Policy(as_of=date(2026, 10, 1))
    reports.feeds_to_report(
        spark,
        organisations.write(tmp_path / "in", tables | early_feeds),
        incr_dir,
        october_policy,
    )
    assert_matches_definition(
        "feeds_to_report", reports.feeds_to_report(spark, awkward, incr_dir), awkward
    )
    reports.feeds_to_report(spark, awkward, full_dir)
    assert (
        find_differing_tables(
            read_snapshot(spark, incr_dir), read_snapshot(spark, full_dir)
        )
        == []
    )
    assert (
        not read_published(spark, incr_dir, "usage_events_quarantine")
        .filter("rejection = 'missing_outcome'")
        .isEmpty()
    )
    assert (
        read_published(spark, incr_dir, "mover_issues").count()
        == audits.mover_access(spark, incr_dir).count()
    )
    with pytest.raises(ValueError, match="already been advanced"):
        reports.feeds_to_report(spark, awkward, incr_dir, october_policy)


def test_remediation_retains_or_archives_every_row_and_completes_in_one_pass(
    spark, awkward, tmp_path
):
    output_dir = str(tmp_path)
    assert not reports.remediate_snapshot(spark, awkward, output_dir).isEmpty()
    for table in SNAPSHOT_TABLES[1:]:
        archived_df = read_published(spark, output_dir, f"{table.name}_archive").drop(
            "reason"
        )
        restored_df = read_snapshot(spark, output_dir)[table].unionByName(archived_df)
        assert_same_rows(restored_df, as_tuples(read_snapshot(spark, awkward)[table]))
    assert reports.remediate_snapshot(spark, output_dir).isEmpty()
    with pytest.raises(ValueError, match="folder of its own"):
        reports.remediate_snapshot(spark, output_dir, f"{output_dir}/")
