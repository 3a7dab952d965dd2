"""Tests for strict table reads and lossless writes."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from grantlens import Snapshot, read_extract, read_snapshot
from grantlens.plans import loading, reports, snapshots
from grantlens.sources.formats import FORMATS
from grantlens.sources.releases import get_current_release, publish
from grantlens.sources.schemas import EMPLOYEES, SNAPSHOT_TABLES
from grantlens.sources.snapshot import find_differing_tables, write_snapshot
from grantlens.sources.tables import read_published
from grantlens.streaming import alerts
from tests import organisations
from tests.support import as_tuples, assert_same_rows

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("file_format", FORMATS)
def test_snapshot_tables_round_trip_in_each_format(
    spark, awkward, tmp_path, file_format
):
    source = read_snapshot(spark, awkward)
    write_snapshot(source, str(tmp_path), file_format)
    reloaded = read_snapshot(spark, str(tmp_path))
    for table in SNAPSHOT_TABLES:
        assert reloaded[table].dtypes == list(table.columns.items())
        assert_same_rows(reloaded[table], as_tuples(source[table]))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_round_trip_distinguishes_null_from_empty_string(
    spark, awkward, tmp_path, file_format
):
    source_df = read_extract(spark, awkward).employees
    publish({"staged_employees": source_df}, str(tmp_path), file_format)
    assert_same_rows(read_extract(spark, str(tmp_path)).employees, as_tuples(source_df))


# These files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    ("file_name", "text"),
    [
        (
            "entitlements.csv",
            "app_id,entitlement_id,entitlement_name\n1,2,Swapped header\n",
        ),
        (
            "entitlements.csv",
            "entitlement_id,app_id,entitlement_name\n1,two,Not a number\n",
        ),
        ("entitlements.csv", "entitlement_id,app_id,entitlement_name\n1,2\n"),
        ("entitlements.csv", "entitlement_id,app_id,entitlement_name\n1,2,Too,many\n"),
        (
            "entitlements.csv",
            'entitlement_id,app_id,entitlement_name\n1,2,"Stray " quote"\n',
        ),
        (
            "entitlements.json",
            '{"entitlement_id": 1, "app_id": 2, "entitlement_name": "Cut of\n',
        ),
        (
            "entitlements.json",
            '{"entitlement_id": "one", "app_id": 2, "entitlement_name": "Text"}\n',
        ),
    ],
)
def test_malformed_files_fail_the_job(spark, tmp_path, file_name, text):
    (tmp_path / file_name).write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        snapshots.scan_entitlements(spark, str(tmp_path)).collect()


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "entitlements.csv").write_bytes(
        b"entitlement_id,app_id,entitlement_name\r\n1,2,Mail\r\n"
    )
    assert as_tuples(snapshots.scan_entitlements(spark, str(tmp_path))) == [
        (1, 2, "Mail")
    ]


def test_missing_column_fails_load_without_publishing(spark, tmp_path):
    input_dir = organisations.write(
        tmp_path / "in", organisations.make_edge_case_tables()
    )
    path = Path(input_dir) / "staged_assignments.parquet"
    pq.write_table(pq.read_table(path).drop_columns("last_used_date"), path)
    with pytest.raises(ValueError, match="last_used_date"):
        loading.load_snapshot(spark, input_dir, str(tmp_path / "out"))
    assert get_current_release(spark, str(tmp_path / "out")) is None


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_column_missing_from_later_part_file_or_all_json_lines_fails_review(
    spark, tmp_path, file_format
):
    tables = organisations.make_edge_case_tables()
    organisations.write_rows(
        tmp_path / "whole", "staged_assignments", tables.pop("staged_assignments")
    )
    full_table = pq.read_table(tmp_path / "whole")
    input_dir = organisations.write(tmp_path / "in", tables)
    table_dir = Path(input_dir) / f"staged_assignments.{file_format}"
    table_dir.mkdir()
    if file_format == "json":
        (table_dir / "a").write_text(
            "\n".join(
                map(json.dumps, full_table.drop_columns("last_used_date").to_pylist())
            )
        )
    else:
        write_table = pq.write_table if file_format == "parquet" else orc.write_table
        write_table(full_table, table_dir / "a")
        write_table(full_table.drop_columns("last_used_date"), table_dir / "b")
        write_table(full_table, table_dir / "c")
    with pytest.raises(ValueError, match="lacks the columns .'last_used_date'.$"):
        reports.extract_to_report(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_json_lines_allow_omitted_nulls_and_all_null_fields(spark, tmp_path):
    records = [
        {"entitlement_id": 1, "app_id": None},
        {"entitlement_id": 2, "entitlement_name": "Mail"},
    ]
    (tmp_path / "entitlements.json").write_text("\n".join(map(json.dumps, records)))
    assert as_tuples(snapshots.scan_entitlements(spark, str(tmp_path))) == [
        (1, None, None),
        (2, None, "Mail"),
    ]


def test_missing_column_in_feed_file_fails_stream(spark, tmp_path):
    input_dir = organisations.write(
        tmp_path / "in", organisations.make_edge_case_tables()
    )
    path = Path(input_dir) / "usage_events.parquet"
    pq.write_table(pq.read_table(path).drop_columns("outcome"), path)
    with pytest.raises(StreamingQueryException, match="lacks the column outcome"):
        alerts.stream_leaver_use_alerts(spark, input_dir, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/alerts/batch=*"))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="employees"):
        snapshots.scan_employees(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job", ["csv_snapshot_round_trip", "json_snapshot_round_trip", "write_tables"]
)
def test_export_to_non_empty_directory_requires_replace(spark, tidy, tmp_path, job):
    (tmp_path / "notes.txt").write_text("somebody else's")
    with pytest.raises(FileExistsError):
        getattr(snapshots, job)(spark, tidy, str(tmp_path))
    assert not getattr(snapshots, job)(
        spark, tidy, str(tmp_path), replace=True
    ).isEmpty()
    assert (tmp_path / "notes.txt").exists()


def test_release_is_published_atomically(spark, tmp_path):
    output_dir = str(tmp_path)
    publish({"first": spark.range(1), "second": spark.range(1)}, output_dir)
    failing_df = spark.range(2).filter(
        F.assert_true(F.col("id") == 0, "stopped by the test").isNull()
    )
    with pytest.raises(Exception, match="stopped by the test"):
        publish({"first": spark.range(2), "second": failing_df}, output_dir)
    assert read_published(spark, output_dir, "first").count() == 1

    publish({"first": spark.range(3)}, output_dir)
    assert read_published(spark, output_dir, "first").count() == 3
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir, "second")


def test_find_differing_tables_detects_changed_value(spark, tidy):
    source = Snapshot.of(*read_snapshot(spark, tidy).by_name().values())
    changed = source.replacing(
        {EMPLOYEES: source.employees.replace("Employee 7", "Employee 7 ")}
    )
    assert find_differing_tables(source, source) == []
    assert find_differing_tables(source, changed) == ["employees"]
