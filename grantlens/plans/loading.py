"""Jobs that validate an extract and load it as the next snapshot."""

from pyspark.sql import DataFrame, SparkSession

from grantlens.distributed.concurrency import run_concurrently
from grantlens.distributed.joins import union_by_name
from grantlens.operators.quality import differences, spellings, violations
from grantlens.operators.quality.screening import (
    LoadedTable,
    compute_load_statistics,
    validate_table,
)
from grantlens.sources.releases import publish
from grantlens.sources.schemas import SNAPSHOT_TABLES, Table
from grantlens.sources.snapshot import (
    SNAPSHOT_OWNER,
    Snapshot,
    read_extract,
    read_raw_snapshot,
    read_snapshot,
)


def null_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report every required value that is missing from an extract."""
    return violations.null_violations(read_extract(spark, input_dir))


def duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate primary keys in an extract."""
    return violations.duplicate_keys(read_extract(spark, input_dir))


def orphan_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report foreign keys in an extract that have no matching parent row."""
    return violations.orphan_references(read_extract(spark, input_dir))


def value_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report values in a snapshot that pass the constraints but would distort the audits."""
    return violations.find_value_violations(read_raw_snapshot(spark, input_dir))


def department_misspellings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report misspelled department names, which the audits would treat as separate departments."""
    return spellings.department_misspellings(read_snapshot(spark, input_dir))


def load_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an extract as the current snapshot in `output_dir`, and return statistics covering every input row."""
    return compute_load_statistics(
        load_extract(read_extract(spark, input_dir), output_dir)
    )


def snapshot_diff(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Report rows added, removed or updated between a snapshot and the next extract.

    Each table's changes are published as ``<table>_changes`` with their old and new values, and extract
    rows that fail validation as ``<table>_rejected``. The extract is read from `input_dir`
    unless `extract_dir` is given.
    """
    snapshot = read_snapshot(spark, input_dir)
    extract = read_extract(spark, extract_dir or input_dir)
    datasets = {}
    for table, validated in run_concurrently(
        spark, SNAPSHOT_TABLES, lambda table: validate_table(extract[table], table)
    ).items():
        datasets[f"{table.name}_changes"] = differences.diff_table(
            table, snapshot[table], validated
        )
        datasets[f"{table.name}_rejected"] = validated.rejected
    published = publish(datasets, output_dir)
    return union_by_name(
        published[f"{table.name}_changes"].select(
            *violations.build_row_id_columns(table), "change_type", "changed_columns"
        )
        for table in SNAPSHOT_TABLES
    )


def load_extract(extract: Snapshot, output_dir: str | None) -> dict[Table, LoadedTable]:
    """Publish the four typed tables and their ``<table>_quarantine`` datasets as one release."""
    spark = extract.employees.sparkSession
    validated = run_concurrently(
        spark, SNAPSHOT_TABLES, lambda table: validate_table(extract[table], table)
    )
    datasets = {}
    for table, (accepted, rejected) in validated.items():
        datasets[table.name] = table.typed(accepted)
        datasets[f"{table.name}_quarantine"] = rejected
    published = publish(datasets, output_dir, owner=SNAPSHOT_OWNER)
    return {
        table: LoadedTable(
            extract[table],
            accepted,
            published[table.name],
            published[f"{table.name}_quarantine"],
        )
        for table, (accepted, _) in validated.items()
    }
