"""Jobs that compute access review metrics, build report sections and publish the report."""

import dataclasses
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.files import Location
from grantlens.distributed.joins import union_by_name
from grantlens.distributed.staging import create_scratch_dir
from grantlens.operators.audit import remediation, report, standard, summary
from grantlens.operators.quality.violations import build_row_id_columns
from grantlens.plans.audits import read_detail_for_sorting, unused_applications
from grantlens.plans.loading import load_extract
from grantlens.plans.store import StoreUpdate
from grantlens.policy import NEXT_REVIEW_POLICY, CURRENT_REVIEW_POLICY, Policy
from grantlens.sources.releases import publish
from grantlens.sources.snapshot import (
    SNAPSHOT_OWNER,
    Snapshot,
    read_extract,
    read_snapshot,
)


def risk_summary(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Return the six summary metrics of a review with their risk levels."""
    return summary.risk_summary(read_snapshot(spark, input_dir), policy)


def metric_total_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count all employees, including leavers."""
    return summary.count_total_employees(read_snapshot(spark, input_dir))


def metric_active_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count active employees."""
    return summary.count_active_employees(read_snapshot(spark, input_dir))


def metric_leavers_with_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count leavers who still have access."""
    return summary.leavers_with_access(read_snapshot(spark, input_dir))


def metric_dormant_assignments(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Count dormant assignments."""
    return summary.count_dormant_assignments(read_snapshot(spark, input_dir), policy)


def metric_unused_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count applications with no active entitlement holders."""
    return summary.count_unused_applications(read_snapshot(spark, input_dir))


def metric_mover_issues(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Count movers' assignments on applications owned by other departments."""
    return summary.mover_issues(read_snapshot(spark, input_dir), policy)


def report_leavers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the report section for leaver access, flagged as high risk."""
    return report.build_leaver_section(read_detail_for_sorting(spark, input_dir))


def report_unused_access(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Build the report section for dormant access."""
    return report.build_dormant_section(
        read_detail_for_sorting(spark, input_dir, policy.dormant_cutoff), policy
    )


def report_cleanup_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the report section for applications that could be decommissioned."""
    return unused_applications(spark, input_dir)


def report_mover_issues(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Build the report section for privilege creep."""
    return report.build_mover_section(read_detail_for_sorting(spark, input_dir), policy)


def access_review(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Return the row count of each report section without writing the report."""
    sections = report.build_report_sections(read_snapshot(spark, input_dir), policy)
    return _count_dataset_rows(sections, "section").drop("position")


def access_review_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    policy: Policy = CURRENT_REVIEW_POLICY,
) -> DataFrame:
    """Publish the six report sections, replacing any previous report, and return their row counts."""
    published = publish_report(
        read_snapshot(spark, input_dir), policy, output_dir, file_format
    )
    return _count_dataset_rows(published, "section")


def write_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
    replace: bool = False,
    policy: Policy = CURRENT_REVIEW_POLICY,
) -> DataFrame:
    """Export the report for spreadsheet users and return the summary read back from the output."""
    snapshot = read_snapshot(spark, input_dir)
    return publish_report(snapshot, policy, output_dir, file_format, replace)["Summary"]


def audit_suite(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    policy: Policy = CURRENT_REVIEW_POLICY,
) -> DataFrame:
    """Publish the five standard audits, replacing any previous results, and return their row counts."""
    audits = standard.run_standard_audits(read_snapshot(spark, input_dir), policy)
    return _count_dataset_rows(publish(audits, output_dir, file_format), "audit").drop(
        "position"
    )


def extract_to_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = NEXT_REVIEW_POLICY,
) -> DataFrame:
    """Run a review end to end and return the published summary.

    The extract is validated and loaded into ``snapshot/``, and the report is written to ``report/``.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    load_results = load_extract(
        read_extract(spark, input_dir), f"{output_dir}/snapshot"
    )
    snapshot = Snapshot(lambda table: load_results[table].stored)
    return publish_report(snapshot, policy, f"{output_dir}/report")["Summary"].select(
        "metric", "value"
    )


def feeds_to_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = NEXT_REVIEW_POLICY,
    snapshot_day: date = CURRENT_REVIEW_POLICY.as_of,
) -> DataFrame:
    """Apply the three feeds to the snapshot in `output_dir` up to the review date and publish a report.

    If `output_dir` has no snapshot, it is initialized from the one in `input_dir`, taken on `snapshot_day`.
    The report is written alongside the tables. Returns the baseline and current value of each summary
    metric. The job can be rerun with late-arriving data or a later review date, but not an earlier one.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    update = StoreUpdate(spark, input_dir, output_dir, until=policy.as_of)
    baseline_df = update.stored("baseline")
    if baseline_df is None:
        initial_df = summary.risk_summary(
            update.starting_point(), dataclasses.replace(policy, as_of=snapshot_day)
        )
        baseline_df = initial_df.select("metric", F.col("value").alias("value_before"))
    elif (high_watermark := baseline_df.first().advanced_to) > policy.as_of:
        raise ValueError(f"{output_dir} has already been advanced to {high_watermark}")
    update.datasets["baseline"] = baseline_df.withColumn(
        "advanced_to", F.lit(policy.as_of)
    )
    update.apply_employee_changes()
    update.note_uses()
    update.apply_access_changes()
    before_df = update.publish()["baseline"]
    after_df = publish_report(read_snapshot(spark, output_dir), policy, output_dir)[
        "Summary"
    ]
    return after_df.join(before_df, "metric", "left").select(
        "metric", "value_before", F.col("value").alias("value_after")
    )


def remediate_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = CURRENT_REVIEW_POLICY,
) -> DataFrame:
    """Remediate a copy of the snapshot and return the ID and reason for each removed row.

    Retained rows are published as a snapshot. Removed rows are written to ``<table>_archive`` so they
    can be restored. Nothing is published unless the written tables pass the audits.
    """
    if (
        output_dir
        and Location(spark, output_dir).uri() == Location(spark, input_dir).uri()
    ):
        raise ValueError("the cleaned copy needs a folder of its own")

    def verify_no_findings(staging_dir: str) -> None:
        if failed_audits := remediation.list_audits_with_findings(
            read_snapshot(spark, staging_dir), policy
        ):
            raise ValueError(f"the audits {failed_audits} still have findings")

    remediated, removed = remediation.remediate(read_snapshot(spark, input_dir), policy)
    archives = {f"{table.name}_archive": df for table, df in removed.items()}
    published = publish(
        remediated.by_name() | archives,
        output_dir,
        owner=SNAPSHOT_OWNER,
        before_release=verify_no_findings,
    )
    return union_by_name(
        published[f"{table.name}_archive"].select(
            *build_row_id_columns(table), "reason"
        )
        for table in removed
    )


def publish_report(
    snapshot: Snapshot,
    policy: Policy,
    output_dir: str | None,
    file_format: str = "parquet",
    replace: bool = True,
) -> dict[str, DataFrame]:
    """Publish each section under its snake_case title and return the published sections keyed by title."""
    sections = report.build_report_sections(snapshot, policy)
    datasets = {title.lower().replace(" ", "_"): df for title, df in sections.items()}
    published = publish(datasets, output_dir, file_format, replace=replace)
    return dict(zip(sections, published.values()))


def _count_dataset_rows(datasets: Mapping[str, DataFrame], label: str) -> DataFrame:
    return union_by_name(
        df.select(
            F.lit(position).alias("position"),
            F.lit(name).alias(label),
            F.count("*").alias("row_count"),
        )
        for position, (name, df) in enumerate(datasets.items(), start=1)
    )
