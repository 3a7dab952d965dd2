"""Jobs that read, copy, export and query a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from grantlens.sources.snapshot import read_snapshot, write_snapshot

ACCESS_BETWEEN_DEPARTMENTS_SQL = """
    SELECT person.department,
           application.owner_department,
           count(*) AS assignments,
           count(DISTINCT employee_id) AS employees,
           count(DISTINCT app_id) AS applications
    FROM access_assignments
    JOIN employees AS person USING (employee_id)
    JOIN entitlements USING (entitlement_id)
    JOIN applications AS application USING (app_id)
    GROUP BY person.department, application.owner_department
"""


def scan_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the employees table with its declared schema."""
    return read_snapshot(spark, input_dir).employees


def scan_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the applications table with its declared schema."""
    return read_snapshot(spark, input_dir).applications


def scan_entitlements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the entitlements table with its declared schema."""
    return read_snapshot(spark, input_dir).entitlements


def scan_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the assignments table with its declared schema."""
    return read_snapshot(spark, input_dir).assignments


def sql_over_views(
    spark: SparkSession, input_dir: str, sql: str = ACCESS_BETWEEN_DEPARTMENTS_SQL
) -> DataFrame:
    """Run Spark SQL on the four typed tables. The default query summarizes access between departments."""
    read_snapshot(spark, input_dir).register_views()
    return spark.sql(sql)


def write_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    replace: bool = False,
) -> DataFrame:
    """Write a typed copy of the snapshot, enabling data skipping on dates, and return its assignments."""
    snapshot = read_snapshot(spark, input_dir)
    return write_snapshot(
        snapshot, output_dir, file_format, replace=replace
    ).assignments


def csv_snapshot_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Export a snapshot as CSV, verify the round trip and return the exported employees."""
    snapshot = read_snapshot(spark, input_dir)
    return write_snapshot(
        snapshot, output_dir, "csv", replace=replace, verify=True
    ).employees


def json_snapshot_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Export a snapshot as JSON Lines, verify the round trip and return the exported assignments."""
    snapshot = read_snapshot(spark, input_dir)
    return write_snapshot(
        snapshot, output_dir, "json", replace=replace, verify=True
    ).assignments
