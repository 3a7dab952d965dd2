"""Point-in-time snapshots of the four access tables."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.joins import union_by_name
from grantlens.sources.releases import publish
from grantlens.sources.schemas import (
    APPLICATIONS,
    ASSIGNMENTS,
    EMPLOYEES,
    ENTITLEMENTS,
    EXTRACT_NAMES,
    SNAPSHOT_TABLES,
    Table,
)
from grantlens.sources.tables import read_raw, read_table

# Load, copy and merge jobs write the same tables, so a shared owner lets them replace each other's output.
SNAPSHOT_OWNER = "snapshot"


class Snapshot:
    """The employees, applications, entitlements and assignments tables, each loaded on first access."""

    def __init__(self, table_loader: Callable[[Table], DataFrame]):
        self._open_table = cache(table_loader)

    @classmethod
    def of(
        cls,
        employees: DataFrame,
        applications: DataFrame,
        entitlements: DataFrame,
        assignments: DataFrame,
    ) -> "Snapshot":
        """Wrap DataFrames from any source, such as a metastore or a JDBC connection."""
        dfs_by_table = dict(
            zip(SNAPSHOT_TABLES, (employees, applications, entitlements, assignments))
        )
        return cls(dfs_by_table.__getitem__)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @property
    def employees(self) -> DataFrame:
        """One row per person or service account."""
        return self[EMPLOYEES]

    @property
    def applications(self) -> DataFrame:
        """One row per application."""
        return self[APPLICATIONS]

    @property
    def entitlements(self) -> DataFrame:
        """One row per permission defined by an application. Names are not necessarily unique."""
        return self[ENTITLEMENTS]

    @property
    def assignments(self) -> DataFrame:
        """One row per entitlement held by an employee. Either foreign key may be orphaned."""
        return self[ASSIGNMENTS]

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> "Snapshot":
        """Return a new snapshot with the given tables replaced."""
        return Snapshot(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the four DataFrames keyed by table name."""
        return {table.name: self[table] for table in SNAPSHOT_TABLES}

    def register_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name, df in self.by_name().items():
            df.createOrReplaceTempView(name)


def read_snapshot(spark: SparkSession, input_dir: str) -> Snapshot:
    """Read a snapshot, assuming its keys are unique and its required columns are non-null."""
    return Snapshot(lambda table: read_table(spark, input_dir, table))


def read_raw_snapshot(spark: SparkSession, input_dir: str) -> Snapshot:
    """Read a snapshot with its dates left as strings."""
    return Snapshot(lambda table: read_raw(spark, input_dir, table))


def read_extract(spark: SparkSession, input_dir: str) -> Snapshot:
    """Read an unvalidated extract: dates are strings, any value may be null and keys may be duplicated."""
    return Snapshot(
        lambda table: read_raw(spark, input_dir, table, EXTRACT_NAMES[table])
    )


def parse_dates(raw_snapshot: Snapshot) -> Snapshot:
    """Parse the date columns of a raw snapshot or extract."""
    return Snapshot(lambda table: table.typed(raw_snapshot[table]))


def write_snapshot(
    snapshot: Snapshot,
    output_dir: str | None,
    file_format: str = "parquet",
    *,
    replace: bool = False,
    verify: bool = False,
) -> Snapshot:
    """Publish all four tables atomically and read them back.

    With `verify`, nothing is published unless every written table matches its source.
    """

    def verify_round_trip(staging_dir: str) -> None:
        staged_snapshot = read_snapshot(snapshot.employees.sparkSession, staging_dir)
        if mismatched := find_differing_tables(snapshot, staged_snapshot):
            raise ValueError(
                f"the tables {mismatched} did not survive being written as {file_format}"
            )

    validator = verify_round_trip if verify else None
    published = publish(
        snapshot.by_name(),
        output_dir,
        file_format,
        owner=SNAPSHOT_OWNER,
        replace=replace,
        before_release=validator,
    )
    return Snapshot(lambda table: published[table.name])


def find_differing_tables(left: Snapshot, right: Snapshot) -> list[str]:
    """Return the names of tables that differ, comparing sums of row hashes to avoid shuffling rows."""
    signed_hashes_df = union_by_name(
        snapshot[table].select(
            F.lit(table.name).alias("name"),
            (F.xxhash64(*table.columns).cast("decimal(20)") * sign).alias("hash"),
        )
        for snapshot, sign in ((left, 1), (right, -1))
        for table in SNAPSHOT_TABLES
    )
    checksum_diffs_df = signed_hashes_df.groupBy("name").agg(
        F.sum("hash").alias("balance")
    )
    return sorted(row.name for row in checksum_diffs_df.collect() if row.balance)
