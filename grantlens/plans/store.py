"""Incremental merges of feeds into the snapshot stored in an output directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.joins import union_by_name
from grantlens.distributed.staging import materialize
from grantlens.functions.dates import utc_midnight
from grantlens.operators.history import merge, timeline
from grantlens.sources.releases import publish
from grantlens.sources.schemas import (
    ACCESS_CHANGES,
    ASSIGNMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    SNAPSHOT_TABLES,
    USAGE_EVENTS,
    Table,
)
from grantlens.sources.snapshot import SNAPSHOT_OWNER, Snapshot
from grantlens.sources.tables import find_dataset, read_published, read_raw, read_table

_LIVE_CHANGES = "live_changes"
_LAST_USES = "last_uses"


class StoreUpdate:
    """Accumulates one run's changes to a stored snapshot so they can be published atomically.

    Feeds and any tables missing from the store are read from `input_dir`. The store also persists the
    state needed to merge late-arriving rows, so updates are idempotent and feeds can be applied in batches
    in any order. If `until` is set, only rows effective before 00:00 UTC on that date are applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        until: date | None = None,
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._output_dir = output_dir
        self._until = until
        self.datasets: dict[str, DataFrame] = {}

    def stored(self, name: str) -> DataFrame | None:
        """Return the currently published dataset, or None if it does not exist."""
        return (
            read_published(self._spark, self._output_dir, name)
            if self._holds(name)
            else None
        )

    def starting_point(self) -> Snapshot:
        """Return the snapshot as it was before this update."""
        return Snapshot(lambda table: self._table(table).select(*table.columns))

    def apply_employee_changes(self) -> None:
        """Upsert employees from the employee change feed."""
        feed_df = read_raw(self._spark, self._input_dir, EMPLOYEE_CHANGES)
        self._quarantine(
            EMPLOYEE_CHANGES, timeline.get_rejected_employee_changes(feed_df)
        )
        changes_df = self._in_time(
            timeline.get_valid_employee_changes(feed_df), "changed_at"
        )
        self.datasets[EMPLOYEES.name] = merge.merge_employees(
            self._table(EMPLOYEES), changes_df
        )

    def note_uses(self) -> None:
        """Record the latest successful use per assignment key for `apply_access_changes` to merge."""
        feed_df = read_raw(self._spark, self._input_dir, USAGE_EVENTS)
        self._quarantine(USAGE_EVENTS, timeline.get_rejected_events(feed_df))
        uses_df = self._in_time(timeline.get_successful_uses(feed_df), "event_time")
        self.datasets[_LAST_USES] = materialize(
            merge.get_latest_uses(self._with_stored(_LAST_USES, uses_df))
        )

    def apply_access_changes(self) -> None:
        """Insert granted assignments, delete revoked ones and update last-used dates from recorded usage."""
        feed_df = read_raw(self._spark, self._input_dir, ACCESS_CHANGES)
        self._quarantine(ACCESS_CHANGES, timeline.get_rejected_access_changes(feed_df))
        changes_df = self._in_time(
            timeline.get_valid_access_changes(feed_df), "changed_at"
        )
        compacted_df = materialize(
            merge.compact_access_changes(self._with_stored(_LIVE_CHANGES, changes_df))
        )
        merged_df = merge.merge_assignments(self._table(ASSIGNMENTS), compacted_df)
        uses_df = self.datasets.get(_LAST_USES) or self.stored(_LAST_USES)
        self.datasets[ASSIGNMENTS.name] = (
            merged_df if uses_df is None else merge.merge_uses(merged_df, uses_df)
        )
        self.datasets[_LIVE_CHANGES] = compacted_df

    def publish(self) -> dict[str, DataFrame]:
        """Publish the changed datasets, copying any missing snapshot tables from the input."""
        missing_tables = [
            table
            for table in SNAPSHOT_TABLES
            if self._output_dir and not self._holds(table.name)
        ]
        copies = {
            table.name: self._table(table)
            for table in missing_tables
            if find_dataset(self._spark, self._input_dir, table.name)
        }
        return publish(
            copies | self.datasets, self._output_dir, owner=SNAPSHOT_OWNER, amend=True
        )

    def _holds(self, name: str) -> bool:
        return (
            self._output_dir is not None
            and find_dataset(self._spark, self._output_dir, name) is not None
        )

    def _table(self, table: Table) -> DataFrame:
        """Read the merge target. A previously merged table also includes each row's `change_id`."""
        stored_df = self.stored(table.name)
        if stored_df is not None and "change_id" in stored_df.columns:
            return stored_df
        return read_table(
            self._spark,
            self._input_dir if stored_df is None else self._output_dir,
            table,
        )

    def _in_time(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        return (
            df
            if self._until is None
            else df.filter(F.col(timestamp_col) < utc_midnight(self._until))
        )

    def _with_stored(self, name: str, df: DataFrame) -> DataFrame:
        stored_df = self.stored(name)
        return df if stored_df is None else union_by_name([df, stored_df])

    def _quarantine(self, feed: Table, rejected_df: DataFrame) -> None:
        name = f"{feed.name}_quarantine"
        self.datasets[name] = self._with_stored(name, rejected_df).distinct()
