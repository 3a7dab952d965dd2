"""Parquet tables for streaming jobs, with exactly-once writes and efficient range reads.

Each micro-batch commits one folder, ``batch=<number>``, with a single rename. Writes are idempotent:
a batch replayed after a restart skips tables where its folder already exists. It reads state only from
earlier batches, so it produces the same output for the remaining tables as the first attempt would have.

Files are sorted by the table's `order` column and use small pages so that range reads can skip data.
Batches are periodically compacted into ``merged=<first>_to_<last>`` folders, which are compacted in
turn. This tiered compaction keeps both the number of folders read and the write amplification
logarithmic. Folders superseded by compaction are never read again and can be expired.
"""

import dataclasses
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantlens.distributed.files import Location
from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.ranking import get_last_per_key
from grantlens.distributed.repeats import deduplicate_by_time
from grantlens.distributed.staging import materialize
from grantlens.functions.dates import to_utc_date
from grantlens.sources.releases import appearing_at_once, list_folder_numbers
from grantlens.streaming.ranges import Ranges

# Batch ID for the initial data loaded before the stream's first micro-batch.
SEED_BATCH_ID = -1
MERGE_EVERY_SETTING = "spark.grantlens.stream.mergeEvery"

_DEFAULT_MERGE_EVERY = 8
_PAGE_ROWS = 1000
_PERIOD_DAYS = {"day": 1, "week": 7}
_EPOCH = date(1970, 1, 1)
_MICROSECONDS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


@dataclasses.dataclass(frozen=True)
class StreamTable:
    """Specification of a table maintained by a streaming job.

    Attributes:
        name: Name of the table's folder in the job's output directory.
        schema: Table schema as a DDL string.
        key: Primary key columns for upserts. Empty for append-only tables.
        order: ID or timestamp column used for sorting and range reads.
        since: Start column, if each row represents a time interval ending at `order`.
        period: ``day`` or ``week``, to partition each batch by a timestamp `order` column.
        merged: Whether to compact batches. False for tables that are only read one batch at a time.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    order: str | None = None
    since: str | None = None
    period: str | None = None
    merged: bool = True

    def open(self, spark: SparkSession, output_dir: str) -> "AppendTable":
        """Open the table in `output_dir`. Its `current` rows can be read while the stream is running."""
        return (KeyedTable if self.key else AppendTable)(self, spark, output_dir)


class AppendTable:
    """An append-only table written one micro-batch at a time."""

    def __init__(self, table_spec: StreamTable, spark: SparkSession, output_dir: str):
        self._declared = table_spec
        self._spark = spark
        self._path = f"{output_dir}/{table_spec.name}"
        self._merge_every = max(
            2, int(spark.conf.get(MERGE_EVERY_SETTING, str(_DEFAULT_MERGE_EVERY)))
        )
        self._schema = StructType.fromDDL(table_spec.schema)
        self.columns = self._schema.names

    def current(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.read().drop("batch")

    def next_batch(self) -> int:
        """Return the ID following that of the latest committed batch."""
        return (
            max(
                list_folder_numbers(self._spark, self._path, "batch"),
                default=SEED_BATCH_ID,
            )
            + 1
        )

    def append(self, df: DataFrame, batch_id: int, by_time: bool = False) -> None:
        """Write the batch unless it is already committed. Set `by_time` if `df` is range-partitioned by time."""
        if self._has(f"batch={batch_id}"):
            return
        if self._declared.merged and batch_id > 0:
            self._merge_up_to(batch_id)
        self._write(df.to(self._schema), f"batch={batch_id}", by_time)

    def append_unseen(
        self, df: DataFrame, key_cols: Sequence[str], batch_id: int
    ) -> None:
        """Deduplicate and append rows whose key is not in an earlier batch. Rows sharing a key must be identical."""
        sort_col = self._declared.order
        df = deduplicate_by_time(df.select(*self.columns), sort_col, key_cols)
        if batch_id > 0:
            df = materialize(df)
            existing_keys_df = self.read(batch_id, Ranges.of(df, sort_col)).select(
                *key_cols
            )
            # A small batch's keys are broadcast here, so that the history is scanned but not shuffled.
            duplicate_keys_df = lookup(
                existing_keys_df, df.select(*key_cols), key_cols, "semi"
            )
            df = df.join(duplicate_keys_df, list(key_cols), "anti")
        # After the first batch, the anti join may have repartitioned the rows by key.
        self.append(df, batch_id, by_time=batch_id == 0)

    def read(
        self, before: int | None = None, within: Ranges | None = None
    ) -> DataFrame:
        """Read rows with their `batch` column, optionally limited to earlier batches or to the given ranges."""
        folders = self._folders(
            SEED_BATCH_ID, self.next_batch() if before is None else before
        )
        if within is None:
            return self._read_folders(folders)
        if self._declared.period:
            folders = [
                f"{folder}/{partition}"
                for folder in folders
                for partition in self._periods(folder, within)
            ]
        sort_col = self._declared.order
        return self._read_folders(folders).filter(
            within.overlap(self._declared.since or sort_col, sort_col)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._read_folders([f"batch={batch_id}"]).select(*self.columns)

    def _condense(self, df: DataFrame) -> DataFrame:
        return df

    def _merge_up_to(self, end: int) -> None:
        """Compact the longest run of batches ending just before `end`. These batches can no longer be replayed."""
        start = end - self._run_lengths(end)[0]
        if start < end - 1 and not self._has(_format_run_folder(start, end)):
            df = self._condense(self._read_folders(self._folders(start, end)))
            sort_col = self._declared.order
            self._write(
                df.repartitionByRange(sort_col) if sort_col else df.hint("rebalance"),
                _format_run_folder(start, end),
            )

    def _folders(self, first_batch_id: int, end: int) -> list[str]:
        """Return the fewest folders covering the batches from `first_batch_id` (inclusive) to `end` (exclusive)."""
        folders = []
        while end > first_batch_id:
            candidate_starts = (
                end - length
                for length in self._run_lengths(end)
                if end - length >= first_batch_id
            )
            start = next(
                (
                    start
                    for start in candidate_starts
                    if self._has(_format_run_folder(start, end))
                ),
                None,
            )
            if start is not None:
                folders.append(_format_run_folder(start, end))
            elif end > 0:
                raise FileNotFoundError(f"{self._path} lacks batch {end - 1}")
            end = SEED_BATCH_ID if start is None else start
        return folders

    def _run_lengths(self, end: int) -> list[int]:
        """Return the possible batch counts, largest first, of a folder whose last batch is just before `end`."""
        lengths = [1]
        while end > 0 and end % (lengths[0] * self._merge_every) == 0:
            lengths.insert(0, lengths[0] * self._merge_every)
        return lengths

    def _has(self, folder: str) -> bool:
        return Location(self._spark, f"{self._path}/{folder}").exists()

    def _write(self, df: DataFrame, folder: str, by_time: bool = False) -> None:
        sort_col = self._declared.order
        period = self._declared.period
        partition_cols = [period] if period else []
        if period:
            day = to_utc_date(sort_col)
            df = df.withColumn(
                period, F.date_sub(day, F.pmod(F.unix_date(day), _PERIOD_DAYS[period]))
            )
        if period == "day" and not by_time:
            # Without rebalancing, each task writes a small file to every daily partition it has late rows for.
            df = df.hint("rebalance", "day")
        if sort_col:
            df = df.sortWithinPartitions(*partition_cols, sort_col)
        with appearing_at_once(self._spark, f"{self._path}/{folder}") as staging_path:
            df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).partitionBy(
                *partition_cols
            ).parquet(staging_path)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the folders. `batch` is a partition column for single batches and a data column once compacted."""
        period_ddl = f", {self._declared.period} date" if self._declared.period else ""
        reader = self._spark.read.schema(
            f"{self._declared.schema}, batch bigint{period_ddl}"
        )
        path_groups = (
            [f"{self._path}/{name}" for name in folders if name.startswith(prefix)]
            for prefix in ("batch", "merged")
        )
        dfs = [
            reader.option("basePath", self._path).parquet(*paths)
            for paths in path_groups
            if paths
        ]
        return union_by_name(dfs or [reader.parquet().limit(0)]).select(
            *self.columns, "batch"
        )

    def _periods(self, folder: str, within: Ranges) -> list[str]:
        """Return the partitions that may match the ranges. Pruning here saves Spark from listing the rest."""
        period = self._declared.period
        day_ranges = [
            (low // _MICROSECONDS_PER_DAY, high // _MICROSECONDS_PER_DAY)
            for low, high in within.bounds
        ]

        def may_overlap(partition_name: str) -> bool:
            try:
                first_day = (
                    date.fromisoformat(partition_name.partition("=")[2]) - _EPOCH
                ).days
            except ValueError:
                # A faulty clock can produce a year outside Python's supported date range.
                return True
            last_day = first_day + _PERIOD_DAYS[period] - 1
            return any(
                low <= last_day and (first_day <= high or self._declared.since)
                for low, high in day_ranges
            )

        children = Location(self._spark, f"{self._path}/{folder}").children()
        return [
            name for name in children if name.startswith(period) and may_overlap(name)
        ]


class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key. Each micro-batch writes only the changed rows."""

    def __init__(self, table_spec: StreamTable, spark: SparkSession, output_dir: str):
        storage_spec = dataclasses.replace(
            table_spec, schema=f"{table_spec.schema}, removed boolean"
        )
        super().__init__(storage_spec, spark, output_dir)
        self.key = list(table_spec.key)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key. A row with `removed` set to true is a tombstone that deletes its key."""
        if "removed" not in df.columns:
            df = df.withColumn("removed", F.lit(False))
        self.append(df, batch_id)

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Write the inserts, updates and deletes that turn `old_df` into `new_df`."""
        values = F.struct(
            *(column for column in new_df.columns if column not in self.key)
        )
        sides = [
            old_df.select(*self.key, values.alias("old")),
            new_df.select(*self.key, values.alias("new")),
        ]
        comparison_df = (
            union_by_name(sides)
            .groupBy(*self.key)
            .agg(*(F.max(side).alias(side) for side in ("old", "new")))
        )
        changes_df = comparison_df.filter(~F.equal_null("old", "new")).select(
            *self.key,
            F.coalesce("new", "old").alias("values"),
            F.isnull("new").alias("removed"),
        )
        self.upsert(changes_df.select(*self.key, "values.*", "removed"), batch_id)

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest row per key, dropping tombstones. The input must include each key's latest version."""
        return self._present(self._condense(versions_df))

    def current_of(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows matching `keys_df` as of the start of batch `before`.

        `keys_df` must contain distinct values of some or all of the key columns.
        """
        versions_df = self.read(before, Ranges.of(keys_df, self._declared.order))
        return self.resolve(lookup(versions_df, keys_df, keys_df.columns, "semi"))

    def current(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        end = self.next_batch()
        return (
            self.resolve
            if len(self._folders(SEED_BATCH_ID, end)) > 1
            else self._present
        )(self.read(end))

    def _condense(self, df: DataFrame) -> DataFrame:
        return get_last_per_key(df, self.key, ["batch"])

    def _present(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter(~F.col("removed")).select(*self.columns).drop("removed")


def _format_run_folder(start: int, end: int) -> str:
    return f"batch={start}" if end == start + 1 else f"merged={start}_to_{end - 1}"
