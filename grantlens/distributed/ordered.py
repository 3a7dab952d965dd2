"""Skew-aware running aggregates over the ordered rows of each key.

A window partitioned by key sends all rows of a hot key to a single task. When a hot key is detected, the
data is instead range-partitioned by key and sort order into *runs* of roughly equal size, so the hot key
spans many runs. Each run is scanned independently, then combined with a single carry-over row that holds
the aggregate of the preceding runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.sizing import estimate_task_count
from grantlens.distributed.skew import hot_keys, get_shuffle_partitions
from grantlens.distributed.staging import materialize

_RUN_COLUMN = "_run"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedScan:
    """Partition keys and sort order for running aggregates. Only identical rows may tie in the sort order."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    def cut(self, df: DataFrame) -> DataFrame:
        """Deduplicate and partition `df`. The result can be filtered and scanned any number of times."""
        num_tasks = estimate_task_count(df)
        if not hot_keys(df, self.keys):
            return df.repartition(num_tasks, *self.keys).distinct()
        num_runs = max(num_tasks, get_shuffle_partitions(df))
        partitioned_df = df.distinct().repartitionByRange(
            num_runs, F.xxhash64(*self.keys), *self.keys, *self.order
        )
        return materialize(
            partitioned_df.withColumn(_RUN_COLUMN, F.spark_partition_id())
        )

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum `value` over the key's preceding rows, or null if there are none."""
        return self._scan(df, value, output_col, F.max, F.greatest)

    def min_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the minimum `value` over the key's preceding rows, or null if there are none."""
        return self._scan(df, value, output_col, F.min, F.least)

    def sum_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the sum of `value` over the key's preceding rows, or 0 if there are none."""
        return self._scan(
            df, value, output_col, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def aggregate_preceding(*partition_cols: str) -> Column:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*self.order)
                .rowsBetween(*_PRECEDING_ROWS_FRAME)
            )
            return aggregate(value).over(window)

        if _RUN_COLUMN not in df.columns:
            return df.withColumn(
                output_col, combine(aggregate_preceding(*self.keys), F.lit(None))
            )

        run_keys = [_RUN_COLUMN, *self.keys]
        num_runs = max(df.rdd.getNumPartitions(), get_shuffle_partitions(df))
        scanned = df.repartitionById(num_runs, _RUN_COLUMN).withColumn(
            output_col, aggregate_preceding(*run_keys)
        )
        # Only a run's first key can continue from an earlier run, so both broadcasts below
        # have at most one row per partition.
        key_hash = F.xxhash64(*self.keys)
        first_key_hashes = (
            df.groupBy(_RUN_COLUMN)
            .agg(F.min(key_hash).alias("_first"))
            .select("_first")
        )
        boundary_rows = df.join(
            F.broadcast(first_key_hashes), key_hash == F.col("_first"), "semi"
        )
        run_totals = boundary_rows.groupBy(*run_keys).agg(
            aggregate(value).alias("_total")
        )
        run_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_RUN_COLUMN)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        carry_overs = run_totals.select(
            *run_keys, aggregate("_total").over(run_window).alias("_carry")
        )
        joined = scanned.join(
            F.broadcast(carry_overs.filter(F.col("_carry").isNotNull())),
            run_keys,
            "left",
        )
        return materialize(
            joined.withColumn(
                output_col, combine(F.col(output_col), F.col("_carry"))
            ).drop("_carry")
        )
