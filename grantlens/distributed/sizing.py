"""Partition sizing that scales the number of tasks with the input while keeping each task small.

Spark coalesces shuffle partitions by compressed size. Rows with only a few ID columns compress so well
that one task can receive millions of them, which every aggregate and sort in the stage holds in memory.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.grantlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000

# Use idle cores as long as each gets enough rows to justify the overhead of a task and an output file.
_MIN_ROWS_PER_CORE = 25_000
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def estimate_task_count(df: DataFrame, row_count: int | None = None) -> int:
    """Return a task count that keeps average rows per task within the limit. Counts `df` if `row_count` is omitted."""
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    max_rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_CORE
    )
    return max(1, usable_cores, ceil(row_count / max_rows_per_task))


@contextmanager
def small_file_splits(spark: SparkSession, max_bytes: int = 16 << 20) -> Iterator[None]:
    """Temporarily cap input splits at `max_bytes`, since a task buffers everything it writes to a wide shuffle."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_SETTING)
    if java_utils.byteStringAsBytes(original_value) <= max_bytes:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_SETTING, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_SETTING, original_value)
