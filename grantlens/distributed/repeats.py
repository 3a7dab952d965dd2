"""Deduplication in evenly sized partitions that each cover a contiguous time range.

Range partitioning would scan the input twice before the shuffle, once to count and once to sample.
Hourly row counts serve both purposes. Only hours that span multiple partitions are split, by key hash.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.sizing import estimate_task_count
from grantlens.distributed.staging import materialize

_SECONDS_PER_HOUR = 3600


def deduplicate_by_time(df: DataFrame, time_col: str, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows and partition by `time_col`, which is a timestamp or an ID interpreted as seconds."""
    bucketed = df.withColumn(
        "_hour",
        F.zeroifnull(F.floor(F.col(time_col).cast("bigint") / _SECONDS_PER_HOUR)),
    )
    counts = materialize(bucketed.groupBy("_hour").agg(F.count("*").alias("_rows")))
    (total,) = counts.agg(F.zeroifnull(F.sum("_rows"))).first()
    # Count each row twice, since a task buffers it once to deduplicate and again to sort for the write.
    num_tasks = estimate_task_count(df, 2 * total)
    if num_tasks == 1:
        return df.repartition(1).distinct()

    counts = counts.withColumn(
        "_earlier", F.sum("_rows").over(Window.orderBy("_hour")) - F.col("_rows")
    )
    offset = F.col("_earlier") + F.pmod(F.xxhash64(*keys), F.col("_rows"))
    assigned = lookup(bucketed, counts, "_hour").select(
        *df.columns, (offset * num_tasks / total).cast("int").alias("_task")
    )
    # Deduplicate only after the shuffle, so that no task has to buffer all the rows of an input file.
    return assigned.repartitionById(num_tasks, "_task").distinct().drop("_task")
