"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sampling only affects partitioning, never the result. A key below the minimum sampled row count is
# indistinguishable from sampling noise and too small to cause a straggler task.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 50


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `xxhash64` of each hot key to the number of salt buckets its rows should be split into.

    A key is hot if it has more rows than the average shuffle partition, and each bucket targets half that
    size. There are therefore fewer hot keys than partitions, and at most three buckets per partition.
    """
    sampled = rows.select(F.xxhash64(*keys).alias("hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = sampled.groupBy("hash").count()
    count = F.col("count")
    skew = count * get_shuffle_partitions(rows) / counts.agg(F.sum(count)).scalar()
    return dict(
        counts.filter((count >= _MIN_SAMPLED_ROWS) & (skew > 1))
        .select("hash", F.ceil(2 * skew))
        .collect()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
