"""Top-N selection per group that avoids shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.skew import get_shuffle_partitions


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by `order_by`, with nulls first.

    This uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    last_row = F.max(F.struct(*order_by, *other_cols)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `position` column.

    Each group is salted into as many buckets as there are shuffle partitions, and only the top `n`
    rows of each bucket are included in the final ranking.
    """
    salt = F.pmod(F.xxhash64(*df.columns), get_shuffle_partitions(df))
    for partition_cols in ([*group_cols, salt], group_cols):
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn("position", position).filter(F.col("position") <= n)
    return df
