"""Skew-aware joins that keep partitions balanced when a join key is hot."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.skew import hot_keys
from grantlens.distributed.staging import (
    UNBOUNDED_SIZE,
    estimate_size_in_bytes,
    materialize,
)
from grantlens.functions.columns import row_hash, make_unique_column_name

BROADCAST_LIMIT_SETTING = "spark.grantlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 1024 * 1024


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
    even: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has few rows per key.

    The lookup table is broadcast if it fits within the broadcast limit. Otherwise both sides are shuffled:
    each hot key is salted into as many buckets as it needs, and its lookup rows are replicated to each bucket.
    Detecting hot keys takes an extra pass over `df`, so set `costly` to materialize an expensive input first.
    Set `even` to skip that pass when the keys are not skewed. `how` is ``inner``, ``left``, ``semi`` or ``anti``.
    If `tasks` is set, a shuffle has at least that many partitions, and Spark neither coalesces nor splits them.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    lookup_bytes = estimate_size_in_bytes(lookup_df)
    if lookup_bytes == UNBOUNDED_SIZE:
        lookup_df = materialize(lookup_df)
        lookup_bytes = estimate_size_in_bytes(lookup_df)
    if lookup_bytes <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), keys, how)

    def repartition(side_df: DataFrame, *cols: str) -> DataFrame:
        return side_df.repartition(tasks, *cols) if tasks else side_df

    df = materialize(df) if costly else df
    salt_counts = {} if even else hot_keys(df, keys)
    if not salt_counts:
        return repartition(df, *keys).join(repartition(lookup_df, *keys), keys, how)
    salt = make_unique_column_name("salt", df, lookup_df)
    # Derive the salt from the row's contents so that a retried task assigns the same buckets.
    salted = _with_salt_count(df, keys, salt_counts, salt).withColumn(
        salt, F.pmod(row_hash(df), F.col(salt))
    )
    replicated = _with_salt_count(lookup_df, keys, salt_counts, salt)
    replicated = replicated.withColumn(
        salt, F.explode(F.sequence(F.lit(0), F.col(salt) - 1))
    )
    return (
        repartition(salted, *keys, salt)
        .join(repartition(replicated, *keys, salt), [*keys, salt], how)
        .drop(salt)
    )


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], salt_counts: dict[int, int], name: str
) -> DataFrame:
    """Add the number of salt buckets for each row's key. The broadcast has fewer rows than there are partitions."""
    hash_col = make_unique_column_name("key_hash", df)
    counts = df.sparkSession.createDataFrame(
        pa.table({hash_col: list(salt_counts), name: list(salt_counts.values())})
    )
    joined = df.join(F.broadcast(counts), F.xxhash64(*keys) == F.col(hash_col), "left")
    return joined.withColumn(name, F.coalesce(name, F.lit(1))).drop(hash_col)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
