"""Deterministically shuffle rows into equal-sized shards using a pseudorandom permutation of row numbers.

A Feistel network is a bijection for any round function. Its domain size here is the smallest perfect square
that covers all rows, and cycle walking (Black and Rogaway, 2002) reapplies the network to out-of-range
values. A row's position therefore depends only on its row number, the row count and the seed.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.distributed.staging import materialize, materialize_as_parquet
from grantlens.functions.columns import column, row_hash, make_unique_column_name

_FEISTEL_ROUNDS = 6
# monotonically_increasing_id stores the row's partition offset in this many low bits, and the partition id above.
_PARTITION_SHIFT = 33


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within it. Shard sizes differ by at most one row.

    Also adds `row_number`, from which both are derived: the row's 0-based position when sorted by the `order`
    columns. Nulls sort first and ties are broken by row hash, so the result is independent of partitioning.
    Duplicate rows each get their own slot, and empty input gives empty output. Other columns are
    preserved; pass only the key columns to compute a layout without shuffling any text.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, n_rows = _assign_row_numbers(
        df.drop("shard", "slot", "row_number"), order
    )
    permuted_df = permute(
        numbered_df.withColumn("slot", F.col("row_number")), "slot", n_rows, seed
    )
    shard_columns = {
        "shard": (F.col("slot") % n_shards).cast("int"),
        "slot": F.expr(f"slot div {n_shards}"),
    }
    return permuted_df.withColumns(shard_columns)


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned as ``shard=N``. Reading a shard's files in name order yields rows in slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def permute(
    df: DataFrame, col_name: str, n_rows: int, seed: int, inverse: bool = False
) -> DataFrame:
    """Apply a seeded permutation of the range [0, `n_rows`) to column `col_name`.

    With `inverse`, map ``slot * n_shards + shard`` back to the row number.
    """
    radix = isqrt(max(n_rows - 1, 0)) + 1
    df = _apply_feistel(df, col_name, radix, seed, inverse)
    for _ in range(_compute_max_cycle_walk(df.sparkSession, n_rows, radix, seed)):
        df = _apply_feistel(df, col_name, radix, seed, inverse, from_value=n_rows)
    # The explode blocks predicate pushdown, which would double a downstream filter's expression size every round.
    return df.withColumn(col_name, F.explode(F.array(column(col_name))))


def _compute_max_cycle_walk(
    spark: SparkSession, n_rows: int, radix: int, seed: int
) -> int:
    """Return an upper bound on the cycle-walking steps any row needs, by tracing the few out-of-range values.

    A cycle that is entirely out of range contains no row and is dropped once it returns to its origin.
    """
    pending_df = spark.range(n_rows, radix * radix, numPartitions=1).withColumn(
        "origin", F.col("id")
    )
    steps = 0
    while not pending_df.isEmpty():
        permuted_df = materialize(
            _apply_feistel(pending_df, "id", radix, seed, inverse=False)
        )
        pending_df = permuted_df.filter(
            (F.col("id") >= n_rows) & (F.col("id") != F.col("origin"))
        )
        steps += 1
    return steps


def _apply_feistel(
    df: DataFrame,
    col_name: str,
    radix: int,
    seed: int,
    inverse: bool,
    from_value: int = 0,
) -> DataFrame:
    """Apply the Feistel network to values >= `from_value`, treating each as two digits in base `radix`."""
    value = column(col_name)
    digit_cols = (
        make_unique_column_name("high", df),
        make_unique_column_name("low", df),
    )
    df = df.withColumns(
        {
            digit_cols[0]: F.call_function("div", value, F.lit(radix)),
            digit_cols[1]: value % radix,
        }
    )
    rounds, sign = (
        (reversed(range(_FEISTEL_ROUNDS)), -1)
        if inverse
        else (range(_FEISTEL_ROUNDS), 1)
    )
    for round_idx in rounds:
        target_col = digit_cols[round_idx % 2]
        source_col = digit_cols[1 - round_idx % 2]
        mask = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(round_idx), F.col(source_col).cast("bigint")),
            radix,
        )
        df = df.withColumn(target_col, F.pmod(F.col(target_col) + sign * mask, radix))
    permuted = F.col(digit_cols[0]) * radix + F.col(digit_cols[1])
    return df.withColumn(
        col_name, F.when(value >= from_value, permuted).otherwise(value)
    ).drop(*digit_cols)


def _assign_row_numbers(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a global `row_number` using sorted range partitions and their offsets. Also return the row count."""
    sort_keys = [*map(column, order), row_hash(df)]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    staged_df = materialize_as_parquet(
        sorted_df.withColumn("row_number", F.monotonically_increasing_id())
    )
    partition_col = make_unique_column_name("range", df)
    offset_col = make_unique_column_name("shift", df)
    staged_df = staged_df.withColumn(
        partition_col, F.shiftright("row_number", _PARTITION_SHIFT)
    )
    # The global window and the broadcast are small: one row per range partition.
    preceding_window = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    global_offset = F.zeroifnull(F.sum("count").over(preceding_window)) - F.shiftleft(
        partition_col, _PARTITION_SHIFT
    )
    offsets_df = (
        staged_df.groupBy(partition_col)
        .count()
        .select(partition_col, global_offset.alias(offset_col))
    )
    numbered_df = staged_df.join(F.broadcast(offsets_df), partition_col).withColumn(
        "row_number", F.col("row_number") + F.col(offset_col)
    )
    return numbered_df.drop(partition_col, offset_col), staged_df.count()
