"""Deterministic sampling with a bounded sample size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_bottom_k(df: DataFrame, k: int, population_size: int) -> DataFrame:
    """Return the `k` rows with the smallest `lot`, a 64-bit hash assigned to each of `population_size` rows.

    Rows are pre-filtered by a hash threshold that passes about twice as many as needed. This keeps the
    final sort small regardless of the number of tasks.
    """
    hash_range = min(2**64 * (2 * k + 100) // max(population_size, 1), 2**64 - 1)
    return df.filter(F.col("lot") <= hash_range - 2**63).orderBy("lot").limit(k)
