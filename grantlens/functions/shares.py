"""Expressions for checking ratio thresholds and formatting coverage."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def meets_min_share(
    count: Column | str, total: Column | str, min_share: float
) -> Column:
    """Check whether `count` / `total` is at least `min_share`.

    Dividing avoids a floating-point error at the boundary: 7 / 100 equals 0.07, while 0.07 * 100 exceeds 7.
    """
    return F.try_divide(count, total) >= min_share


def format_coverage(covered_col: str, total_col: str) -> Column:
    """Text such as ``6 / 10 employees (60.0%)``.

    `format_number` takes the exact binary value half to even, so 1 of 16 prints as 6.2.
    """
    percent = F.format_number(F.col(covered_col) / F.col(total_col) * 100, 1)
    return F.format_string("%d / %d employees (%s%%)", covered_col, total_col, percent)
