"""Set operations on arrays of distinct elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted_set(value: Column | str) -> Column:
    """Collect the distinct non-null values in ascending order. Strings sort by code point."""
    return F.sort_array(F.collect_set(value))


def explode_with_null_row(array_col: str) -> Column:
    """Explode an array into one row per element, plus a null row that represents the whole set."""
    return F.explode(F.array_append(array_col, F.lit(None)))


def intersection_size(left: Column | str, right: Column | str) -> Column:
    """Return the number of elements common to both sets."""
    return F.size(F.array_intersect(left, right))


def contains_all(superset: Column | str, subset: Column | str) -> Column:
    """Check whether every element of `subset` is in `superset`."""
    return (F.size(subset) <= F.size(superset)) & (
        intersection_size(superset, subset) == F.size(subset)
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity (intersection over union), or null if both sets are empty."""
    overlap = intersection_size(left, right)
    return F.try_divide(overlap, F.size(left) + F.size(right) - overlap)
