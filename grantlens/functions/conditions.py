"""Expressions that map boolean conditions to values and rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode the labels of all true conditions into one row each."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.explode(F.array_compact(labels))


def missing_value_reason(*columns: str) -> Column:
    """Return ``missing_<column>`` for the first null column, or null if all are populated."""
    return first_matching_label(
        {f"missing_{column}": F.col(column).isNull() for column in columns}
    )
