"""Change data capture by comparing two full snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import union_by_name
from grantlens.functions.conditions import first_matching_label
from grantlens.operators.quality.screening import ValidationResult
from grantlens.sources.schemas import Table


def diff_table(
    table: Table, previous: DataFrame, current: ValidationResult
) -> DataFrame:
    """Return one row per changed key with its `change_type`, `changed_columns`, and `old` and `new` values.

    A key is ``rejected`` if it is in the extract but all of its rows failed validation, since its current
    state is then unknown. Otherwise it is ``added``, ``removed`` or ``updated``.
    """
    key_columns = list(table.key)
    value_columns = sorted(set(table.columns) - set(table.key))
    accepted = table.typed(current.accepted).select(
        *key_columns, F.struct(*value_columns).alias("new")
    )
    rejected_keys = (
        current.rejected.select(*key_columns)
        .dropna()
        .distinct()
        .join(accepted, key_columns, "anti")
    )
    incoming = union_by_name([accepted, rejected_keys]).withColumn(
        "delivered", F.lit(True)
    )
    joined = previous.select(*key_columns, F.struct(*value_columns).alias("old")).join(
        incoming, key_columns, "full"
    )

    old, new = F.col("old"), F.col("new")
    changed_columns = (
        F.when(
            old.isNotNull() & new.isNotNull() & ~old[name].eqNullSafe(new[name]), name
        )
        for name in value_columns
    )
    change_types = {
        "rejected": F.col("delivered") & new.isNull(),
        "added": old.isNull(),
        "removed": new.isNull(),
        "updated": F.size("changed_columns") > 0,
    }
    return (
        joined.withColumn("changed_columns", F.array_compact(F.array(*changed_columns)))
        .select(
            *key_columns,
            first_matching_label(change_types).alias("change_type"),
            "changed_columns",
            "old",
            "new"
        )
        .dropna(subset="change_type")
    )
