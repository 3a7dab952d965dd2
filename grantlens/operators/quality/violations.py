"""Reports of rows that violate schema constraints or would silently distort audit results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.functions.conditions import explode_matching_labels
from grantlens.functions.dates import is_malformed_date, parse_iso_date
from grantlens.policy import ACTIVE, LEAVER, MOVER, RETIRED
from grantlens.sources.schemas import (
    APPLICATIONS,
    ASSIGNMENTS,
    EMPLOYEES,
    SNAPSHOT_TABLES,
    Table,
)
from grantlens.sources.snapshot import Snapshot

_KNOWN_STATUSES = {EMPLOYEES: (ACTIVE, LEAVER, MOVER), APPLICATIONS: (ACTIVE, RETIRED)}
_ORDERED_DATE_COLUMNS = {
    EMPLOYEES: ("hire_date", "leave_date"),
    ASSIGNMENTS: ("granted_date", "last_used_date"),
}


def null_violations(extract: Snapshot) -> DataFrame:
    """Return one row for each null value in a required column."""
    return union_by_name(
        extract[table].select(
            *build_row_id_columns(table),
            explode_matching_labels(
                {name: F.col(name).isNull() for name in table.required}
            ).alias("column_name"),
        )
        for table in SNAPSHOT_TABLES
    )


def duplicate_keys(extract: Snapshot) -> DataFrame:
    """Find primary keys that appear in multiple rows, whether or not those rows are identical."""
    return union_by_name(
        extract[table]
        .dropna(subset=table.key)
        .groupBy(*table.key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(*build_row_id_columns(table), "row_count")
        for table in SNAPSHOT_TABLES
    )


def orphan_references(extract: Snapshot) -> DataFrame:
    """Return one row for each non-null foreign key with no match in its parent table."""
    return union_by_name(
        _find_orphans(extract, table, foreign_key, parent)
        for table in SNAPSHOT_TABLES
        for foreign_key, parent in table.parents.items()
    )


def find_value_violations(raw: Snapshot) -> DataFrame:
    """Find malformed dates, unknown statuses and out-of-order dates. Expects unparsed date strings."""
    return union_by_name(
        raw[table].select(
            *build_row_id_columns(table), F.inline(F.array_compact(F.array(*checks)))
        )
        for table in SNAPSHOT_TABLES
        if (checks := _build_value_checks(table))
    )


def build_row_id_columns(table: Table) -> list[Column]:
    """Build the `table_name` and `row_key` columns, where `row_key` is the colon-separated primary key."""
    key_parts = (
        F.coalesce(F.col(column).cast("string"), F.lit("")) for column in table.key
    )
    return [
        F.lit(table.name).alias("table_name"),
        F.concat_ws(":", *key_parts).alias("row_key"),
    ]


def _find_orphans(
    extract: Snapshot, table: Table, foreign_key: str, parent: Table
) -> DataFrame:
    child_rows = extract[table].select(*dict.fromkeys([*table.key, foreign_key]))
    parent_keys = extract[parent].select(foreign_key).distinct()
    return lookup(
        child_rows.filter(F.col(foreign_key).isNotNull()),
        parent_keys,
        foreign_key,
        "anti",
    ).select(
        *build_row_id_columns(table),
        F.lit(foreign_key).alias("column_name"),
        F.col(foreign_key).alias("missing_id"),
    )


def _build_value_checks(table: Table) -> list[Column]:
    rules = [
        (date_column, "bad_date", is_malformed_date(date_column))
        for date_column in table.dates
    ]
    if table in _KNOWN_STATUSES:
        rules.append(
            ("status", "unknown_status", ~F.col("status").isin(*_KNOWN_STATUSES[table]))
        )
    if table in _ORDERED_DATE_COLUMNS:
        start_column, end_column = _ORDERED_DATE_COLUMNS[table]
        rules.append(
            (
                end_column,
                "date_order",
                parse_iso_date(end_column) < parse_iso_date(start_column),
            )
        )
    return [
        F.when(
            is_violated,
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(violation_type).alias("problem"),
            ),
        )
        for column, violation_type, is_violated in rules
    ]
