"""Validation that splits a raw table into rows to load and rows to quarantine."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import missing_value_reason
from grantlens.functions.dates import is_malformed_date
from grantlens.sources.schemas import Table

EXTRA_COPY = "extra_copy"
KEY_CONFLICT = "key_conflict"


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a raw table, with dates still as unparsed strings.

    `rejected` has one record per distinct row and `reason`, with the number of source rows in `row_count`.
    """

    accepted: DataFrame
    rejected: DataFrame


def validate_table(raw: DataFrame, table: Table) -> ValidationResult:
    """Enforce the table's required columns and primary key.

    Rows missing required values are rejected first, then the rest are deduplicated. Rows that still share
    a key are all rejected, since there is no way to tell which is correct. Foreign keys are not checked.
    """
    deduplicated = materialize(
        raw.groupBy(*table.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("gap", missing_value_reason(*table.required))
    )
    occurrences = F.col("copies")
    is_complete = F.col("gap").isNull()
    key_counts = (
        deduplicated.filter(is_complete)
        .groupBy(*table.key)
        .agg(F.count("*").alias("variants"))
    )
    annotated = lookup(
        deduplicated,
        materialize(key_counts.filter(F.col("variants") > 1)),
        table.key,
        "left",
    )
    has_key_conflict = F.col("variants").isNotNull()
    rejections = F.array(
        _build_rejection_struct(F.col("gap"), F.when(~is_complete, occurrences)),
        _build_rejection_struct(
            F.lit(EXTRA_COPY), F.when(is_complete, occurrences - 1)
        ),
        _build_rejection_struct(
            F.lit(KEY_CONFLICT), (is_complete & has_key_conflict).cast("bigint")
        ),
    )
    violations = annotated.filter(~is_complete | has_key_conflict | (occurrences > 1))
    return ValidationResult(
        accepted=annotated.filter(is_complete & ~has_key_conflict).select(
            *table.columns
        ),
        rejected=violations.select(*table.columns, F.inline(rejections)).filter(
            F.col("row_count") > 0
        ),
    )


class LoadedTable(NamedTuple):
    """The raw input, accepted rows, and stored and quarantined outputs of a table load."""

    raw: DataFrame
    accepted: DataFrame
    stored: DataFrame
    quarantined: DataFrame


def compute_load_statistics(loads: Mapping[Table, LoadedTable]) -> DataFrame:
    """Compute row counts per table. Every row read is either loaded or rejected for exactly one reason."""
    counts = union_by_name(
        _count_load_outcomes(table, load) for table, load in loads.items()
    )
    count_columns = [column for column in counts.columns if column != "table_name"]
    return counts.groupBy("table_name").agg(
        *(F.zeroifnull(F.sum(column)).alias(column) for column in count_columns)
    )


def _build_rejection_struct(reason: Column, row_count: Column) -> Column:
    return F.struct(reason.alias("reason"), row_count.alias("row_count"))


def _count_load_outcomes(table: Table, load: LoadedTable) -> DataFrame:
    reason = F.col("reason")
    row_count = F.col("row_count")
    has_malformed_date = F.lit(False)
    for date_column in table.dates:
        has_malformed_date |= is_malformed_date(date_column)
    partial_counts = [
        # A global aggregate always returns a row, so empty tables are reported too.
        load.raw.agg(F.count("*").alias("rows_read")),
        load.quarantined.select(
            F.when(~reason.isin(EXTRA_COPY, KEY_CONFLICT), row_count).alias(
                "null_rows"
            ),
            F.when(reason == EXTRA_COPY, row_count).alias("copied_rows"),
            F.when(reason == KEY_CONFLICT, row_count).alias("conflicting_rows"),
        ),
        load.stored.select(F.lit(1).alias("rows_loaded")),
        load.accepted.filter(has_malformed_date).select(
            F.lit(1).alias("bad_date_rows")
        ),
    ]
    return union_by_name(partial_counts).withColumn("table_name", F.lit(table.name))
