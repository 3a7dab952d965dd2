"""Detect columns missing from files. Spark would fill them with nulls, silently hiding audit findings.

A read schema can give each column a default, which Spark uses only when the column is missing from a file
or JSON record. The defaults here are sentinel values that never occur in source data. They also fall outside
all Parquet and ORC min/max statistics, so filtering on them reads little more than the footers of complete files.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from grantlens.distributed.joins import union_by_name
from grantlens.functions.conditions import explode_matching_labels
from grantlens.sources.formats import read_files
from grantlens.sources.schemas import to_ddl

_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010fffd absent'",
    "bigint": "-9223372036854775801L",
    "int": "-2147483641",
    "date": "DATE '9999-12-29'",
    "timestamp": "TIMESTAMP '9999-12-29 01:02:03.456789Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-29 01:02:03.456789'",
}


def build_sentinel_schema(columns: Mapping[str, str]) -> StructType:
    """Build a read schema with sentinel defaults that distinguish missing columns from nulls."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={
                    "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[columns[field.name]]
                },
            )
            for field in StructType.fromDDL(to_ddl(columns))
        ]
    )


def find_missing_file_columns(
    spark: SparkSession, path: str, file_format: str, columns: Mapping[str, str]
) -> list[str]:
    """Return columns missing from any non-empty Parquet or ORC file. Only types with a sentinel are checked."""
    columns = {
        name: dtype
        for name, dtype in columns.items()
        if dtype in _MISSING_COLUMN_SENTINELS
    }
    df = read_files(spark, path, file_format, build_sentinel_schema(columns))
    missing_checks = {
        name: _is_missing_sentinel(name, dtype) for name, dtype in columns.items()
    }
    # Some writers omit timestamp statistics, so scan timestamps separately to keep data skipping for the rest.
    timestamp_checks = {
        name: missing_checks.pop(name)
        for name, dtype in columns.items()
        if dtype.startswith("timestamp")
    }
    missing_df = union_by_name(
        df.filter(reduce(or_, checks.values())).select(
            explode_matching_labels(checks).alias("name")
        )
        for checks in (missing_checks, timestamp_checks)
        if checks
    )
    return sorted(row.name for row in missing_df.distinct().collect())


def find_missing_json_fields(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> list[str]:
    """Return fields missing from every record of non-empty JSON input. Individual records may omit null fields."""
    df = read_files(spark, path, "json", build_sentinel_schema(columns))
    missing = [
        name
        for name, dtype in columns.items()
        if df.filter(~_is_missing_sentinel(name, dtype)).isEmpty()
    ]
    return [] if missing and df.isEmpty() else missing


def fail_on_missing_columns(
    df: DataFrame, columns: Mapping[str, str], path: str
) -> DataFrame:
    """Guard a DataFrame read with `build_sentinel_schema` so that evaluating a missing column fails the job."""

    def guard_column(name: str, dtype: str) -> Column:
        error = F.raise_error(f"a file in {path} lacks the column {name}")
        return (
            F.when(_is_missing_sentinel(name, dtype), error)
            .otherwise(F.col(name))
            .alias(name)
        )

    return df.select(*(guard_column(*column) for column in columns.items()))


def _is_missing_sentinel(name: str, dtype: str) -> Column:
    return F.col(name).eqNullSafe(F.expr(_MISSING_COLUMN_SENTINELS[dtype]))
