"""Test helpers for running a job's SQL definition and comparing results."""

import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from grantlens.definitions import load_sql_definitions

DEFINITIONS = load_sql_definitions()


def get_sample_tables_dir(scale_factor: str) -> str:
    """Return the sample tables directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows in order as hashable tuples, with timestamps as naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *(
                [_normalise_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_same_rows(actual: pa.Table | DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, reporting a few differences on failure."""
    actual_counts = Counter(as_tuples(actual))
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} rows too many: {unexpected[:5]}\n{len(missing)} rows lacking: {missing[:5]}"


def assert_matches_definition(
    job_name: str, result_df: DataFrame, input_dir: str
) -> None:
    """Assert that the result's columns, types and rows match the job's SQL definition run on ``input_dir``."""
    actual = result_df.toArrow()
    expected = run_sql(input_dir, DEFINITIONS[job_name])
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, as_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _normalise_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value
