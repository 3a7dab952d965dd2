"""Batch and streaming readers for declared tables.

A table is stored as a file or folder named ``<name>.<format>``. Its path comes from the current
release if listed there, and otherwise defaults to the base directory. Missing columns raise an error
in every format.
"""

from collections.abc import Mapping
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.files import Location
from grantlens.functions.dates import parse_iso_date
from grantlens.sources import completeness
from grantlens.sources.formats import (
    FORMATS,
    READ_OPTIONS,
    SELF_DESCRIBING_FORMATS,
    read_files,
)
from grantlens.sources.releases import get_current_datasets
from grantlens.sources.schemas import Table, to_ddl


def find_dataset(spark: SparkSession, base_dir: str, name: str) -> Location | None:
    """Return the location of the named dataset, or None if it is not found."""
    if published := get_current_datasets(spark, base_dir).get(name):
        return Location(spark, f"{base_dir}/{published.path}")
    candidates = (
        Location(spark, f"{base_dir}/{name}.{file_format}") for file_format in FORMATS
    )
    return next((location for location in candidates if location.exists()), None)


def resolve_dataset(
    spark: SparkSession, base_dir: str, name: str
) -> tuple[Location, str]:
    """Return a dataset's location and file format, raising FileNotFoundError if it is missing."""
    location = find_dataset(spark, base_dir, name)
    if location is None:
        raise FileNotFoundError(
            f"{base_dir} holds no table {name} in any of the formats {FORMATS}"
        )
    return location, location.path.rpartition(".")[2]


def read_table(
    spark: SparkSession,
    base_dir: str,
    table: Table,
    up_to: Mapping[str, date] | None = None,
) -> DataFrame:
    """Read a table and cast it to its declared schema, parsing any dates stored as strings.

    `up_to` maps date columns to inclusive upper bounds. These filters drop later dates and nulls,
    and are pushed down to the scan even for string columns.
    """
    df = _read_stored(spark, base_dir, table, table.name)
    for column, max_date in (up_to or {}).items():
        if upper_bound := {"string": max_date.isoformat(), "date": max_date}.get(
            dict(df.dtypes)[column]
        ):
            df = df.filter(F.col(column) <= F.lit(upper_bound))
    return _cast_columns(df, table.columns)


def read_raw(
    spark: SparkSession, base_dir: str, table: Table, name: str | None = None
) -> DataFrame:
    """Read a table with dates as strings, so malformed values can be distinguished from nulls."""
    return _cast_columns(
        _read_stored(spark, base_dir, table, name or table.name), table.raw_columns
    )


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a dataset from the current release. CSV columns are returned as strings."""
    location, file_format = resolve_dataset(spark, output_dir, name)
    return spark.read.load(location.path, file_format, **READ_OPTIONS[file_format])


def stream_raw(
    spark: SparkSession, base_dir: str, table: Table, max_bytes_per_batch: int
) -> DataFrame:
    """Read a feed as a file stream that picks up new files as they arrive."""
    location, file_format = resolve_dataset(spark, base_dir, table.name)
    path, columns = location.path, table.raw_columns
    if file_format == "json":
        _raise_if_missing_columns(
            path, completeness.find_missing_json_fields(spark, path, columns)
        )
    if location.is_file():
        # The streaming file source rejects a path to a single file, so use a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = (
        spark.readStream.format(file_format).options(
            maxBytesPerTrigger=max_bytes_per_batch, **READ_OPTIONS[file_format]
        )
        # By default, Spark permanently ignores files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
    )
    if file_format not in SELF_DESCRIBING_FORMATS:
        return reader.schema(to_ddl(columns)).load(path)
    stream_df = reader.schema(completeness.build_sentinel_schema(columns)).load(path)
    return completeness.fail_on_missing_columns(stream_df, columns, location.path)


def _read_stored(
    spark: SparkSession, base_dir: str, table: Table, name: str
) -> DataFrame:
    location, file_format = resolve_dataset(spark, base_dir, name)
    stored_types = _get_validated_types(
        spark, location.path, file_format, table, location.modified_at()
    )
    return read_files(spark, location.path, file_format, to_ddl(stored_types))


def _cast_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    conversions = {
        name: (
            parse_iso_date(name)
            if (dtype, schema[name]) == ("string", "date")
            else F.col(name).cast(schema[name])
        )
        for name, dtype in df.dtypes
        if dtype != schema[name]
    }
    return df.withColumns(conversions) if conversions else df


@lru_cache(maxsize=128)
def _get_validated_types(
    spark: SparkSession, path: str, file_format: str, table: Table, modified_at: int
) -> dict[str, str]:
    """Check for missing columns and return the stored types. Cached by `modified_at`, as this runs Spark jobs."""
    if file_format == "json":
        _raise_if_missing_columns(
            path, completeness.find_missing_json_fields(spark, path, table.raw_columns)
        )
    if file_format not in SELF_DESCRIBING_FORMATS:
        return table.raw_columns
    file_types = dict(spark.read.load(path, file_format).dtypes)
    _raise_if_missing_columns(
        path, [column for column in table.columns if column not in file_types]
    )
    stored_types = {column: file_types[column] for column in table.columns}
    if not Location(spark, path).is_file():
        _raise_if_missing_columns(
            path,
            completeness.find_missing_file_columns(
                spark, path, file_format, stored_types
            ),
        )
    return stored_types


def _raise_if_missing_columns(path: str, missing_columns: list[str]) -> None:
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
