"""Supported file formats and their options for lossless reads and writes."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_DIALECT = {"header": "true", "encoding": "UTF-8", "escape": '"', "timeZone": "UTC"}

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV is not splittable (one task reads each file), so cap the file size.
        "maxRecordsPerFile": "1000000",
    },
    "json": {"ignoreNullFields": "false", "timeZone": "UTC"},
    "orc": {},
}
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
        # An unquoted empty field is always null. A random null marker preserves "" as an empty string.
        "nullValue": uuid4().hex,
    },
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "orc": {},
}
FORMATS = tuple(READ_OPTIONS)
SELF_DESCRIBING_FORMATS = ("parquet", "orc")


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame to a directory that must not already exist."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose one of {FORMATS}"
        )
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.partitionBy(*partition_by).save(path)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read files with an explicit schema. A malformed record or mismatched header fails the job."""
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    return reader.schema(schema).load(path)
