"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.functions.columns import make_unique_column_name


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for Python UDFs. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or reused.

    Duplicate rows share the same key, and keys sort by id.
    """
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def join_on_document_key(
    documents: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join the (`document_key`, value) rows of `results` into `output_col`. Unmatched documents get null."""
    key_col = make_unique_column_name("document", documents)
    value_col = make_unique_column_name("finding", documents)
    joined_df = lookup(
        documents.withColumn(key_col, document_key()),
        results.toDF(key_col, value_col),
        key_col,
        "left",
        even=True,
    )
    return joined_df.withColumn(output_col, F.col(value_col)).drop(key_col, value_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside an array lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers in [0, `count`), or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a bigint, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
