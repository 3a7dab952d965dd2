"""Helpers for columns with arbitrary names and data types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Maps and variants are cast to strings because Spark cannot hash them."""
    return F.xxhash64(
        *(
            (
                column(name).cast("string")
                if "map<" in dtype or "variant" in dtype
                else column(name)
            )
            for name, dtype in df.dtypes
        )
    )
