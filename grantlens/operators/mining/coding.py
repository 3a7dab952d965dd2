"""Dictionary encoding of entitlement names, for algorithms that repeatedly compare and shuffle them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.functions.sets import collect_sorted_set
from grantlens.operators.roles.profiles import build_active_profiles
from grantlens.sources.schemas import ENTITLEMENTS
from grantlens.sources.snapshot import Snapshot


def encode_profiles(snapshot: Snapshot) -> DataFrame:
    """Return active profiles with each entry in `names` encoded as the smallest entitlement ID for that name."""
    name_code = F.min("entitlement_id").over(Window.partitionBy("entitlement_name"))
    encoded_entitlements = snapshot.entitlements.withColumn(
        "entitlement_name", name_code
    )
    return build_active_profiles(
        snapshot.replacing({ENTITLEMENTS: encoded_entitlements})
    )


def decode_name(df: DataFrame, snapshot: Snapshot, column: str) -> DataFrame:
    """Replace each code in `column` with its entitlement name."""
    name_lookup = snapshot.entitlements.select(
        "entitlement_id", "entitlement_name"
    ).toDF(column, "_name")
    return (
        lookup(df, name_lookup, column)
        .withColumn(column, F.col("_name"))
        .select(*df.columns)
    )


def decode_names(df: DataFrame, snapshot: Snapshot, column: str) -> DataFrame:
    """Replace an array of codes with sorted `entitlement_names`. Rows must be distinct and arrays non-empty."""
    decoded = decode_name(df.withColumn("_code", F.explode(column)), snapshot, "_code")
    return (
        decoded.groupBy(*df.columns)
        .agg(collect_sorted_set("_code").alias("entitlement_names"))
        .drop(column)
    )
