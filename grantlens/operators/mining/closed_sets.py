"""Closed frequent itemset mining over entitlement names, without enumerating non-closed itemsets.

Fifty employees who share forty names produce 2**40 frequent itemsets but one closed itemset, which rules
out FP-growth. This module uses prefix-preserving closure extension (Uno, Kiyomi and Arimura, 2004). A
*branch* is a closed itemset extended by one name, along with the profiles that contain it. Each iteration
extends all branches by one name and redistributes their rows, so dense branches do not cause stragglers.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize, materialize_compacted
from grantlens.functions.conditions import is_true
from grantlens.functions.sets import explode_with_null_row, collect_sorted_set
from grantlens.operators.mining.coding import encode_profiles, decode_names
from grantlens.operators.roles.profiles import deduplicate_profiles
from grantlens.sources.schemas import ENTITLEMENTS
from grantlens.sources.snapshot import Snapshot


def frequent_entitlement_sets(
    snapshot: Snapshot, min_holders: int, min_share: float
) -> DataFrame:
    """Return closed itemsets of two or more names that meet the minimum support among active employees.

    An itemset is closed if its holders have no other name in common.
    """
    profiles = materialize_compacted(deduplicate_profiles(encode_profiles(snapshot)))
    headcount = profiles.agg(F.sum("employees")).first()[0] or 0
    min_support = max(1, min_holders, math.ceil(Fraction(str(min_share)) * headcount))
    branch_rows, ranked_snapshot = _encode_names_by_frequency(
        profiles, snapshot, min_support
    )

    results = []
    while True:
        branches = materialize(_compute_branch_closures(branch_rows, min_support))
        results.append(branches.select("closed", "holders"))
        expandable = branches.filter(
            (F.size("open") > 0) & ~is_true(F.array_max("open") < F.col("last"))
        )
        if expandable.isEmpty():
            break
        projected = lookup(branch_rows, expandable, "branch").withColumn(
            "names", F.array_intersect("names", "open")
        )
        branch_rows = materialize_compacted(_expand_branches(projected))

    itemsets = (
        union_by_name(results)
        .withColumn("set_size", F.size("closed"))
        .filter(F.col("set_size") > 1)
    )
    return decode_names(itemsets, ranked_snapshot, "closed").select(
        "entitlement_names", "set_size", "holders"
    )


def _encode_names_by_frequency(
    profiles: DataFrame, snapshot: Snapshot, min_support: int
) -> tuple[DataFrame, Snapshot]:
    """Return the root branch with frequent names encoded by ascending support, and a snapshot to decode them.

    This ordering keeps branches small from their first name onward, and closes nested itemsets in one iteration.
    """
    grants = profiles.select(
        "profile_id", "employees", F.explode("names").alias("entitlement_id")
    )
    frequent = (
        grants.groupBy("entitlement_id")
        .agg(F.sum("employees").alias("count"))
        .filter(F.col("count") >= min_support)
    )
    ranks = materialize(
        frequent.orderBy("count", "entitlement_id").withColumn(
            "rank", F.monotonically_increasing_id()
        )
    )
    root_rows = (
        lookup(grants, ranks, "entitlement_id")
        .groupBy("profile_id", "employees")
        .agg(
            collect_sorted_set("rank").alias("names"),
            F.array().cast("array<bigint>").alias("branch"),
        )
    )
    catalogue = lookup(snapshot.entitlements, ranks, "entitlement_id").withColumn(
        "entitlement_id", F.col("rank")
    )
    return materialize_compacted(root_rows), snapshot.replacing(
        {ENTITLEMENTS: materialize(catalogue)}
    )


def _compute_branch_closures(branch_rows: DataFrame, min_support: int) -> DataFrame:
    """Compute each branch's closure (`closed`) and remaining frequent names (`open`), pruning duplicates.

    A branch duplicates another if all its holders share an additional name ranked below the `last` one added.
    """
    name, count = F.col("name"), F.col("count")
    support_counts = (
        branch_rows.withColumn("name", explode_with_null_row("names"))
        .groupBy("branch", "name")
        .agg(F.sum("employees").alias("count"))
        .filter(count >= min_support)
        .withColumn("holders", F.max(count).over(Window.partitionBy("branch")))
    )
    return (
        support_counts.groupBy("branch", "holders")
        .agg(
            collect_sorted_set(F.when(count == F.col("holders"), name)).alias(
                "implied"
            ),
            collect_sorted_set(F.when(count < F.col("holders"), name)).alias("open"),
        )
        .withColumns(
            {
                "last": F.try_element_at("branch", F.lit(-1)),
                "closed": F.concat("branch", "implied"),
            }
        )
        .filter(~is_true(F.array_min("implied") < F.col("last")))
    )


def _expand_branches(projected: DataFrame) -> DataFrame:
    added_name = F.col("added")
    return (
        projected.withColumn("added", F.explode("names"))
        .filter(~is_true(added_name < F.col("last")))
        .groupBy(
            F.array_append("closed", added_name).alias("branch"),
            F.array_remove("names", added_name).alias("names"),
        )
        .agg(F.sum("employees").alias("employees"))
    )
