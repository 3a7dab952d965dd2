"""Pairwise association rules between entitlements, and bundles formed by bidirectional rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.components import connected_components
from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize
from grantlens.functions.shares import meets_min_share
from grantlens.operators.mining.coding import encode_profiles, decode_name
from grantlens.operators.roles.profiles import deduplicate_profiles
from grantlens.sources.snapshot import Snapshot

_RULE_COLUMNS = ["if_name", "then_name"]


def entitlement_pair_rules(
    snapshot: Snapshot, min_holders: int, min_confidence: float
) -> DataFrame:
    """Return all association rules `if_name` -> `then_name` that meet the support and confidence thresholds."""
    profiles, name_stats = _build_profiles_and_name_stats(
        snapshot, min_holders, min_confidence
    )
    rules = _mine_rules(profiles, name_stats, min_holders, min_confidence)
    consequents = name_stats.select("if_name", "holders").toDF(
        "then_name", "then_holders"
    )
    confidence = F.col("both_holders") / F.col("holders")
    expected_confidence = (
        F.col("then_holders") / profiles.agg(F.sum("employees")).scalar()
    )
    scored_rules = lookup(rules, consequents, "then_name").select(
        *_RULE_COLUMNS,
        "both_holders",
        confidence.alias("confidence"),
        (confidence / expected_confidence).alias("lift")
    )
    return decode_name(
        decode_name(scored_rules, snapshot, "if_name"), snapshot, "then_name"
    )


def find_entitlement_bundles(
    snapshot: Snapshot, min_holders: int, min_confidence: float
) -> DataFrame:
    """Return the connected components of bidirectional rules, each labelled with its first name in sort order."""
    profiles, name_stats = _build_profiles_and_name_stats(
        snapshot, min_holders, min_confidence
    )
    edges = (
        _mine_rules(profiles, name_stats, min_holders, min_confidence)
        .groupBy(
            F.least(*_RULE_COLUMNS).alias("node"),
            F.greatest(*_RULE_COLUMNS).alias("neighbour"),
        )
        .count()
        .filter(F.col("count") == 2)
    )
    components = connected_components(edges).toDF("entitlement_name", "component")
    holder_counts = name_stats.select(
        F.col("if_name").alias("entitlement_name"), "holders"
    )
    decoded = decode_name(
        lookup(components, holder_counts, "entitlement_name"),
        snapshot,
        "entitlement_name",
    )
    bundle_window = Window.partitionBy("component")
    return decoded.select(
        "entitlement_name",
        F.min("entitlement_name").over(bundle_window).alias("bundle"),
        F.count("*").over(bundle_window).alias("bundle_size"),
        "holders",
    )


def _build_profiles_and_name_stats(
    snapshot: Snapshot, min_holders: int, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct profiles, and the holder count and profile size cutoff of each frequent name.

    Candidate rules for a name are generated from profiles with at most `witness_width` names. The cutoff
    is chosen so that the remaining holders (`others`) are fewer than `min_holders`, or contribute at most
    half of `min_confidence`.
    """
    profiles = materialize(
        deduplicate_profiles(encode_profiles(snapshot)).select("names", "employees")
    )
    name_window = Window.partitionBy("if_name")
    larger_profiles_window = name_window.orderBy(F.desc("width")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    name_stats = (
        profiles.select(
            F.explode("names").alias("if_name"),
            F.size("names").alias("width"),
            "employees",
        )
        .groupBy("if_name", "width")
        .agg(F.sum("employees").alias("employees"))
        .withColumns(
            {
                "holders": F.sum("employees").over(name_window),
                "others": F.zeroifnull(F.sum("employees").over(larger_profiles_window)),
            }
        )
        .filter(
            (F.col("others") < min_holders)
            | (F.col("others") <= F.col("holders") * (min_confidence / 2))
        )
        .groupBy("if_name", "holders")
        .agg(F.min("width").alias("witness_width"), F.max("others").alias("others"))
    )
    return profiles, materialize(name_stats.filter(F.col("holders") >= min_holders))


def _mine_rules(
    profiles: DataFrame, name_stats: DataFrame, min_holders: int, min_confidence: float
) -> DataFrame:
    """Return qualifying rules with exact co-occurrence counts, without enumerating all pairs in large profiles.

    Candidates come from profiles with at most `witness_width` names. A candidate is pruned if it would miss
    the thresholds even if all remaining holders supported it, leaving few per name to check in larger profiles.
    """

    def meets_thresholds(support: Column) -> Column:
        return (support >= min_holders) & meets_min_share(
            support, "holders", min_confidence
        )

    exploded_profiles = profiles.withColumn("if_name", F.explode("names"))
    is_small_profile = F.size("names") <= F.col("witness_width")
    candidates = materialize(
        lookup(exploded_profiles, name_stats, "if_name")
        .filter(is_small_profile)
        .withColumn("then_name", F.explode(F.array_remove("names", F.col("if_name"))))
        .groupBy(*name_stats.columns, "then_name")
        .agg(F.sum("employees").alias("employees"))
        .filter(meets_thresholds(F.col("employees") + F.col("others")))
    )
    large_profile_matches = lookup(
        exploded_profiles, candidates.drop("employees"), "if_name"
    ).filter(~is_small_profile & F.array_contains("names", F.col("then_name")))
    return (
        union_by_name([candidates, large_profile_matches])
        .groupBy(*_RULE_COLUMNS, "holders")
        .agg(F.sum("employees").alias("both_holders"))
        .filter(meets_thresholds(F.col("both_holders")))
    )
