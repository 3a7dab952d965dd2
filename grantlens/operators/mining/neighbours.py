"""Approximate nearest neighbour search over employee access profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.skew import get_shuffle_partitions
from grantlens.distributed.staging import materialize
from grantlens.functions.sets import jaccard
from grantlens.operators.mining.coding import encode_profiles
from grantlens.sources.snapshot import Snapshot


def find_nearest_peers(snapshot: Snapshot, num_orderings: int) -> DataFrame:
    """Return an approximate nearest peer and the exact Jaccard similarity for each active employee with access.

    Identical profiles are always matched. The rest use locality-sensitive hashing (LSH), whose cost is
    linear in the number of assignments. Raising `num_orderings` improves the chance of finding the best peer.
    """
    profiles = materialize(
        encode_profiles(snapshot)
        .filter(F.size("names") > 0)
        .select("employee_id", "names")
    )
    # IDs increase with profile size, so the minimum ID in a bucket identifies its smallest profile.
    distinct_profiles = materialize(
        profiles.groupBy("names")
        .agg(
            F.min("employee_id").alias("first_id"),
            F.max("employee_id").alias("last_id"),
        )
        .orderBy(F.size("names"), "first_id")
        .withColumn("profile", F.monotonically_increasing_id())
    )
    employees = lookup(profiles, distinct_profiles, "names").drop("names")
    matched = lookup(
        employees,
        materialize(_find_best_matches(distinct_profiles, num_orderings)),
        "profile",
        "left",
        costly=True,
    )
    first_id = F.col("first_id")
    last_id = F.col("last_id")
    exact_match_id = F.when(F.col("employee_id") == first_id, last_id).otherwise(
        first_id
    )
    return matched.select(
        "employee_id",
        F.when(first_id != last_id, exact_match_id)
        .otherwise(F.col("peer_id"))
        .alias("peer_id"),
        F.when(first_id != last_id, 1.0)
        .otherwise(F.col("similarity"))
        .alias("similarity"),
    )


def _find_best_matches(distinct_profiles: DataFrame, num_orderings: int) -> DataFrame:
    """Find each profile's best match by comparing every bucket member with the bucket's smallest profile.

    Among profiles that share only the bucket's names with a member, the smallest is the most similar.
    A bucket of any size therefore takes one comparison per member, and never needs truncating.
    """
    buckets = materialize(_assign_lsh_buckets(distinct_profiles, num_orderings))
    representatives = (
        buckets.groupBy("bucket")
        .agg(F.min("profile").alias("other"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    candidate_pairs = (
        lookup(buckets, materialize(representatives.drop("members")), "bucket")
        .filter(F.col("profile") != F.col("other"))
        .select("profile", "other")
        .distinct()
    )
    attributes = distinct_profiles.select("profile", "names", "first_id")
    enriched_pairs = lookup(candidate_pairs, attributes, "profile", costly=True)
    enriched_pairs = lookup(
        enriched_pairs,
        attributes.toDF("other", "other_names", "other_id"),
        "other",
        costly=True,
    )
    symmetric_pairs = F.array(
        F.struct("profile", F.col("other_id").alias("peer_id")),
        F.struct(F.col("other").alias("profile"), F.col("first_id").alias("peer_id")),
    )
    return (
        enriched_pairs.withColumn("similarity", jaccard("names", "other_names"))
        .select(F.inline(symmetric_pairs), "similarity")
        .groupBy("profile")
        .agg(F.max(F.struct("similarity", "peer_id")).alias("best"))
        .select("profile", "best.*")
        .filter(F.col("similarity") > 0)
    )


def _assign_lsh_buckets(distinct_profiles: DataFrame, num_orderings: int) -> DataFrame:
    """Assign each profile to a bucket for every prefix of its shared names, under each ordering.

    The first ordering is by descending frequency, and the rest are pseudorandom as in MinHash. A
    bucket is keyed by its set of names, so buckets are shared across orderings.
    """
    exploded_profiles = distinct_profiles.select(
        "profile", F.explode("names").alias("name")
    )
    shared_names = exploded_profiles.groupBy("name").count().filter(F.col("count") > 1)
    ordering = F.explode(F.sequence(F.lit(1), F.lit(num_orderings)))
    sort_key = F.when(F.col("ordering") == 1, -F.col("count")).otherwise(
        F.xxhash64("ordering", "name")
    )
    prefix_window = (
        Window.partitionBy("profile", "ordering")
        .orderBy(sort_key, "name")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lookup(exploded_profiles, shared_names, "name")
        .repartition(get_shuffle_partitions(distinct_profiles), "profile")
        .withColumn("ordering", ordering)
        .select(
            "profile", F.bit_xor(F.xxhash64("name")).over(prefix_window).alias("bucket")
        )
        .distinct()
    )
