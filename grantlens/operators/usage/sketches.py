"""Sketch-based estimates over the usage log. Only small aggregates are shuffled, never raw events."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.functions.dates import month_label, to_utc_date
from grantlens.operators.detail import with_catalogue
from grantlens.policy import SUCCESS
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot

# HyperLogLog with 2**13 registers: at most 8 kB per sketch and a standard error of about 1.1%.
_HLL_PRECISION = 13

# A pair with Jaccard similarity 0.5 matches on fewer than 10 of 64 MinHashes with probability about 2e-9.
_NUM_MINHASHES = 64
_MIN_MATCHING_HASHES = 10
# Halfway between the overlap that must be reported, 0.5, and the one that must not, 0.3.
_MIN_REPORTED_OVERLAP = 0.4


def build_daily_user_sketches(events: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of users per application and UTC day."""
    usage = _get_successful_uses(events, snapshot).filter(
        F.col("event_time").isNotNull()
    )
    return usage.groupBy("app_id", to_utc_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("employee_id", _HLL_PRECISION).alias("sketch")
    )


def estimate_users_by_month(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each application's distinct users per month and overall (period ``all``)."""
    periods = F.explode(F.array(month_label("day"), F.lit("all")))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("app_id", "period")
        .agg(_estimate_distinct_users())
    )


def estimate_users_between(
    daily_sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate each application's distinct users over an inclusive date range."""
    sketches_in_range = daily_sketches.filter(F.col("day").between(first_day, last_day))
    return sketches_in_range.groupBy("app_id").agg(_estimate_distinct_users())


def find_heavy_hitters(events: DataFrame, min_share: float) -> DataFrame:
    """Find employee-entitlement pairs that account for at least `min_share` of rows with non-null keys.

    The counts are exact. Partial aggregation means that a hot key shuffles only one row per task.
    """
    pairs = events.select(*ASSIGNMENT_KEY).dropna()
    total = pairs.agg(F.count("*")).scalar()
    counts = pairs.groupBy(*ASSIGNMENT_KEY).agg(F.count("*").alias("deliveries"))
    return counts.filter(F.col("deliveries") / total >= min_share)


def estimate_application_overlap(events: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Find application pairs with similar user sets and estimate their Jaccard similarity.

    MinHash generates candidate pairs, so applications with unrelated users are never compared. Theta
    sketches compute the similarity: exactly up to 4,096 users, and to within about 0.01 above that.
    """
    usage = _get_successful_uses(events, snapshot).select("app_id", "employee_id")
    minhash_sql = ", ".join(
        f"min(xxhash64({seed}, employee_id))" for seed in range(_NUM_MINHASHES)
    )
    signatures = usage.groupBy("app_id").agg(
        F.expr(f"array({minhash_sql})").alias("hashes")
    )
    minhashes = materialize(
        signatures.select("app_id", F.posexplode("hashes").alias("seed", "hash"))
    )
    candidates = materialize(
        minhashes.join(
            minhashes.withColumnRenamed("app_id", "other_app_id"), ["seed", "hash"]
        )
        .filter(F.col("app_id") < F.col("other_app_id"))
        .groupBy("app_id", "other_app_id")
        .count()
        .filter(F.col("count") >= _MIN_MATCHING_HASHES)
    )
    candidate_apps = candidates.select(
        F.explode(F.array("app_id", "other_app_id")).alias("app_id")
    ).distinct()
    sketch_agg = F.theta_sketch_agg("employee_id").alias("users")
    sketches = materialize(
        lookup(usage, candidate_apps, "app_id").groupBy("app_id").agg(sketch_agg)
    )
    pairs = lookup(
        lookup(candidates, sketches, "app_id"),
        sketches.toDF("other_app_id", "others"),
        "other_app_id",
    )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("users", "others"))
    union_size = F.theta_sketch_estimate(F.theta_union("users", "others"))
    overlap = F.least(intersection_size / union_size, F.lit(1.0)).alias("overlap")
    return pairs.select("app_id", "other_app_id", overlap).filter(
        F.col("overlap") >= _MIN_REPORTED_OVERLAP
    )


def _get_successful_uses(events: DataFrame, snapshot: Snapshot) -> DataFrame:
    successful_events = events.filter(
        (F.col("outcome") == SUCCESS) & F.col("employee_id").isNotNull()
    )
    return with_catalogue(
        successful_events.select(*ASSIGNMENT_KEY, "event_time"), snapshot
    )


def _estimate_distinct_users() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")
