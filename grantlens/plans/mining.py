"""Jobs that mine roles, bundles and groups from active employees' access."""

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators.mining import (
    associations,
    closed_sets,
    families,
    greedy,
    hierarchy,
    neighbours,
    overlap,
    regrouping,
    role_design,
)
from grantlens.policy import CURRENT_REVIEW_POLICY, Policy
from grantlens.sources.snapshot import read_snapshot


def role_overlap(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Compute pairwise overlap between department roles to identify candidates for merging."""
    return overlap.compute_role_overlap(read_snapshot(spark, input_dir), policy)


def access_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group employees with identical access to produce initial role candidates."""
    return families.access_profiles(read_snapshot(spark, input_dir))


def role_hierarchy(
    spark: SparkSession, input_dir: str, min_employees: int = 2
) -> DataFrame:
    """Build a hierarchy of shared profiles in which each role lists only the entitlements it does not inherit."""
    return hierarchy.role_hierarchy(read_snapshot(spark, input_dir), min_employees)


def access_profile_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group peers with near-identical access into connected components, and identify isolated profiles."""
    return families.access_profile_families(read_snapshot(spark, input_dir))


def entitlement_pair_rules(
    spark: SparkSession, input_dir: str, min_holders: int = 5, confidence: float = 0.70
) -> DataFrame:
    """Mine pairwise association rules between entitlements across the organisation."""
    snapshot = read_snapshot(spark, input_dir)
    return associations.entitlement_pair_rules(snapshot, min_holders, confidence)


def entitlement_bundles(
    spark: SparkSession, input_dir: str, min_holders: int = 5, confidence: float = 0.70
) -> DataFrame:
    """Find co-occurring entitlements that could be requested as one bundle."""
    return associations.find_entitlement_bundles(
        read_snapshot(spark, input_dir), min_holders, confidence
    )


def frequent_entitlement_sets(
    spark: SparkSession, input_dir: str, min_holders: int = 5, min_share: float = 0.01
) -> DataFrame:
    """Mine frequent itemsets of entitlements across all departments."""
    snapshot = read_snapshot(spark, input_dir)
    return closed_sets.frequent_entitlement_sets(snapshot, min_holders, min_share)


def jointly_held_roles(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Greedily build a role for each department that enough of its employees hold in full."""
    return greedy.jointly_held_roles(read_snapshot(spark, input_dir), policy)


def greedy_role_cover(
    spark: SparkSession,
    input_dir: str,
    policy: Policy = CURRENT_REVIEW_POLICY,
    max_roles: int = 20,
) -> DataFrame:
    """Use greedy set cover to prioritise the roles that replace the most direct grants."""
    return greedy.greedy_role_cover(read_snapshot(spark, input_dir), policy, max_roles)


def refined_role_groups(
    spark: SparkSession,
    input_dir: str,
    policy: Policy = CURRENT_REVIEW_POLICY,
    max_passes: int = 10,
) -> DataFrame:
    """Reassign employees to their best-fitting role and re-mine the roles, until convergence or `max_passes`."""
    return regrouping.refined_role_groups(
        read_snapshot(spark, input_dir), policy, max_passes
    )


def minimal_role_set(
    spark: SparkSession, input_dir: str, min_members: int = 5, min_share: float = 0.0005
) -> DataFrame:
    """Mine a small set of overlapping roles and their memberships, leaving few direct grants as exceptions."""
    return role_design.mine_minimal_role_set(
        read_snapshot(spark, input_dir), min_members, min_share
    )


def approx_nearest_peer(
    spark: SparkSession, input_dir: str, orderings: int = 10
) -> DataFrame:
    """Find each employee's approximate nearest neighbour by access similarity, as a baseline for comparison."""
    return neighbours.find_nearest_peers(read_snapshot(spark, input_dir), orderings)
