"""Role mining variants: alternative thresholds, layered groups and exclusion of dormant access."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import is_true
from grantlens.functions.findings import is_dormant
from grantlens.functions.sets import collect_sorted_set
from grantlens.functions.shares import meets_min_share
from grantlens.operators.roles.department import count_department_employees
from grantlens.operators.roles.profiles import (
    DEPARTMENT_KEY,
    PEER_GROUP_KEY,
    build_active_profiles,
    get_employee_entitlements,
    meets_role_threshold,
    count_holders_and_employees,
    with_headcount,
)
from grantlens.policy import Policy
from grantlens.sources.snapshot import Snapshot


def sweep_role_thresholds(snapshot: Snapshot, percentages: Sequence[int]) -> DataFrame:
    """Compute role size, fully covered employees and missing grants per department and threshold."""
    profiles = materialize(build_active_profiles(snapshot))
    counts = with_headcount(
        count_holders_and_employees(profiles, DEPARTMENT_KEY), DEPARTMENT_KEY
    )
    meets_threshold = F.col("holders") * 100 >= F.col("headcount") * F.col(
        "threshold_pct"
    )
    roles = (
        counts.withColumn("threshold_pct", F.explode(F.lit(sorted(set(percentages)))))
        .groupBy("department", "threshold_pct", "headcount")
        .agg(
            collect_sorted_set(
                F.when(meets_threshold, F.col("entitlement_name"))
            ).alias("role")
        )
        .withColumn("role_size", F.size("role").cast("bigint"))
    )
    return (
        lookup(profiles, materialize(roles), "department")
        .withColumn("missing", F.size(F.array_except("role", "names")))
        .groupBy("department", "threshold_pct", "headcount", "role_size")
        .agg(
            F.count_if((F.col("missing") == 0) & (F.col("role_size") > 0)).alias(
                "covered"
            ),
            F.sum("missing").alias("grants_needed"),
        )
    )


def count_holders_by_layer(profiles: DataFrame) -> DataFrame:
    """Compute holder counts and headcounts for the company, each department and each job title within it.

    `department` and `job_title` are null in the layers that aggregate over them.
    """
    name_col = "entitlement_name"
    grouping_sets = [
        [name_col],
        [name_col, *DEPARTMENT_KEY],
        [name_col, *PEER_GROUP_KEY],
    ]
    counts = (
        count_holders_and_employees(profiles, PEER_GROUP_KEY)
        .groupingSets(grouping_sets, name_col, *PEER_GROUP_KEY)
        .agg(F.sum("holders").alias("holders"))
    )
    return with_headcount(counts, PEER_GROUP_KEY).filter(F.col(name_col).isNotNull())


def build_layered_roles(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Build company, department and job title roles, keeping each name only in its highest qualifying layer."""
    name_col = "entitlement_name"
    layer = (
        F.when(F.col("department").isNull(), "company")
        .when(F.col("job_title").isNull(), "department")
        .otherwise("job_title")
    )
    counts = count_holders_by_layer(build_active_profiles(snapshot))
    qualified = materialize(
        counts.filter(meets_role_threshold(policy.role_threshold)).withColumn(
            "layer", layer
        )
    )
    remaining = qualified
    for parent_layer, join_keys in (
        ("company", [name_col]),
        ("department", [name_col, "department"]),
    ):
        inherited = qualified.filter(F.col("layer") == parent_layer).select(
            *join_keys, F.lit(True).alias("given")
        )
        remaining = (
            lookup(remaining, inherited, join_keys, "left")
            .filter(F.col("given").isNull() | (F.col("layer") == parent_layer))
            .drop("given")
        )
    return remaining.select("layer", *PEER_GROUP_KEY, name_col, "holders", "headcount")


def evaluate_roles_without_dormant_access(
    snapshot: Snapshot, policy: Policy
) -> DataFrame:
    """Check whether each entitlement in a role would still qualify once dormant access is revoked."""
    counts = (
        get_employee_entitlements(snapshot)
        .filter(F.col("entitlement_name").isNotNull())
        .groupBy("employee_id", "department", "entitlement_name")
        .agg(F.bool_or(~is_true(is_dormant(policy))).alias("remains"))
        .groupBy("department", "entitlement_name")
        .agg(
            F.count("*").alias("holders"),
            F.count_if("remains").alias("remaining_holders"),
        )
    )
    headcounts = count_department_employees(snapshot).withColumnRenamed(
        "total_employees", "headcount"
    )
    return (
        counts.join(headcounts, "department")
        .filter(meets_role_threshold(policy.role_threshold))
        .select(
            "department",
            "entitlement_name",
            "headcount",
            "holders",
            "remaining_holders",
            meets_min_share(
                "remaining_holders", "headcount", policy.role_threshold
            ).alias("stays"),
        )
    )
