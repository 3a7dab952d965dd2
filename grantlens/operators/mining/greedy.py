"""Greedy algorithms for building and selecting roles.

Both algorithms first aggregate employees into weighted patterns, whose count levels off as headcount
grows. Each iteration then scans only the patterns.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize, materialize_compacted
from grantlens.functions.sets import (
    contains_all,
    explode_with_null_row,
    collect_sorted_set,
)
from grantlens.operators.mining.containment import (
    build_anchored_roles,
    match_profiles_to_roles,
)
from grantlens.operators.roles.department import build_department_roles
from grantlens.operators.roles.profiles import (
    PEER_GROUP_KEY,
    build_active_profiles,
    meets_role_threshold,
    count_holders_and_employees,
)
from grantlens.operators.roles.variants import count_holders_by_layer
from grantlens.policy import Policy
from grantlens.sources.snapshot import Snapshot


def jointly_held_roles(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Extend each department's role while the share of employees holding all of it meets the role threshold.

    Each step adds the name that keeps the most employees covered, breaking ties by name. All
    departments are processed together in each iteration.
    """
    profiles = materialize(build_active_profiles(snapshot))
    roles = build_department_roles(profiles, policy)
    # Prune names that miss the threshold on their own, since they can never be added.
    patterns = materialize_compacted(
        lookup(profiles, roles, "department")
        .groupBy("department", F.array_intersect("role", "names").alias("names"))
        .agg(F.count("*").alias("employees"))
    )
    partial_roles = roles.withColumns(
        {"role": F.slice("role", 1, 0), "covered": F.col("headcount")}
    )
    extensions = []
    while not extensions or not partial_roles.isEmpty():
        extensions.append(
            materialize(_find_role_extensions(patterns, partial_roles, policy))
        )
        partial_roles = (
            extensions[-1]
            .filter("has_more")
            .select(
                "department",
                "headcount",
                F.concat("role", "added.entitlement_name").alias("role"),
                F.array_min("added.holders").alias("covered"),
            )
        )
    additions = union_by_name(extensions).select(
        "*", F.posexplode("added").alias("index", "addition")
    )
    return additions.select(
        "department",
        (F.size("role") + F.col("index") + 1).alias("step"),
        "addition.entitlement_name",
        F.col("addition.holders").alias("covered"),
        "headcount",
    )


def greedy_role_cover(snapshot: Snapshot, policy: Policy, max_roles: int) -> DataFrame:
    """Select roles by greedy set cover, each replacing as many remaining direct grants as possible.

    Candidates are the roles of departments and of job titles within them. `members` counts the employees
    who hold a candidate in full. Ties are broken by role size, then lexicographically by names.
    """
    profiles = materialize(build_active_profiles(snapshot))
    holder_counts = count_holders_by_layer(profiles).filter(
        F.col("department").isNotNull()
    )
    candidates = materialize(
        build_anchored_roles(holder_counts, PEER_GROUP_KEY, policy.role_threshold)
        .select("role", "anchor")
        .distinct()
        .orderBy(F.size("role"), "role")
        .withColumn("candidate", F.monotonically_increasing_id())
    )
    patterns = materialize_compacted(
        _count_grants_by_candidate_set(profiles, candidates)
    )
    candidate_patterns = patterns.withColumn("candidate", F.explode("explained_by"))

    selected_roles: list[Row] = []

    def get_selected_values(field: str) -> Column:
        return F.lit(np.array([role[field] for role in selected_roles], dtype=np.int64))

    while len(selected_roles) < max_roles:
        is_uncovered = ~F.arrays_overlap(
            "explained_by", get_selected_values("candidate")
        )
        gain = F.sum(F.when(is_uncovered, F.col("grants")).otherwise(0)).alias("gain")
        scores = candidate_patterns.groupBy("candidate").agg(
            F.sum("members").alias("members"), gain
        )
        best_candidate = scores.orderBy(F.desc("gain"), "candidate").first()
        if best_candidate is None or best_candidate.gain == 0:
            break
        selected_roles.append(best_candidate)

    step = F.array_position(get_selected_values("candidate"), F.col("candidate")).cast(
        "int"
    )
    return candidates.filter(step > 0).select(
        step.alias("step"),
        F.col("role").alias("entitlement_names"),
        *(
            F.element_at(get_selected_values(field), step).alias(field)
            for field in ("members", "gain")
        ),
    )


def _find_role_extensions(
    patterns: DataFrame, partial_roles: DataFrame, policy: Policy
) -> DataFrame:
    """Return each role's next names as `added`: all that preserve coverage, plus the best remaining one."""
    covered_patterns = (
        lookup(patterns, partial_roles, "department")
        .filter(contains_all("names", "role"))
        .withColumn("names", F.array_except("names", "role"))
    )
    coverage_loss = (F.col("covered") - F.col("holders")).alias("loss")
    ranked_names = F.sort_array(
        F.collect_list(F.struct(coverage_loss, "entitlement_name", "holders"))
    )
    num_to_add = (F.count_if(F.col("holders") == F.col("covered")) + 1).cast("int")
    return (
        count_holders_and_employees(covered_patterns, partial_roles.columns)
        .filter(
            F.col("entitlement_name").isNotNull()
            & meets_role_threshold(policy.role_threshold)
        )
        .groupBy(*partial_roles.columns)
        .agg(
            F.slice(ranked_names, 1, num_to_add).alias("added"),
            (F.count("*") > num_to_add).alias("has_more"),
        )
    )


def _count_grants_by_candidate_set(
    profiles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count `grants` and `members`, grouped by the set of candidate roles that cover them."""
    exploded_name = explode_with_null_row("role")
    return (
        match_profiles_to_roles(profiles.select("employee_id", "names"), candidates)
        .select("employee_id", "candidate", exploded_name.alias("name"))
        .groupBy("employee_id", "name")
        .agg(collect_sorted_set("candidate").alias("explained_by"))
        .groupBy("explained_by")
        .agg(
            F.count("name").alias("grants"),
            F.count_if(F.col("name").isNull()).alias("members"),
        )
    )
