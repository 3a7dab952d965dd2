"""Access control checks: separation of duties, and consistency of review decisions with audit findings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.functions.findings import privilege_level
from grantlens.functions.sets import collect_sorted_set
from grantlens.operators.audit.findings import build_revocation_worklist
from grantlens.operators.history.reconciliation import get_final_decisions
from grantlens.policy import KEEP, Policy
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot


def separation_of_duties(
    snapshot: Snapshot, acting_levels: Sequence[str], checking_levels: Sequence[str]
) -> DataFrame:
    """Return employee-application pairs with both acting and checking privileges, and the levels held."""
    level = F.col("level")
    relevant_entitlements = snapshot.entitlements.withColumn(
        "level", privilege_level()
    ).filter(level.isin(*acting_levels, *checking_levels))
    return (
        lookup(snapshot.assignments, relevant_entitlements, "entitlement_id")
        .groupBy("employee_id", "app_id")
        .agg(
            collect_sorted_set(F.when(level.isin(*acting_levels), level)).alias(
                "acting_levels"
            ),
            collect_sorted_set(F.when(level.isin(*checking_levels), level)).alias(
                "checking_levels"
            ),
        )
        .filter((F.size("acting_levels") > 0) & (F.size("checking_levels") > 0))
    )


def conflicting_access(snapshot: Snapshot, rules: DataFrame) -> DataFrame:
    """Return rule violations per employee, with the entitlement ids held on each side of the rule.

    A rule that applies within every application is reported once per `within_app_id`, which is null for
    other rules. A violation requires two distinct entitlements, even if both sides name the same level.
    Duplicate rules, including those with swapped sides, are reported once under the lowest rule id.
    """
    levels = snapshot.entitlements.select(
        "entitlement_id", "app_id", privilege_level().alias("level")
    )
    rule_sides = _deduplicate_rules(rules).select(
        "rule_id", "within_each", F.posexplode("sides").alias("side", "target")
    )
    # Each entitlement has two join keys: its level with its own app_id, and with a null app_id (any application).
    join_keys = (
        F.struct(app.alias("app_id"), "level")
        for app in (F.col("app_id"), F.lit(None).cast("bigint"))
    )
    rule_entitlements = lookup(
        levels.withColumn("target", F.explode(F.array(*join_keys))),
        materialize(rule_sides),
        "target",
    ).select(
        "entitlement_id",
        "rule_id",
        "side",
        F.when(F.col("within_each"), F.col("app_id")).alias("within_app_id"),
    )
    ids_col = "entitlement_ids"
    other_ids_col = "other_entitlement_ids"
    return (
        lookup(snapshot.assignments, materialize(rule_entitlements), "entitlement_id")
        .groupBy("employee_id", "rule_id", "within_app_id")
        .agg(
            collect_sorted_set(
                F.when(F.col("side") == 0, F.col("entitlement_id"))
            ).alias(ids_col),
            collect_sorted_set(
                F.when(F.col("side") == 1, F.col("entitlement_id"))
            ).alias(other_ids_col),
        )
        .withColumns(
            {
                ids_col: _exclude_self_match(ids_col, other_ids_col),
                other_ids_col: _exclude_self_match(other_ids_col, ids_col),
            }
        )
        .filter((F.size(ids_col) > 0) & (F.size(other_ids_col) > 0))
    )


def decision_scorecard(
    snapshot: Snapshot, decisions: DataFrame, policy: Policy
) -> DataFrame:
    """Summarize final decisions per `reviewer_id`, including the share of flagged assignments they kept.

    A share near 1 over many flagged assignments suggests that access was approved without proper review.
    """
    flagged = build_revocation_worklist(snapshot, policy).select(
        *ASSIGNMENT_KEY, F.lit(True).alias("is_flagged")
    )
    is_kept = F.col("decision") == KEEP
    return (
        get_final_decisions(decisions)
        .join(flagged, ASSIGNMENT_KEY, "left")
        .groupBy("reviewer_id")
        .agg(
            F.count("*").alias("decisions"),
            F.count_if(is_kept).alias("kept"),
            F.count("is_flagged").alias("flagged"),
            F.count_if(is_kept & F.col("is_flagged")).alias("flagged_kept"),
        )
        .withColumn("flagged_kept_share", F.try_divide("flagged_kept", "flagged"))
    )


def _exclude_self_match(ids_col: str, other_ids_col: str) -> Column:
    """Remove an id from `ids_col` if it is the only id in `other_ids_col`, as it cannot conflict with itself."""
    return F.when(
        F.size(other_ids_col) == 1, F.array_except(ids_col, other_ids_col)
    ).otherwise(F.col(ids_col))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules, returning each with its two (application, level) `sides` and a `within_each` flag."""
    other_app = F.coalesce("other_app_id", "app_id")
    sides = F.array(
        F.struct("app_id", "level"),
        F.struct(other_app.alias("app_id"), F.col("other_level").alias("level")),
    )
    rule = F.struct(
        "rule_id", sides.alias("sides"), other_app.isNull().alias("within_each")
    )
    return (
        rules.groupBy(F.sort_array(sides))
        .agg(F.min(rule).alias("rule"))
        .select("rule.*")
    )
