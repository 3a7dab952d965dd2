"""Entitlement recommendations based on the access held by an employee's peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.operators.models.evaluation import HOLDOUT_MODULUS, is_held_out
from grantlens.operators.roles.profiles import (
    DEPARTMENT_KEY,
    PEER_GROUP_KEY,
    get_employee_entitlements,
    aggregate_profiles,
)
from grantlens.operators.roles.variants import count_holders_by_layer
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot

# Prior weight, in employees, used to shrink a group's shares towards those of its parent layer.
_PRIOR_EMPLOYEES = 10


def build_holdout_profiles(snapshot: Snapshot) -> DataFrame:
    """Build active profiles with entitlement ids in `names`, moving one to `hidden` for held-out employees."""
    profile_size = F.size("names")
    hidden_index = F.pmod(
        F.expr(f"employee_id div {HOLDOUT_MODULUS}"), profile_size
    ).cast("int")
    hidden_id = F.when(is_held_out() & (profile_size > 1), F.get("names", hidden_index))
    profiles = aggregate_profiles(
        get_employee_entitlements(snapshot), names=F.col("entitlement_id")
    ).filter(profile_size > 0)
    visible_ids = F.array_except("names", F.array("hidden"))
    return materialize(
        profiles.withColumn("hidden", hidden_id).withColumn("names", visible_ids)
    )


def recommend(profiles: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` entitlements that each employee does not hold, ranked by descending score.

    The score is the share of peers with the same department and title who hold the entitlement,
    shrunk towards the department's share, which is in turn shrunk towards the company's. Taking the
    first ``size(names) + top_k`` entries of each layer's ranking is enough to find the exact top k.
    """
    rankings = materialize(_rank_entitlements_by_group(profiles))
    employees = profiles.select(
        "employee_id", *PEER_GROUP_KEY, "names", F.lit(1.0).alias("scale")
    )
    layers = {
        "by_title": PEER_GROUP_KEY,
        "by_department": DEPARTMENT_KEY,
        "by_company": [],
    }
    top_entries = F.slice("ranking", 1, F.size("names") + top_k)
    for layer, group_key in layers.items():
        employees = (
            lookup(
                employees.withColumn("scope", _build_group_path(group_key)),
                rankings,
                "scope",
            )
            .withColumn(layer, _scale_scores(top_entries))
            .withColumn("scale", F.col("scale") * F.col("deference"))
            .drop("ranking", "deference")
        )
    candidates = F.sort_array(F.concat(*layers), asc=False)
    recommended_ids = F.slice(
        F.array_except("offers.entitlement_id", "names"), 1, top_k
    )
    candidate_position = F.array_position(
        "offers.entitlement_id", F.col("entitlement_id")
    ).cast("int")
    return (
        employees.select("employee_id", "names", candidates.alias("offers"))
        .select("*", F.posexplode(recommended_ids).alias("index", "entitlement_id"))
        .select(
            "employee_id",
            (F.col("index") + 1).alias("position"),
            "entitlement_id",
            F.element_at("offers", candidate_position)["score"].alias("score"),
        )
    )


def evaluate_recommendations(
    profiles: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return one row with the hit rate: the share of hidden entitlements recommended to their holders."""
    hidden_assignments = profiles.select(
        "employee_id", F.col("hidden").alias("entitlement_id")
    ).dropna()
    return hidden_assignments.join(recommendations, ASSIGNMENT_KEY, "left").agg(
        F.count("*").alias("hidden"),
        F.count("position").alias("found"),
        F.try_divide(F.count("position"), F.count("*")).alias("found_share"),
    )


def _rank_entitlements_by_group(profiles: DataFrame) -> DataFrame:
    """Return each group's entitlement `ranking` and the shrinkage weight of its parent layer (`deference`)."""
    smoothed_headcount = F.col("headcount") + _PRIOR_EMPLOYEES
    share = F.col("holders") / F.col("headcount")
    scores = count_holders_by_layer(profiles).withColumns(
        {"scope": _build_group_path(PEER_GROUP_KEY), "score": share}
    )
    for depth in (1, 2):
        parent_window = Window.partitionBy(
            "entitlement_name", *PEER_GROUP_KEY[: depth - 1]
        )
        parent_score = F.max(F.when(F.size("scope") == depth - 1, F.col("score"))).over(
            parent_window
        )
        smoothed_score = (
            F.col("holders") + _PRIOR_EMPLOYEES * parent_score
        ) / smoothed_headcount
        scores = scores.withColumn(
            "score",
            F.when(F.size("scope") == depth, smoothed_score).otherwise(F.col("score")),
        )
    entry = F.struct("score", F.col("entitlement_name").alias("entitlement_id"))
    return scores.groupBy(
        "scope", (_PRIOR_EMPLOYEES / smoothed_headcount).alias("deference")
    ).agg(F.sort_array(F.collect_list(entry), asc=False).alias("ranking"))


def _build_group_path(group_key: list[str]) -> Column:
    """Build a group's hierarchy path: ``[]`` for the company, ``[department]`` or ``[department, title]``."""
    return F.array_compact(F.array(*group_key).cast("array<string>"))


def _scale_scores(entries: Column) -> Column:
    return F.transform(
        entries, lambda entry: entry.withField("score", entry["score"] * F.col("scale"))
    )
