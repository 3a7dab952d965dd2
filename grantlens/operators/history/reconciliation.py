"""Reconcile access changes and review decisions against actual access and usage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.ordered import OrderedScan
from grantlens.distributed.ranking import get_last_per_key
from grantlens.distributed.staging import materialize
from grantlens.functions.conditions import is_true
from grantlens.operators.history.timeline import CHANGE_ORDER, filter_before_day
from grantlens.policy import KEEP, REVOKE, SUCCESS
from grantlens.sources.schemas import ASSIGNMENT_KEY


def access_reconciliation(
    timeline: DataFrame, extract: DataFrame, extract_date: date
) -> DataFrame:
    """Return assignment mismatches between the timeline and an extract taken at the start of `extract_date`."""
    prior_changes = filter_before_day(timeline, extract_date)
    changes = prior_changes.select(
        *ASSIGNMENT_KEY, F.struct(*CHANGE_ORDER, "is_grant").alias("last_order")
    )
    comparison = (
        union_by_name([changes, _get_extracted_pairs(extract)])
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.max("last_order").alias("last_order"),
            is_true(F.bool_or("found")).alias("found"),
        )
    )
    is_granted = F.col("last_order.is_grant")
    mismatch_type = (
        F.when(is_granted, "missing")
        .when(~is_granted, "revoke_failed")
        .otherwise("unapproved")
    )
    return comparison.filter(is_true(is_granted) != F.col("found")).select(
        *ASSIGNMENT_KEY, mismatch_type.alias("problem"), "last_order.change_id"
    )


def get_final_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest valid keep or revoke decision for each assignment key."""
    valid_decisions = decisions.dropna(subset=[*ASSIGNMENT_KEY, "decided_at"]).filter(
        F.col("decision").isin(KEEP, REVOKE)
    )
    order_by = ["decided_at", "review_id"]
    return get_last_per_key(
        valid_decisions.select(*ASSIGNMENT_KEY, *order_by, "decision", "reviewer_id"),
        ASSIGNMENT_KEY,
        order_by,
    )


def review_follow_up(
    decisions: DataFrame, changes: DataFrame, extract: DataFrame
) -> DataFrame:
    """Report when access rejected in a review was revoked and whether it is still present in the extract."""
    rejected = materialize(
        get_final_decisions(decisions).filter(F.col("decision") == REVOKE)
    )
    revokes = changes.filter(~F.col("is_grant")).select(*ASSIGNMENT_KEY, "changed_at")
    evidence = union_by_name([revokes, _get_extracted_pairs(extract).distinct()])
    revoked_at = F.when(F.col("changed_at") >= F.col("decided_at"), F.col("changed_at"))
    return (
        union_by_name(
            [rejected, lookup(evidence, rejected, ASSIGNMENT_KEY, costly=True)]
        )
        .groupBy(*ASSIGNMENT_KEY, "review_id", "decided_at")
        .agg(
            F.min(revoked_at).alias("revoked_at"),
            is_true(F.bool_or("found")).alias("still_present"),
        )
    )


def usage_without_access(timeline: DataFrame, events: DataFrame) -> DataFrame:
    """Return successful usage events for access not held at event time, with the preceding revoke time, if any.

    An anti join first removes events for continuously held assignments, which are the majority. The rest
    are interleaved with their key's changes in an ordered scan, which avoids a many-to-many join.
    """
    always_held = (
        timeline.groupBy(*ASSIGNMENT_KEY)
        .agg(
            (F.bool_and("is_grant") & F.bool_or(F.col("change_id").isNull())).alias(
                "always"
            )
        )
        .filter("always")
    )
    usage_events = (
        events.filter(F.col("outcome") == SUCCESS)
        .select("event_id", *ASSIGNMENT_KEY, "event_time")
        .dropna()
    )
    candidates = materialize(
        lookup(usage_events, always_held, ASSIGNMENT_KEY, "anti").distinct()
    )
    changes = lookup(
        timeline, candidates.select(*ASSIGNMENT_KEY).distinct(), ASSIGNMENT_KEY, "semi"
    )
    change = F.struct(*CHANGE_ORDER, "is_grant").alias("change")
    combined = union_by_name(
        [
            candidates,
            changes.select(
                *ASSIGNMENT_KEY, F.col("changed_at").alias("event_time"), change
            ),
        ]
    )
    # Changes have a null event_id, so they sort before usage events with the same timestamp.
    scan = OrderedScan(ASSIGNMENT_KEY, ["event_time", "event_id", "change"])
    with_last_change = scan.max_before(
        scan.cut(materialize(combined)), F.col("change"), "deciding"
    )
    return with_last_change.filter(
        F.col("event_id").isNotNull() & ~is_true(F.col("deciding.is_grant"))
    ).select(
        "event_id",
        *ASSIGNMENT_KEY,
        "event_time",
        F.col("deciding.changed_at").alias("revoked_at")
    )


def _get_extracted_pairs(extract: DataFrame) -> DataFrame:
    return extract.select(*ASSIGNMENT_KEY, F.lit(True).alias("found")).dropna()
