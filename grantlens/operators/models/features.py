"""Feature engineering for the models, using only snapshot data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.functions.findings import (
    finding_rules,
    is_cross_department,
    privilege_level,
)
from grantlens.operators.detail import select_holders, with_catalogue
from grantlens.policy import MOVER, RETIRED, Policy
from grantlens.sources.snapshot import Snapshot


def build_assignment_features(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Return one row per assignment with its key and double-typed features, filling nulls with 0.

    No feature encodes a specific department or entitlement, so a model can be applied to a later
    snapshot in which those have changed.
    """
    log_idle_days = _log_days_since("last_used_date", policy)
    headcounts = snapshot.employees.groupBy("department").agg(
        F.count("*").alias("headcount")
    )
    share = F.col("holders") / F.col("headcount")
    employees = select_holders(snapshot).select(
        "employee_id", "department", "employee_status"
    )
    assignments = materialize(
        lookup(snapshot.assignments, employees, "employee_id", "left")
    )
    department_features = materialize(
        assignments.groupBy("department", "entitlement_id")
        .agg(
            F.count("*").alias("holders"),
            F.avg(log_idle_days).alias("colleagues_idleness"),
        )
        .join(headcounts, "department")
        .withColumns({"department_share": share, "rarity": -F.log(share)})
        .drop("holders", "headcount")
    )
    employee_features = assignments.groupBy("employee_id").agg(
        F.log(F.count("*")).alias("holder_breadth"),
        F.avg(log_idle_days).alias("holder_idleness"),
    )
    row_features = (
        feature.cast("double").alias(name)
        for name, feature in _build_row_features(policy).items()
    )
    columns = [
        *employee_features.columns,
        "entitlement_id",
        "department",
        *row_features,
    ]
    enriched = with_catalogue(
        lookup(assignments, employee_features, "employee_id"), snapshot, "left"
    ).select(*columns)
    return (
        lookup(enriched, department_features, ["department", "entitlement_id"], "left")
        .drop("department")
        .fillna(0.0)
    )


def _log_days_since(date_column: str, policy: Policy) -> Column:
    """Return log1p of the days elapsed at `policy.as_of`: null for a null date, 0 for a future date."""
    days = F.datediff(F.lit(policy.as_of), date_column)
    return F.log1p((days + F.abs(days)) / 2)


def _build_row_features(policy: Policy) -> dict[str, Column]:
    log_idle_days = _log_days_since("last_used_date", policy)
    return {
        **{f"{name}_finding": rule for name, rule in finding_rules(policy).items()},
        "holder_moved": F.col("employee_status") == MOVER,
        "holder_unknown": F.col("employee_status").isNull(),
        "uncatalogued": F.col("app_status").isNull(),
        "retired_application": F.col("app_status") == RETIRED,
        "foreign_application": is_cross_department(policy),
        "own_application": F.col("owner_department") == F.col("department"),
        "administrator": F.lower(privilege_level()).startswith("admin"),
        "never_used": F.col("last_used_date").isNull(),
        "idleness": log_idle_days,
        # Quadratic term centred on one month of inactivity, which is about 3.5 in log days.
        "idleness_curve": (log_idle_days - 3.5) ** 2,
        "grant_age": _log_days_since("granted_date", policy),
    }
