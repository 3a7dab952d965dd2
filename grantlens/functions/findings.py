"""Shared audit rules, defined as expressions over the access detail columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlens.policy import LEAVER, MOVER, Policy


def is_leaver() -> Column:
    """Check whether the employee has left, based on status only. The leave date is ignored."""
    return F.col("employee_status") == LEAVER


def is_dormant(policy: Policy) -> Column:
    """Check whether access was last used on or before the dormancy cutoff. Null, not true, if never used.

    Comparing the raw column to a literal allows predicate pushdown to skip Parquet row groups of recent usage.
    """
    return F.col("last_used_date") <= F.lit(policy.dormant_cutoff)


def is_cross_department(policy: Policy) -> Column:
    """Check whether the application is owned by neither the employee's department nor an exempt one."""
    owner = F.col("owner_department")
    return (owner != F.col("department")) & ~owner.isin(*policy.exempt_owners)


def is_privilege_creep(policy: Policy) -> Column:
    """Check whether the employee has changed departments and the access is cross-department."""
    return (F.col("employee_status") == MOVER) & is_cross_department(policy)


def finding_rules(policy: Policy) -> dict[str, Column]:
    """Return the condition for each finding, keyed by name. An assignment can match two at once."""
    return {
        "leaver": is_leaver(),
        "dormant": is_dormant(policy),
        "mover": is_privilege_creep(policy),
    }


def privilege_level() -> Column:
    """Extract the level from an ``<application> - <level>`` entitlement name, falling back to the full name."""
    return F.substring_index("entitlement_name", " - ", -1)
