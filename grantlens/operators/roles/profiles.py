"""Access profiles: for each employee, the set of entitlement names that they hold.

Roles are defined by entitlement name, so entitlements that share a name are deduplicated. Building
the profiles is the only shuffle of the assignments that role mining needs. Later steps either scan
the profiles or pre-aggregate before shuffling. Profile size is bounded by the catalogue size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.functions.sets import explode_with_null_row, collect_sorted_set
from grantlens.functions.shares import meets_min_share
from grantlens.operators.detail import get_employees_by_status
from grantlens.policy import ACTIVE
from grantlens.sources.snapshot import Snapshot

DEPARTMENT_KEY = ["department"]
PEER_GROUP_KEY = ["department", "job_title"]


def get_employee_entitlements(snapshot: Snapshot, status: str = ACTIVE) -> DataFrame:
    """Join employees with the given status to their entitlements, ignoring unknown entitlement ids.

    An employee without entitlements keeps one null-padded row, so they still count towards headcount.
    """
    employees = get_employees_by_status(snapshot, status).select(
        "employee_id", *PEER_GROUP_KEY
    )
    # Drop unknown ids first, so the rows shuffled per employee are bounded by the catalogue size.
    valid_assignments = lookup(
        snapshot.assignments, snapshot.entitlements, "entitlement_id", "semi"
    )
    # A sort-merge join leaves the rows partitioned by employee; names are joined after its shuffle.
    employee_assignments = employees.hint("merge").join(
        valid_assignments, "employee_id", "left"
    )
    return lookup(employee_assignments, snapshot.entitlements, "entitlement_id", "left")


def aggregate_profiles(
    employee_entitlements: DataFrame, **extra_sets: Column
) -> DataFrame:
    """Aggregate to one row per employee, collecting `names` and any extra columns as sorted sets."""
    set_columns = {"names": F.col("entitlement_name"), **extra_sets}
    return employee_entitlements.groupBy("employee_id", *PEER_GROUP_KEY).agg(
        *(
            collect_sorted_set(column).alias(name)
            for name, column in set_columns.items()
        )
    )


def build_active_profiles(snapshot: Snapshot) -> DataFrame:
    """Return each active employee's department, job title and `names`, which may be empty."""
    return aggregate_profiles(get_employee_entitlements(snapshot))


def deduplicate_profiles(
    profiles: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return distinct profiles with an `employees` count and the minimum employee id as `profile_id`."""
    return profiles.groupBy(*group_cols, "names").agg(
        F.min("employee_id").alias("profile_id"), F.count("*").alias("employees")
    )


def count_holders_and_employees(
    profiles: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count `holders` per group and entitlement name. The row with a null name holds the headcount.

    Profiles are weighted by the `employees` column if it is present.
    """
    weight = F.col("employees") if "employees" in profiles.columns else F.lit(1)
    name = explode_with_null_row("names")
    return (
        profiles.select(
            *group_cols, weight.alias("holders"), name.alias("entitlement_name")
        )
        .groupBy(*group_cols, "entitlement_name")
        .agg(F.sum("holders").alias("holders"))
    )


def with_headcount(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's `headcount` to its holder counts, which have one row per entitlement name."""
    headcount = F.max(F.when(F.col("entitlement_name").isNull(), F.col("holders")))
    return counts.withColumn(
        "headcount", headcount.over(Window.partitionBy(*group_cols))
    )


def count_holders_by_group(profiles: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the `holders` of each entitlement name held in a group, with the group's `headcount`."""
    counts = with_headcount(
        count_holders_and_employees(profiles, group_cols), group_cols
    )
    return counts.filter(F.col("entitlement_name").isNotNull())


def meets_role_threshold(threshold: float) -> Column:
    """Check whether a large enough share of a group holds an entitlement to include it in the role."""
    return meets_min_share("holders", "headcount", threshold)


def build_group_roles(
    profiles: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Return each group's `headcount` and `role`: the sorted entitlement names that meet the threshold."""
    role = collect_sorted_set(
        F.when(meets_role_threshold(threshold), F.col("entitlement_name"))
    )
    counts = with_headcount(
        count_holders_and_employees(profiles, group_cols), group_cols
    )
    return counts.groupBy(*group_cols, "headcount").agg(role.alias("role"))
