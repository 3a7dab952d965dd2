"""Approximate quantiles and stratified samples of assignments by department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.ranking import get_top_n_per_group
from grantlens.functions.dates import days_between
from grantlens.operators.detail import with_assignment_count
from grantlens.policy import Policy
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot

_QUANTILES = {"p50": 0.50, "p90": 0.90, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / _ACCURACY.
_ACCURACY = 2000


def compute_inactivity_quantiles(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Compute approximate quantiles of days since last use per department, using a mergeable sketch."""
    days_inactive = days_between("last_used_date", F.lit(policy.as_of))
    department_stats = (
        _get_assignments_with_department(snapshot)
        .filter(F.col("last_used_date").isNotNull())
        .groupBy("department")
        .agg(
            F.count("*").alias("assignments"),
            F.percentile_approx(
                days_inactive, list(_QUANTILES.values()), _ACCURACY
            ).alias("ages"),
        )
    )
    quantiles = (
        F.col("ages")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return department_stats.select("department", "assignments", *quantiles)


def draw_audit_sample(
    snapshot: Snapshot, rows_per_department: int, seed: int
) -> DataFrame:
    """Draw a simple random sample per department; `weight` is the number of rows each sampled row represents.

    Assignments are ranked by a seeded hash of their key, so the sample is reproducible regardless of
    input order or partitioning.
    """
    population = _get_assignments_with_department(snapshot).select(
        *ASSIGNMENT_KEY, "department"
    )
    key_hash = F.xxhash64(F.lit(seed), *ASSIGNMENT_KEY)
    sample = get_top_n_per_group(
        population, ["department"], [key_hash, *ASSIGNMENT_KEY], rows_per_department
    )
    population_size = F.sum("assignments")
    weight = F.greatest(population_size / rows_per_department, F.lit(1.0)).alias(
        "weight"
    )
    weights = (
        with_assignment_count(snapshot.employees, snapshot)
        .groupBy("department")
        .agg(weight)
    )
    return sample.join(weights, "department").select(
        *ASSIGNMENT_KEY, "department", "weight"
    )


def _get_assignments_with_department(snapshot: Snapshot) -> DataFrame:
    departments = snapshot.employees.select("employee_id", "department")
    return lookup(snapshot.assignments, departments, "employee_id")
