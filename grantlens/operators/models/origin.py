"""Department classification from entitlements, used to infer a mover's previous department."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.operators.detail import get_employees_by_status
from grantlens.operators.models.evaluation import is_held_out
from grantlens.policy import ACTIVE, MOVER
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot

# Entitlement counts are sparse, so the usual Laplace smoothing of 1.0 would dominate in small departments.
_SMOOTHING = 0.05
_MIN_LOG_ODDS = -(2**62)


def predict_mover_origins(snapshot: Snapshot) -> DataFrame:
    """Predict each current employee's department and, for movers, the most likely other department.

    A naive Bayes model is trained on the entitlement ids of active employees outside the holdout set.
    It is a count table joined to the assignments, so it scales to any number of ids. Candidates are
    the departments that share an id with the employee, with the largest departments as a fallback.
    """
    is_mover = F.col("status") == MOVER
    current_employees = get_employees_by_status(snapshot, ACTIVE, MOVER).select(
        "employee_id", "status", "department"
    )
    current_employees = current_employees.withColumn(
        "held_out", is_mover | is_held_out()
    )
    assignments = materialize(
        lookup(
            snapshot.assignments.select(*ASSIGNMENT_KEY),
            current_employees,
            "employee_id",
        )
    )
    holders = materialize(assignments.drop("entitlement_id").distinct())
    log_odds = _compute_department_log_odds(
        assignments, holders.filter(~F.col("held_out"))
    )
    other_departments = F.filter(
        "odds", lambda entry: entry["candidate"] != F.col("department")
    )
    return holders.join(log_odds, "employee_id").select(
        "employee_id",
        "status",
        "department",
        "held_out",
        F.array_max("odds")["candidate"].alias("predicted_department"),
        F.when(is_mover, F.array_max(other_departments)["candidate"]).alias(
            "likely_origin"
        ),
    )


def evaluate_origin_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the department prediction accuracy for held-out active employees."""
    is_correct = F.col("predicted_department").eqNullSafe(F.col("department"))
    return predictions.filter(F.col("held_out") & (F.col("status") == ACTIVE)).agg(
        F.count("*").alias("held_out_employees"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _compute_department_log_odds(
    assignments: DataFrame, training_employees: DataFrame
) -> DataFrame:
    """Return each employee's candidate departments and their log odds in an `odds` array."""
    candidate = F.col("department").alias("candidate")
    counts = materialize(
        assignments.filter(~F.col("held_out"))
        .groupBy("entitlement_id", candidate)
        .count()
    )
    gain = _fixed_point_log(1 + F.col("count") / _SMOOTHING).alias("gain")
    entitlement_gains = materialize(
        counts.groupBy("entitlement_id").agg(
            F.collect_list(F.struct("candidate", gain)).alias("gains")
        )
    )
    unseen_log_prob = _fixed_point_log(
        _SMOOTHING / (F.sum("count") + _SMOOTHING * entitlement_gains.count())
    ).alias("unseen")
    log_priors = training_employees.groupBy(candidate).agg(
        _fixed_point_log(F.count("*")).alias("prior")
    )
    departments = materialize(
        counts.groupBy("candidate").agg(unseen_log_prob).join(log_priors, "candidate")
    )
    largest_departments = departments.orderBy(F.desc("prior"), "candidate").limit(2)
    fallback = largest_departments.agg(
        F.collect_list(
            F.struct((F.col("prior") + _MIN_LOG_ODDS).alias("log_odds"), "candidate")
        )
    )

    # A sentinel entry with a null candidate counts the employee's entitlement ids seen in training.
    sentinel = F.struct(
        F.lit(None).alias("candidate"),
        F.col("gains").isNotNull().cast("bigint").alias("gain"),
    )
    total_gains = (
        lookup(
            assignments.select(*ASSIGNMENT_KEY),
            entitlement_gains,
            "entitlement_id",
            "left",
        )
        .select(
            "employee_id",
            F.inline(F.concat(F.coalesce("gains", F.array()), F.array(sentinel))),
        )
        .groupBy("employee_id", "candidate")
        .agg(F.sum("gain").alias("gain"))
    )
    known_id_count = F.max(F.when(F.col("candidate").isNull(), F.col("gain"))).over(
        Window.partitionBy("employee_id")
    )
    scored_candidates = lookup(
        total_gains, departments, "candidate", "left", costly=True
    ).withColumn(
        "log_odds", F.col("prior") + known_id_count * F.col("unseen") + F.col("gain")
    )
    entries = F.collect_list(
        F.when(F.col("candidate").isNotNull(), F.struct("log_odds", "candidate"))
    )
    log_odds = scored_candidates.groupBy("employee_id").agg(entries.alias("odds"))
    return log_odds.withColumn("odds", F.concat("odds", fallback.scalar()))


def _fixed_point_log(value: Column) -> Column:
    """Return the log as an integer scaled by 1e6, so that sums are deterministic regardless of row order."""
    return F.round(F.log(value) * 1e6).cast("bigint")
