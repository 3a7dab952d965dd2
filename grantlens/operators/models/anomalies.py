"""Per-employee anomaly scoring based on access and usage signals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.functions.dates import to_utc_date
from grantlens.operators.detail import get_employees_by_status
from grantlens.operators.models.features import build_assignment_features
from grantlens.policy import DENIED, LEAVER, SUCCESS, Policy
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot

_EMPLOYEE_COLUMNS = ["employee_id", "department", "status"]
_HOURS_PER_WEEK = 168
# Pseudo-count added to rate denominators, so that small samples (e.g. 2 out of 2) do not look extreme.
_PRIOR_ROWS = 10
# Distributions are approximated by log-scale histograms with at most a few thousand bins.
_LEVELS_PER_LOG_UNIT = 200


def compute_anomaly_scores(
    snapshot: Snapshot, events: DataFrame, policy: Policy
) -> DataFrame:
    """Return each employee's `anomaly_score`, top contributing `main_signal` and per-signal surprisal.

    The baseline is each signal's empirical distribution over all employees. Surprisal is the negative
    log of the fraction of employees with an equal or higher value, as in ECOD (Li et al., 2022),
    which makes counts and rates comparable. The score is the L2 norm of the surprisals.
    """
    employee_signals = (
        snapshot.employees.select(*_EMPLOYEE_COLUMNS)
        .join(_compute_access_signals(snapshot, policy), "employee_id", "left")
        .join(_compute_usage_signals(snapshot, events), "employee_id", "left")
        .fillna(0)
    )
    signal_columns = [
        column for column in employee_signals.columns if column not in _EMPLOYEE_COLUMNS
    ]
    binned_signals = (
        materialize(employee_signals)
        .unpivot(_EMPLOYEE_COLUMNS, signal_columns, "signal", "value")
        .withColumn("level", F.floor(F.log1p("value") * _LEVELS_PER_LOG_UNIT))
    )
    signal_window = Window.partitionBy("signal")
    surprisal = F.log(
        F.sum("count").over(signal_window)
        / F.sum("count").over(signal_window.orderBy(F.desc("level")))
    )
    histogram = (
        binned_signals.groupBy("signal", "level")
        .count()
        .withColumn("surprise", surprisal)
    )
    top_signal = F.max(F.when(F.col("surprise") > 0, F.struct("surprise", "signal")))
    return (
        lookup(binned_signals, materialize(histogram), ["signal", "level"])
        .groupBy(*_EMPLOYEE_COLUMNS)
        .agg(
            F.sqrt(F.sum(F.col("surprise") ** 2)).alias("anomaly_score"),
            top_signal["signal"].alias("main_signal"),
            *(
                F.max(F.when(F.col("signal") == name, F.col("surprise"))).alias(name)
                for name in signal_columns
            ),
        )
    )


def _compute_access_signals(snapshot: Snapshot, policy: Policy) -> DataFrame:
    smoothed_count = F.count("*") + _PRIOR_ROWS
    return (
        build_assignment_features(snapshot, policy)
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("broad_access"),
            (F.sum("rarity") / smoothed_count).alias("rare_access"),
            F.sum(F.col("administrator") * F.col("rarity")).alias(
                "rare_administration"
            ),
            (
                F.sum(F.greatest("dormant_finding", "retired_application"))
                / smoothed_count
            ).alias("stale_access"),
        )
    )


def _compute_usage_signals(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    hour_of_week = F.pmod(
        F.floor(F.unix_seconds("event_time") / 3600), _HOURS_PER_WEEK
    ).alias("hour")
    columns = [
        "event_id",
        *ASSIGNMENT_KEY,
        "outcome",
        hour_of_week,
        to_utc_date("event_time").alias("day"),
    ]
    attempts = materialize(
        events.filter(F.col("employee_id").isNotNull()).select(*columns).distinct()
    )
    outcome_signals = _compute_outcome_signals(attempts, snapshot)
    temporal_signals = _compute_temporal_signals(attempts)
    return outcome_signals.join(temporal_signals, "employee_id", "left").join(
        _compute_leaver_signal(attempts, snapshot), "employee_id", "left"
    )


def _compute_leaver_signal(attempts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Count each leaver's successful attempts after their leave date (UTC). A null leave date gives 0."""
    leavers = get_employees_by_status(snapshot, LEAVER).select(
        "employee_id", "leave_date"
    )
    successes = lookup(
        attempts.filter(F.col("outcome") == SUCCESS), leavers, "employee_id"
    )
    return successes.groupBy("employee_id").agg(
        F.count_if(F.col("day") > F.col("leave_date")).alias("use_after_leaving")
    )


def _compute_outcome_signals(attempts: DataFrame, snapshot: Snapshot) -> DataFrame:
    outcome_counts = (
        attempts.groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("outcome") == SUCCESS).alias("successes"),
            F.count_if(F.col("outcome") == DENIED).alias("denials"),
        )
        .join(
            snapshot.assignments.select(*ASSIGNMENT_KEY, F.lit(True).alias("assigned")),
            ASSIGNMENT_KEY,
            "left",
        )
    )
    smoothed_count = F.sum("attempts") + _PRIOR_ROWS
    unassigned_successes = F.when(F.col("assigned").isNull(), F.col("successes"))
    return outcome_counts.groupBy("employee_id").agg(
        F.sum("successes").alias("heavy_use"),
        (F.sum("denials") / smoothed_count).alias("frequent_denials"),
        (F.sum(unassigned_successes) / smoothed_count).alias("unassigned_use"),
    )


def _compute_temporal_signals(attempts: DataFrame) -> DataFrame:
    """Measure off-peak activity, plus distinct active hours of the week to tell automation from night shifts."""
    hourly_counts = (
        attempts.dropna(subset="hour").groupBy("employee_id", "hour").count()
    )
    hourly_totals = hourly_counts.groupBy("hour").agg(F.sum("count").alias("total"))
    # Log ratio of peak volume to each hour's volume. The global window and broadcast cover at most 168 rows.
    off_peak_weight = F.log(
        F.max("total").over(Window.partitionBy()) / F.col("total")
    ).alias("quietness")
    smoothed_count = F.sum("count") + _PRIOR_ROWS
    return (
        hourly_counts.join(
            F.broadcast(hourly_totals.select("hour", off_peak_weight)), "hour"
        )
        .groupBy("employee_id")
        .agg(
            (F.sum(F.col("count") * F.col("quietness")) / smoothed_count).alias(
                "odd_hours"
            ),
            F.count("*").alias("never_pausing"),
        )
    )
