"""Classifiers of assignments: which would be revoked in a review, and which will be used."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import union_by_name
from grantlens.distributed.staging import materialize
from grantlens.functions.dates import utc_midnight
from grantlens.operators.history.reconciliation import get_final_decisions
from grantlens.operators.models.evaluation import is_held_out
from grantlens.operators.models.features import build_assignment_features
from grantlens.policy import REVOKE, SUCCESS, Policy
from grantlens.sources.schemas import ASSIGNMENT_KEY
from grantlens.sources.snapshot import Snapshot


def build_unlabelled_examples(snapshot: Snapshot, policy: Policy) -> DataFrame:
    """Every assignment with its `features` as one array."""
    described = build_assignment_features(snapshot, policy)
    features = sorted(set(described.columns) - set(ASSIGNMENT_KEY))
    return described.select(*ASSIGNMENT_KEY, F.array(*features).alias("features"))


def build_revocation_examples(
    snapshot: Snapshot, decisions: DataFrame, policy: Policy
) -> DataFrame:
    """Assignments labelled 1 if the final decision was to revoke, 0 to keep, and null without one."""
    label = (F.col("decision") == REVOKE).cast("int").alias("label")
    labels = get_final_decisions(decisions).select(*ASSIGNMENT_KEY, label)
    return _add_holdout_flag(
        build_unlabelled_examples(snapshot, policy).join(labels, ASSIGNMENT_KEY, "left")
    )


def build_future_use_examples(
    snapshot: Snapshot, events: DataFrame, policy: Policy, until: date
) -> DataFrame:
    """Assignments labelled 1 if used from the day of the review up to the start of `until`."""
    at = F.col("event_time")
    in_period = (at >= utc_midnight(policy.as_of)) & (at < utc_midnight(until))
    uses = events.filter((F.col("outcome") == SUCCESS) & in_period)
    labels = uses.select(*ASSIGNMENT_KEY, F.lit(1).alias("label")).distinct()
    return _add_holdout_flag(
        build_unlabelled_examples(snapshot, policy)
        .join(labels, ASSIGNMENT_KEY, "left")
        .fillna({"label": 0})
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the labelled examples that are not held out.

    A prior of one blank example for each label keeps the model defined when the labels are all
    alike or there are none yet.
    """
    width = examples.select(F.size("features")).first() or [1]
    blank = F.array_repeat(F.lit(0.0), width[0]).alias("features")
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), blank
    )
    training = examples.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    vectors = union_by_name([training, prior]).select(
        "label", array_to_vector("features").alias("features")
    )
    return LogisticRegression(regParam=0.002, tol=1e-4).fit(vectors)


def score(
    model: LogisticRegressionModel, examples: DataFrame, probability: str
) -> DataFrame:
    """Replace each example's features with the model's probability of label 1.

    Written out as an expression, scoring stays in generated code and builds no vector per row.
    """
    features = F.col("features")
    terms = (
        features[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return examples.withColumn(probability, 1 / (1 + F.exp(-log_odds))).drop("features")


def _add_holdout_flag(labelled: DataFrame) -> DataFrame:
    return materialize(labelled.withColumn("held_out", is_held_out()))
