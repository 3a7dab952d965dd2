"""Jobs that train a model, publish its results and report `quality` metrics on held-out employees."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from grantlens.distributed.staging import materialize
from grantlens.operators.models import (
    anomalies,
    assignments,
    clusters,
    origin,
    recommendations,
)
from grantlens.operators.models.evaluation import evaluate_classifier
from grantlens.policy import NEXT_REVIEW_POLICY, CURRENT_REVIEW_POLICY, Policy
from grantlens.sources.releases import publish
from grantlens.sources.schemas import REVIEW_DECISIONS, USAGE_EVENTS
from grantlens.sources.snapshot import read_snapshot
from grantlens.sources.tables import find_dataset, read_table

_log = logging.getLogger(__name__)


def revocation_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = CURRENT_REVIEW_POLICY,
) -> DataFrame:
    """Train a model on past decisions to predict revocations and prioritise assignments for the next review."""
    decisions = read_table(spark, input_dir, REVIEW_DECISIONS)
    examples = assignments.build_revocation_examples(
        read_snapshot(spark, input_dir), decisions, policy
    )
    return _train_and_publish(examples, "revoke_probability", output_dir)


def future_use_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = CURRENT_REVIEW_POLICY,
    until: date = NEXT_REVIEW_POLICY.as_of,
) -> DataFrame:
    """Train a model to predict which assignments will be used after a review, to avoid revoking them."""
    events = read_table(spark, input_dir, USAGE_EVENTS)
    examples = assignments.build_future_use_examples(
        read_snapshot(spark, input_dir), events, policy, until
    )
    return _train_and_publish(examples, "use_probability", output_dir)


def score_assignments(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    policy: Policy = NEXT_REVIEW_POLICY,
) -> DataFrame:
    """Score a later snapshot with the revocation or future use model stored in `model_dir`."""
    scores = find_dataset(spark, model_dir, "scores")
    if scores is None:
        raise FileNotFoundError(f"no model has been stored in {model_dir}")
    release_dir = scores.path.rpartition("/")[0]
    examples = assignments.build_unlabelled_examples(
        read_snapshot(spark, input_dir), policy
    )
    return assignments.score(
        LogisticRegressionModel.load(f"{release_dir}/model"), examples, "probability"
    )


def mover_origin_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model each department's access patterns and predict each mover's previous department."""
    origins = materialize(origin.predict_mover_origins(read_snapshot(spark, input_dir)))
    return _publish_with_metrics(
        "origins", origins, origin.evaluate_origin_predictions(origins), output_dir
    )


def entitlement_recommendations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Recommend the entitlements that each active employee is most likely missing.

    One entitlement per held-out employee is masked first, to measure the hit rate.
    """
    profiles = recommendations.build_holdout_profiles(read_snapshot(spark, input_dir))
    suggestions = materialize(recommendations.recommend(profiles, count))
    quality = recommendations.evaluate_recommendations(profiles, suggestions)
    return _publish_with_metrics("suggestions", suggestions, quality, output_dir)


def access_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: Policy = CURRENT_REVIEW_POLICY,
    max_clusters: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Cluster employees by access alone, and publish each cluster's members and role."""
    clustered = clusters.cluster_profiles(
        read_snapshot(spark, input_dir), max_clusters, seed
    )
    datasets = {
        "members": clusters.compute_centroid_distances(clustered),
        "roles": clusters.compute_cluster_roles(clustered, policy),
    }
    return publish(datasets, output_dir)["members"]


def access_anomaly_scores(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Compute an anomaly score for each employee's access and usage, with an explanation."""
    events = read_table(spark, input_dir, USAGE_EVENTS)
    return anomalies.compute_anomaly_scores(
        read_snapshot(spark, input_dir), events, policy
    )


def _train_and_publish(
    examples: DataFrame, probability_col: str, output_dir: str | None
) -> DataFrame:
    model = assignments.train(examples)
    scores = assignments.score(model, examples, probability_col)
    quality = evaluate_classifier(scores, probability_col)
    return _publish_with_metrics(
        "scores",
        scores,
        quality,
        output_dir,
        probability_col,
        before_release=lambda path: model.save(f"{path}/model"),
    )


def _publish_with_metrics(
    name: str,
    df: DataFrame,
    quality: DataFrame,
    output_dir: str | None,
    owner: str | None = None,
    before_release: Callable[[str], None] | None = None,
) -> DataFrame:
    published = publish(
        {name: df, "quality": quality},
        output_dir,
        owner=owner,
        before_release=before_release,
    )
    if _log.isEnabledFor(logging.INFO):
        _log.info("held-out quality: %s", published["quality"].first().asDict())
    return published[name]
