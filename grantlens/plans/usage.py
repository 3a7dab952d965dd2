"""Jobs that aggregate the usage log."""

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators.usage import sketches
from grantlens.sources.releases import publish_dataset
from grantlens.sources.schemas import USAGE_EVENTS
from grantlens.sources.snapshot import read_snapshot
from grantlens.sources.tables import read_table


def approx_application_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily user sketches per application and estimate distinct users by month and overall.

    `sketches.estimate_users_between` can query any other date range using only the stored sketches.
    """
    events_df = read_table(spark, input_dir, USAGE_EVENTS)
    daily_sketches_df = sketches.build_daily_user_sketches(
        events_df, read_snapshot(spark, input_dir)
    )
    return sketches.estimate_users_by_month(
        publish_dataset("daily_users", daily_sketches_df, output_dir)
    )


def approx_heavy_access(
    spark: SparkSession, input_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter employee-entitlement pairs, such as automation that a revocation would break."""
    return sketches.find_heavy_hitters(
        read_table(spark, input_dir, USAGE_EVENTS), min_share
    )


def approx_application_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find applications with high user overlap as candidates for consolidation."""
    events_df = read_table(spark, input_dir, USAGE_EVENTS)
    return sketches.estimate_application_overlap(
        events_df, read_snapshot(spark, input_dir)
    )
