"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import sys
import tempfile
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from grantlens.distributed.files import Location

UNBOUNDED_SIZE = sys.maxsize

_COMPACT_PARTITION_BYTES = 1024 * 1024
_MAX_SIZE_ESTIMATE = 10**300


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="grantlens-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/scratch-{uuid4().hex}"
    Location(spark, path).create_temporary()
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and truncate its lineage, so that downstream steps reuse the result.

    A checkpoint preserves Spark's size estimate, and every join multiplies estimates. In iterative jobs
    the estimate would grow until planning stalls, so past a threshold it is reset by writing to Parquet.
    """
    if _get_optimized_plan(df).stats().sizeInBytes() > _MAX_SIZE_ESTIMATE:
        return materialize_as_parquet(df)
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which is compressed and allows column pruning downstream."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize `df` for repeated scans and coalesce it to only as many partitions as its size requires.

    Data that fits in a single partition can be aggregated or sorted without a shuffle.
    """
    materialized_df = materialize(df)
    return materialized_df.coalesce(
        1 + estimate_size_in_bytes(materialized_df) // _COMPACT_PARTITION_BYTES
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the storage size of `df` in bytes.

    If `df` derives from a single checkpoint, this is the size of the checkpoint files. Otherwise it is
    Spark's estimate from the input file sizes, which tends to be too high: it ignores filters and sizes
    a join as the product of its sides. Neither accounts for the fan-out of an explode, so plans that
    contain one report `UNBOUNDED_SIZE` until they are materialized.
    """
    plan = _get_optimized_plan(df)
    tree_pattern = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    if plan.containsPattern(tree_pattern.GENERATE()):
        return UNBOUNDED_SIZE
    leaves = plan.collectLeaves()
    source = leaves.head()
    if (
        leaves.size() == 1
        and source.nodeName() == "LogicalRDD"
        and source.rdd().isCheckpointed()
    ):
        return Location(df.sparkSession, source.rdd().getCheckpointFile().get()).size()
    return plan.stats().sizeInBytes()


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()
