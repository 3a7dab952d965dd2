"""Check that the distributed utilities match native Spark results and handle skewed keys."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from grantlens.distributed.components import connected_components
from grantlens.distributed.joins import lookup
from grantlens.distributed.ordered import OrderedScan
from grantlens.distributed.ranking import get_top_n_per_group
from grantlens.distributed.sizing import ROWS_PER_TASK_SETTING
from grantlens.distributed.skew import hot_keys
from grantlens.distributed.staging import (
    get_checkpoint_dir,
    estimate_size_in_bytes,
    materialize,
)
from tests.support import as_tuples, assert_same_rows, get_physical_plan

pytestmark = pytest.mark.side_by_side

ROWS = 60_000


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 101 > 0, F.col("id") % 5000
    )
    return spark.range(ROWS).withColumn("key", key)


def make_even_keys_df(spark):
    return spark.range(0, 5000, 2).select(
        F.col("id").alias("key"), (F.col("id") * 7).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_native_join(shuffling_spark, how):
    df = make_skewed_df(shuffling_spark)
    lookup_df = make_even_keys_df(shuffling_spark)
    assert_same_rows(
        lookup(df, lookup_df, "key", how), as_tuples(df.join(lookup_df, "key", how))
    )


def test_lookup_distributes_hot_key_across_partitions(shuffling_spark):
    joined_df = lookup(
        make_skewed_df(shuffling_spark),
        make_even_keys_df(shuffling_spark),
        "key",
        "left",
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.sum("value")
    )
    assert max(row.rows for row in partition_stats_df.collect()) < ROWS / 4
    assert "SortMergeJoin" in get_physical_plan(joined_df)


def test_uniform_keys_are_not_salted_in_large_dataset(spark):
    assert (
        hot_keys(spark.range(8_000_000).withColumn("key", F.col("id") % 1000), ["key"])
        == {}
    )


def test_salt_bucket_count_scales_with_frequency_for_all_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 251)
    *other_counts, max_count = sorted(
        hot_keys(session.range(9_000_000).withColumn("key", key), ["key"]).values()
    )
    assert len(other_counts) == 251 and max(other_counts) <= 8
    assert 600 < max_count < 700


def test_lookup_preserves_columns_of_any_name_and_type(shuffling_spark):
    extra_columns = {
        "_salt": F.lit(1),
        "_key_hash": F.lit(2),
        "a.b": F.create_map(F.lit(1), F.lit(2)),
    }
    df = make_skewed_df(shuffling_spark).withColumns(extra_columns)
    joined_df = lookup(df, make_even_keys_df(shuffling_spark), "key", "left")
    assert joined_df.columns == ["key", "id", *extra_columns, "value"]
    assert joined_df.filter("_salt = 1 AND _key_hash = 2").count() == ROWS


def test_size_estimate_accounts_for_explode(spark):
    exploded_df = materialize(spark.range(10)).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(1_000_000)))
    )
    assert estimate_size_in_bytes(exploded_df) > 10_000_000


def test_lookup_broadcasts_small_materialized_table(spark):
    lookup_df = materialize(
        make_even_keys_df(spark)
        .join(make_skewed_df(spark).select("key"), "key")
        .distinct()
    )
    assert 0 < estimate_size_in_bytes(lookup_df) < 1_000_000
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(make_skewed_df(spark), lookup_df, "key", "left")
    )


def test_ordered_scan_splits_hot_key_and_matches_window(shuffling_spark):
    df = make_skewed_df(shuffling_spark).dropna()
    value = F.when(F.col("id") % 7 == 0, F.hash("id"))
    scan = OrderedScan(["key"], ["id"])
    runs_df = scan.cut(df)
    assert (
        max(row["count"] for row in runs_df.groupBy("_run").count().collect())
        < ROWS / 4
    )

    scanned_df = scan.sum_before(
        scan.min_before(scan.max_before(runs_df, value, "a"), value, "b"), value, "c"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max, running_min, running_sum = (
        agg_fn(value).over(preceding_window) for agg_fn in (F.max, F.min, F.sum)
    )
    expected_df = df.select("id", running_max, running_min, F.zeroifnull(running_sum))
    assert_same_rows(scanned_df.select("id", "a", "b", "c"), as_tuples(expected_df))


def test_ordered_scan_partitions_hot_key_by_rows_per_task(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 2000)
    df = make_skewed_df(session).dropna()
    scan = OrderedScan(["key"], ["id"])
    scanned_df = scan.sum_before(scan.cut(df), F.lit(1), "earlier")
    assert (
        max(
            row["count"]
            for row in scanned_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 4000
    )

    expected_df = df.select(
        "id", F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    )
    assert_same_rows(scanned_df.select("id", "earlier"), as_tuples(expected_df))


def test_top_n_per_group_matches_row_number_window(spark):
    df = make_skewed_df(spark)
    order_by = [F.hash("id"), "id"]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    expected_df = df.withColumn("position", row_number).filter("position <= 3")
    assert_same_rows(
        get_top_n_per_group(df, ["key"], order_by, 3), as_tuples(expected_df)
    )


@pytest.mark.parametrize("links_per_batch", [3, 10_000])
def test_connected_components_on_chain_and_star_graphs(spark, links_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 900)
    chains = [nodes[:400], nodes[400:598], nodes[598:600]]
    star = nodes[600:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(leaf, star[0]) for leaf in star]
    edges_df = session.createDataFrame(
        edges + edges[:50], "node bigint, neighbour bigint"
    )
    expected = [
        (node, min(component)) for component in (*chains, star) for node in component
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_materialize_bounds_size_estimate_in_iterative_self_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert estimate_size_in_bytes(df.union(df)) < 10**1000
    assert_same_rows(df, [(0,), (1,), (2,)])


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
