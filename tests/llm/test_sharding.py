"""Tests that shards are balanced, contiguous, shuffled and deterministic."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantlens.llm import jobs
from grantlens.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpora import (
    create_documents_df,
    nulls_first,
    make_edge_case_documents,
    read_sample_documents,
)
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_physical_plan,
    get_sample_tables_dir,
)

pytestmark = pytest.mark.side_by_side


def expected_shard_positions(num_rows, num_shards):
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


@pytest.mark.parametrize(
    "count, seed",
    [(0, 0), (1, 0), (2, 1), (2, 2), (5, 3), (10, 4), (16, 5), (10_001, 6)],
)
def test_cycle_walking_produces_invertible_permutation(spark, count, seed):
    permuted_df = permute(
        spark.range(count).withColumn("place", F.col("id")), "place", count, seed
    )
    assert_same_rows(permuted_df.select("place"), [(i,) for i in range(count)])
    assert (
        permute(permuted_df, "place", count, seed, inverse=True)
        .filter("place != id")
        .count()
        == 0
    )


def test_permutation_is_uncorrelated_across_positions_and_seeds(spark):
    first, second = (
        np.ravel(as_tuples(permute(spark.range(5000), "id", 5000, seed)))
        for seed in (0, 1)
    )
    for x, y in ((first, np.arange(5000)), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.06


def test_edge_case_rows_get_unique_positions_regardless_of_partitioning(
    spark, shuffling_spark
):
    documents = make_edge_case_documents() + read_sample_documents()
    extra_columns = ("shard", "row_number", "_high", "_range")
    assigned_df, shuffled_df = (
        assign_shards(create_documents_df(session, documents, *extra_columns), 7)
        for session in (spark, shuffling_spark)
    )
    assert_same_rows(assigned_df, as_tuples(shuffled_df))
    assert_same_rows(
        assigned_df.select("shard", "slot"), expected_shard_positions(len(documents), 7)
    )
    assert_same_rows(
        assigned_df.select("doc_id", "text", "_high"),
        [(*row, "_high") for row in documents],
    )
    sorted_ids = [(doc_id,) for doc_id, _ in sorted(documents, key=nulls_first)]
    assert as_tuples(shuffled_df.orderBy("row_number").select("doc_id")) == sorted_ids


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 3).count() == 0


def test_shard_files_are_sorted_by_slot(shuffling_spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(shuffling_spark, read_sample_documents()), 2),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(100))


def test_job_returns_metadata_for_every_document_without_python_udfs(spark):
    documents = read_sample_documents()
    result_df = jobs.shuffled_shards(spark, get_sample_tables_dir("sf0.001"))
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in documents
    ]
    assert_same_rows(result_df.select("doc_id", "size", "text_crc32", "law"), expected)
    assert_same_rows(
        result_df.select("shard", "slot"), expected_shard_positions(len(documents), 40)
    )
    assert "Python" not in get_physical_plan(result_df)
