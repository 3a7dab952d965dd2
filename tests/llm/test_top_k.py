"""Tests that histogram-based top-k selection exactly matches a full sort of the scores."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantlens.llm import jobs
from grantlens.llm.top_k import SCORE_LIMIT, quantize, top_k_inner_products
from tests.support import as_tuples, assert_same_rows, run_sql, get_sample_tables_dir

pytestmark = pytest.mark.side_by_side

SINGLE_VECTOR = [(1, [1])]


def reference_score(query, vector):
    return max(
        -SCORE_LIMIT, min(SCORE_LIMIT, sum(a * b for a, b in zip(query, vector)))
    )


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-reference_score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, vector array<bigint>"
    ).selectExpr("*", "1 AS score", "2 AS norm")


@pytest.mark.parametrize(
    "spread, k, bins", [(2, 5, 4), (50, 20, 16), (10**8, 3, 4096), (9, 500, 256)]
)
def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(
    spark, spread, k, bins
):
    rng = random.Random(spread)
    valid_rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(6)])
        for vec_id in range(-20, 130)
    ]
    valid_rows += [(vec_id, [spread] * 6) for vec_id in range(200, 280)]
    valid_rows += [
        valid_rows[0],
        (300, []),
        (310, [0] * 6),
        (320, [1, -2]),
        (330, [1] * 9),
        (420, [2**40]),
    ]
    invalid_rows = [(400, None), (410, [1, None]), (None, [1] * 6)]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k,
        bins,
        query_block=10,
        candidate_block=60,
    )
    assert_same_rows(
        result_df,
        list(
            reference_top_k(
                [row for row in valid_rows if row[0] % 10 == 0], valid_rows, k
            )
        ),
    )


def test_large_components_cancel_exactly_or_clamp_to_score_limit(spark):
    vectors = list(
        enumerate(
            [
                [2**62, 2**62, 1],
                [2**62, -(2**62), 7],
                [-(2**63)],
                [2**55 + 1],
                [3, -3, 1],
                [1],
                [],
            ]
        )
    )
    vectors_df = create_vectors_df(spark, vectors)
    actual = as_tuples(
        top_k_inner_products(vectors_df, vectors_df, 6, bins=2**16, candidate_block=3)
    )
    assert sorted(actual) == list(reference_top_k(vectors, vectors, 6))
    assert {7, 2**55 + 1, SCORE_LIMIT, -SCORE_LIMIT} <= {score for *_, score in actual}


@pytest.mark.parametrize(
    "queries, candidates",
    [
        ([], []),
        (SINGLE_VECTOR, []),
        ([], SINGLE_VECTOR),
        (SINGLE_VECTOR, SINGLE_VECTOR),
    ],
)
def test_empty_input_or_self_match_returns_no_rows(spark, queries, candidates):
    assert (
        top_k_inner_products(
            create_vectors_df(spark, queries), create_vectors_df(spark, candidates), 3
        ).count()
        == 0
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, -math.inf, 1e30, None],)], "v array<float>"
    )
    assert as_tuples(df.select(quantize(F.col("v"), 64))) == [
        ((32, -1, None, None, 2**63 - 1, None),)
    ]


def test_job_searches_all_embeddings(spark):
    input_dir = get_sample_tables_dir("sf0.01")
    rows = pq.read_table(f"{input_dir}/embeddings.parquet").to_pylist()
    vectors = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]]) for row in rows
    ]
    expected = list(
        reference_top_k([row for row in vectors if row[0] % 20 == 0], vectors, 20)
    )
    assert_same_rows(jobs.nearest_embeddings(spark, input_dir), expected)
    assert_same_rows(run_sql(input_dir, jobs.NEAREST_EMBEDDINGS_SQL), expected)
