"""Data skew tests: a third of the corpus is copies of one document, and broadcast joins are disabled."""

import pytest
from pyspark.sql import functions as F

from grantlens.llm.line_dedup import remove_repeated_chunks
from grantlens.llm.secrets import find_secrets
from grantlens.llm.sharding import assign_shards
from grantlens.llm.simhash import find_near_duplicate_groups
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

ROWS = 24_000
COPIES = ROWS // 3


@pytest.fixture(scope="module")
def corpus(shuffling_spark):
    # The token is fake test data.
    duplicate_text = (
        "A notice that everybody has copied,\nwith token=zq81lm42xw07rt55 in it."
    )
    text = F.when(F.col("id") % 3 == 0, duplicate_text).otherwise(
        F.concat(F.lit("word"), F.col("id"))
    )
    return shuffling_spark.range(ROWS).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )


def test_duplicates_form_one_component(corpus):
    sizes_df = find_near_duplicate_groups(corpus).groupBy("component_id").count()
    assert_same_rows(sizes_df.filter("count > 1"), [(0, COPIES)])
    assert sizes_df.count() == ROWS - COPIES + 1


def test_line_dedup_keeps_only_first_occurrence(corpus):
    removal_counts_df = (
        remove_repeated_chunks(corpus)
        .groupBy("n_removed_lines")
        .agg(F.count("*"), F.min("doc_id"))
    )
    assert_same_rows(removal_counts_df, [(0, ROWS - COPIES + 1, 0), (2, COPIES - 1, 3)])


def test_counts_are_exact_for_widely_repeated_secret(corpus):
    spans_df = find_secrets(corpus, F.col("doc_id"), F.col("doc_id") % 1000).select(
        F.inline("secrets")
    )
    counts_df = spans_df.groupBy("verdict", "n_repositories", "n_owners").count()
    assert_same_rows(counts_df, [("example", COPIES, 1000, COPIES)])


def test_shards_are_balanced_with_skewed_sort_key(corpus):
    shards_df = (
        assign_shards(corpus, 4, order=["text"])
        .groupBy("shard")
        .agg(F.count_distinct("slot"), F.max("slot"))
    )
    assert_same_rows(
        shards_df, [(shard, ROWS // 4, ROWS // 4 - 1) for shard in range(4)]
    )
