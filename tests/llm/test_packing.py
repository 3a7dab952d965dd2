"""Test that packing preserves all tokens, respects sequence capacity and follows best-two-fit."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grantlens.llm import jobs
from grantlens.llm.packing import (
    assemble_sequences,
    pack_best_two_fit,
    tokenize_into_chunks,
    pack_chunks,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    read_sample_documents,
)
from tests.support import as_tuples, assert_same_rows, get_sample_tables_dir


def reference_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        items = []
        for length in list(remaining):
            if sum(items) + length <= capacity:
                items.append(length)
                remaining.remove(length)
        free_space = capacity - sum(items[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if items[-1] < sum(pair) <= free_space
        ]
        if pairs and len(items) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, items.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            items += best_pair
        bins.append(items)
    return bins


def pack_into_bins(lengths, capacity):
    bins = {}
    for bin_id, offset, length in sorted(
        zip(*pack_best_two_fit(np.array(lengths, np.int64), capacity), lengths)
    ):
        assert offset == sum(bins.setdefault(bin_id, []))
        bins[bin_id].append(length)
    return list(bins.values())


def expected_pieces(documents, capacity):
    tokenizer = Tokenizer.from_file(jobs.get_vocabulary_path("byte_bpe_50k.json"))
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def get_sequence_lengths(packed_df):
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        as_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def split_documents(documents_df, capacity):
    return tokenize_into_chunks(
        documents_df, jobs.get_vocabulary_path("byte_bpe_50k.json"), 0, capacity
    )


def test_replacing_smallest_item_with_pair_saves_a_bin():
    assert pack_into_bins([5, 4, 3, 3, 3, 2], 10) == [[5, 3, 2], [4, 3, 3]]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_bitset_packing_matches_reference(lengths):
    assert pack_into_bins(lengths, 30) == reference_best_two_fit(lengths, 30)


@pytest.mark.side_by_side
def test_packs_edge_case_documents_losslessly_across_pools(shuffling_spark):
    documents = make_edge_case_documents() + read_sample_documents()
    chunks_df = split_documents(
        create_documents_df(shuffling_spark, documents, "length", "ids"), 256
    )
    name_collision_df = chunks_df.selectExpr(
        "*", "'x' AS offset", "'kept' AS _serial", "'kept' AS pool"
    )
    packed_df = pack_chunks(name_collision_df, 256, pool_pieces=500)
    assert_same_rows(
        packed_df.select(chunks_df.columns), list(expected_pieces(documents, 256))
    )
    assert_same_rows(packed_df.select("_serial", "pool").distinct(), [("kept", "kept")])
    assert max(get_sequence_lengths(packed_df)) == 256

    sequences = dict(
        as_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, ids in as_tuples(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.side_by_side
def test_packing_is_independent_of_partitioning(spark):
    documents_df = create_documents_df(spark, read_sample_documents())
    first_df, second_df = (
        pack_chunks(split_documents(documents_df.repartition(n), 512), 512, 200)
        for n in (1, 5)
    )
    assert_same_rows(first_df, as_tuples(second_df))


@pytest.mark.side_by_side
def test_accepts_empty_input_and_rejects_oversized_chunk(spark):
    assert (
        pack_chunks(split_documents(create_documents_df(spark, []), 8), 8).count() == 0
    )
    with pytest.raises(ValueError, match="length from 1 to 2"):
        pack_chunks(split_documents(create_documents_df(spark, [(1, "a b c d")]), 8), 2)


@pytest.mark.side_by_side
def test_job_sequence_count_is_near_optimal(spark):
    packed_df = jobs.packed_sequences(spark, get_sample_tables_dir("sf0.01"))
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(read_sample_documents("sf0.01"), 2048)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * sum(lengths) / 2048
