"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force pairwise reference."""

import random
import re

import pytest
import xxhash

from grantlens.distributed.components import connected_components
from grantlens.llm import jobs
from grantlens.llm.pivot_join import build_bucket_masks, find_spanning_edges
from grantlens.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    read_sample_documents,
)
from tests.support import as_tuples, assert_same_rows, get_sample_tables_dir

pytestmark = pytest.mark.side_by_side


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(fingerprints, max_distance):
    unvisited = set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                candidate
                for candidate in unvisited
                if ((member ^ candidate) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            members += neighbours
        yield members


def reference_groups(documents):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in documents
    ]
    component_ids = {}
    for members in reference_components(
        (fingerprint for _, fingerprint in doc_fingerprints), 4
    ):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in members and doc_id is not None
        ]
        component_ids |= dict.fromkeys(members, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def flip_random_bits(rng, value, num_bits, among=64):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))
    )


def make_near_duplicates():
    rng = random.Random(4)
    words = prose(rng, 400).split()
    return [
        (100 + i, " ".join([*words[: 9 * i], "EDIT", *words[9 * i + 1 :]]))
        for i in range(40)
    ]


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**11])
def test_fingerprints_at_hamming_distance_four_share_a_bucket(count):
    rng = random.Random(5)
    masks = build_bucket_masks(count, 4)
    for _ in range(2000):
        diff_bits = flip_random_bits(rng, 0, 4)
        assert any(diff_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "distance, slice_rows", [(4, 1000), (4, 16), (0, 1000), (7, 100)]
)
def test_spanning_edges_give_same_components_as_brute_force(
    spark, distance, slice_rows
):
    rng, fingerprints = random.Random(6), {0, -1, -(2**63), 2**63 - 1}
    for _ in range(40):
        value = to_signed_int64(rng.getrandbits(64))
        fingerprints |= {
            value := flip_random_bits(rng, value, rng.randint(3, 5)) for _ in range(15)
        }
    fingerprints |= {
        flip_random_bits(rng, 12345, rng.randint(1, 9), among=30) for _ in range(400)
    }
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    fingerprints_df = session.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = [
        (value, min(component))
        for component in reference_components(fingerprints, distance)
        if component[1:]
        for value in component
    ]
    assert_same_rows(
        connected_components(
            find_spanning_edges(fingerprints_df, distance, slice_rows)
        ),
        expected,
    )


def test_groups_match_reference_for_edge_case_documents(shuffling_spark):
    documents = make_edge_case_documents() + make_near_duplicates()
    groups_df = find_near_duplicate_groups(
        create_documents_df(shuffling_spark, documents, "fingerprint", "component_id")
    )
    assert_same_rows(groups_df, reference_groups(documents))


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    documents = [
        (1, "a b"),
        (2, "A  B"),
        (3, None),
        (4, ""),
        (None, "a b"),
        *make_near_duplicates(),
    ]
    representative_ids = {
        component_id for _, _, component_id in reference_groups(documents)
    }
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, documents, "follows")
    )
    assert_same_rows(
        deduplicated_df,
        [(*row, "follows", "a.b") for row in documents if row[0] in representative_ids],
    )
    assert len(representative_ids) < 10


@pytest.mark.parametrize("shuffled", [False, True])
def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(
    spark, shuffling_spark, shuffled
):
    retained_rows = [
        (1, "repeated row"),
        (2, "first use of an id"),
        (2, "second use"),
        (None, "without an id"),
    ]
    duplicate_rows = [(1, "repeated row")] * 3 + [
        (2, "Repeated Row"),
        (None, "second  use"),
        (None, "without an id"),
    ]
    documents_df = create_documents_df(
        shuffling_spark if shuffled else spark,
        duplicate_rows + retained_rows,
        "_document",
        "row",
        "count",
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df,
        [(*row, "_document", "row", "count", "a.b") for row in retained_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert as_tuples(drop_near_duplicates(create_documents_df(spark, []))) == []


def test_job_formats_fingerprints_as_hex(spark):
    expected = [
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in reference_groups(read_sample_documents())
    ]
    assert_same_rows(
        jobs.near_duplicates(spark, get_sample_tables_dir("sf0.001")), expected
    )
