"""Test that repeated runs of lines are removed at any offset and all other lines are preserved."""

import random
from collections import defaultdict
from itertools import pairwise, takewhile

import pytest
import xxhash
from pyspark.sql import functions as F

from grantlens.llm import jobs, line_dedup
from grantlens.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    make_paragraphs,
    read_sample_documents,
)
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_physical_plan,
    get_sample_tables_dir,
)

RESULT_COLUMNS = ["doc_id", "text", "n_removed_lines"]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hash_text(text):
    return xxhash.xxh64_intdigest(text.encode(), 42)


def get_common_prefix(lines, other_lines):
    return [
        line
        for line, _ in takewhile(
            lambda pair: pair[0] == pair[1], zip(lines, other_lines)
        )
    ]


def reference_dedup(documents, min_bytes=40):
    """Deduplicate by brute force, extending a match from every earlier occurrence of each adjacent line pair."""
    occurrences, results = defaultdict(list), {}
    for doc_id, text in sorted(
        set(documents),
        key=lambda d: (
            d[0] is not None,
            d[0] or 0,
            to_signed_int64(hash_text(d[1] or "")),
        ),
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        for index, pair in enumerate(pairwise(lines)):
            for earlier_lines, start in occurrences[pair]:
                matched_lines = get_common_prefix(lines[index:], earlier_lines[start:])
                if len("\n".join(matched_lines).encode()) >= min_bytes:
                    removed_indices.update(range(index, index + len(matched_lines)))
            occurrences[pair].append((lines, index))
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(remaining_lines),
            len(removed_indices),
        )
    return [results[document] for document in documents]


def make_shifted_copies(count):
    rng = random.Random(3)
    passage = make_paragraphs(rng, 30)
    texts = [
        "\n".join(
            [*make_paragraphs(rng, index % 7), *passage, *make_paragraphs(rng, 3)]
        )
        for index in range(count)
    ]
    return passage, list(enumerate(texts))


@pytest.mark.side_by_side
def test_edge_case_documents_match_reference(shuffling_spark):
    passage, copies = make_shifted_copies(20)
    documents = [
        *make_edge_case_documents(),
        *copies,
        (50, "\n".join(passage[::-1] * 3)),
        (51, "}\n}"),
        (52, "}\n}"),
    ]
    result_df = remove_repeated_chunks(
        create_documents_df(
            shuffling_spark, documents, "_removed", "n_removed_lines", "document"
        )
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS, "_removed"),
        [(*row, "_removed") for row in reference_dedup(documents)],
    )


@pytest.mark.side_by_side
def test_keeps_first_copy_of_shifted_passage_and_all_unique_lines(spark):
    passage, documents = make_shifted_copies(200)
    deduped_texts = dict(
        as_tuples(
            remove_repeated_chunks(create_documents_df(spark, documents)).select(
                "doc_id", "text"
            )
        )
    )
    assert deduped_texts[0] == documents[0][1]
    for doc_id, text in documents[1:]:
        removed_lines = set(text.split("\n")) - set(deduped_texts[doc_id].split("\n"))
        assert removed_lines == set(passage)


@pytest.mark.side_by_side
@pytest.mark.parametrize("n_lines", range(2, 7))
def test_fully_removes_duplicates_of_short_shifted_passage(spark, n_lines):
    rng = random.Random(n_lines)
    passage = make_paragraphs(rng, n_lines, 27)
    documents = []
    expected = []
    for doc_id in range(21):
        prefix = make_paragraphs(rng, (doc_id + 2) % 5)
        suffix = make_paragraphs(rng, (doc_id + 2) % 4)
        documents.append((doc_id, "\n".join(prefix + passage + suffix)))
        expected.append((doc_id, "\n".join(prefix + suffix), n_lines))
    result_df = remove_repeated_chunks(create_documents_df(spark, documents))
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), [(*documents[0], 0), *expected[1:]]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("min_bytes", [0, 12, 40])
def test_short_blank_and_overlapping_lines_match_reference(spark, min_bytes):
    rng = random.Random(5)
    lines = [
        "",
        "",
        "}",
        "é" * 5,
        "x" * 19,
        "y" * 20,
        *make_paragraphs(rng, 8, 1),
        *make_paragraphs(rng, 2),
    ]
    passages = ["\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(40)]
    texts = ["\n".join(rng.choices(passages, k=rng.randint(1, 4))) for _ in range(100)]
    documents = list(
        enumerate([*texts, "\n" * 39, "\n" * 40, "\n" * 90, "\n".join(["z" * 30] * 3)])
    )
    result_df = remove_repeated_chunks(create_documents_df(spark, documents), min_bytes)
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), reference_dedup(documents, min_bytes)
    )


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda chunk: F.length(chunk) % 2)
    _, documents = make_shifted_copies(10)
    assert_same_rows(
        remove_repeated_chunks(create_documents_df(spark, documents)).select(
            RESULT_COLUMNS
        ),
        reference_dedup(documents),
    )


@pytest.mark.side_by_side
def test_empty_input(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).count() == 0


@pytest.mark.side_by_side
def test_job_matches_reference_without_python_udfs(spark):
    result_df = jobs.deduplicated_lines(spark, get_sample_tables_dir("sf0.01"))
    assert_same_rows(result_df, reference_dedup(read_sample_documents("sf0.01")))
    assert "Python" not in get_physical_plan(result_df)
