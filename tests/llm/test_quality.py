"""Test that quality metrics match a reference implementation and line filters preserve prose."""

import random
import re
from collections import Counter

import pytest

from grantlens.llm import jobs
from grantlens.llm.quality import apply_quality_rules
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

pytestmark = pytest.mark.side_by_side

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(doc_id, text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        failed,
    )


def test_base_metrics_for_edge_case_and_repetitive_documents(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "# "], [5, 2, 1], k=size))
        for size in range(120)
    ]
    documents = [
        *make_edge_case_documents(),
        *enumerate([*repetitive_texts, "x " * 8, "x " * 9, "x " * 30_000]),
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, documents, "kept", "n_words", "_quality")
    )
    assert_same_rows(
        result_df.select(*BASE_COLUMNS, "_quality"),
        [(*compute_base_metrics(*row), "_quality") for row in documents],
    )
    assert result_df.filter("base_failed AND kept").count() == 0


def test_rules_remove_matching_lines_and_reject_heavily_filtered_documents(spark):
    prose = make_paragraphs(random.Random(2), 12)
    # Synthetic web boilerplate and spam.
    noise_lines = [
        "Home | News | Shop | Help.",
        "Sign in.",
        "All rights reserved.",
        "no ending",
        "BUY!! NOW!! $$$",
    ]
    valid_lines = [
        "",
        "A line that was cut. It ends in the mid",
        f"Our privacy policy: {' '.join(prose[:4])[::-1]}.",
    ]
    documents = [
        (1, "\n".join([*noise_lines, *prose, *valid_lines])),
        (2, "\n".join([*noise_lines, prose[0]])),
    ]
    result_df = apply_quality_rules(create_documents_df(spark, documents))
    columns = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
        "base_failed",
    )
    expected_metrics = (2, 1, 2, len("".join(noise_lines)), False)
    assert_same_rows(
        result_df.select(*columns, "kept", "clean_text"),
        [
            (*expected_metrics, True, "\n".join([*prose, *valid_lines])),
            (*expected_metrics, False, prose[0]),
        ],
    )


def test_empty_input(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).count() == 0


def test_job_matches_labels_without_shuffle_or_python_udfs(spark):
    input_dir = get_sample_tables_dir("sf0.01")
    result_df = jobs.quality_verdicts(spark, input_dir)
    assert_same_rows(
        result_df.select(BASE_COLUMNS),
        [compute_base_metrics(*row) for row in read_sample_documents("sf0.01")],
    )
    assert not re.search("Exchange|Python", get_physical_plan(result_df))
    labelled_df = result_df.filter("n_words >= 20").join(
        jobs.read(spark, input_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        as_tuples(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05
