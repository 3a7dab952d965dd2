"""Tests for the toxicity model's gradients, window coverage and accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from grantlens.llm import jobs
from grantlens.llm.toxicity import scoring
from grantlens.llm.toxicity.inputs import PADDING, Windows
from grantlens.llm.toxicity.network import (
    compute_gradients,
    initialize_weights,
    compute_window_logits,
)
from grantlens.llm.toxicity.scoring import (
    score_texts,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import create_documents_df, make_edge_case_documents, prose
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_physical_plan,
    get_sample_tables_dir,
)

# Synthetic words that stand in for real insults.
INSULTS = ["grobnak", "fudwhack", "blarghy"]


def insulting(rng, words):
    tokens = prose(rng, words).split()
    for _ in range(2):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    documents = [
        (doc_id, (prose if doc_id % 3 else insulting)(rng, rng.randint(5, 90)))
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)]
    labels += [
        (0, 1),
        (3, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (5000, 1),
        (9000, 0),
        (9001, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int").selectExpr(
        "*", "'x' AS text"
    )
    return train_toxicity_model(
        create_documents_df(
            spark, documents + make_edge_case_documents(), "toxic", "lot"
        ),
        labels_df,
        steps=120,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.2, value.shape)
        for name, value in initialize_weights(rng).items()
    }
    windows = Windows.of(pa.array(["ab c ab", prose(random.Random(0), 32), "zé"]))
    labels = np.array([1.0, 0.0, 1.0])
    gradients = compute_gradients(weights, windows, labels)

    def compute_loss(name, rows, delta):
        perturbed = weights[name].copy()
        perturbed[rows] += delta
        logits = compute_window_logits({**weights, name: perturbed}, windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients_by_name = {
        name: (slice(None), gradient) for name, gradient in gradients.layers.items()
    } | gradients.tables
    assert set(gradients_by_name) == set(weights)
    for name, (rows, gradient) in gradients_by_name.items():
        step = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_loss(name, rows, step) - compute_loss(name, rows, -step)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-14
        ), name


@pytest.mark.parametrize("count", [0, 1, 32, 33, 56, 57, 1000])
def test_windows_overlap_and_cover_every_word(count):
    words = [f"w{i}" for i in range(count)]
    windows = Windows.of(pa.array(["before", ", ".join(words).upper(), "after"]))
    doc_windows = [
        set(window) - {PADDING}
        for window in windows.words[windows.offsets[1] : windows.offsets[2]].tolist()
    ]
    assert {
        windows.vocabulary[word_id].as_py().decode()
        for window in doc_windows
        for word_id in window
    } == set(words)
    assert all(
        len(window & next_window) >= 8
        for window, next_window in zip(doc_windows, doc_windows[1:])
    )


def test_detects_insult_at_any_position_in_long_text(model):
    filler = prose(random.Random(8), 30_000)
    insult = "GROBNAK, fudwhacks"
    texts = [
        filler,
        f"{insult} {filler}",
        f"{filler} {insult} {filler}",
        f"{filler} {insult}",
    ]
    assert (score_texts(model, pa.array(texts)) >= 0.7).tolist() == [
        False,
        True,
        True,
        True,
    ]


def test_scores_all_edge_case_documents(spark, model):
    documents = make_edge_case_documents()
    scored_df = score_toxicity(create_documents_df(spark, documents, "score"), model)
    assert_same_rows(scored_df.drop("score"), [(*row, "a.b") for row in documents])
    for text, score in as_tuples(scored_df.select("text", "score")):
        assert score == pytest.approx(
            score_texts(model, pa.array([text]))[0] if text else 0, abs=1e-5
        )
        assert 0 <= score <= 1
    assert as_tuples(score_toxicity(create_documents_df(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_model_flags_nothing_when_a_training_class_is_missing(spark, labels):
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    untrained_model = train_toxicity_model(
        create_documents_df(spark, [(1, "a b")]), labels_df
    )
    assert score_texts(untrained_model, pa.array(["a b", ""])).tolist() == [0.5, 0]


def test_training_sample_is_bounded_with_distinct_untruncated_texts(spark, monkeypatch):
    monkeypatch.setattr(
        scoring,
        "fit",
        lambda clean, toxic, steps, seed: (clean.to_pylist(), toxic.to_pylist()),
    )
    documents = [
        (doc_id, f"{doc_id % 50:02}" * (5 if doc_id % 2 else 1))
        for doc_id in range(200)
    ]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "id % 2 AS toxic")
    clean, toxic = train_toxicity_model(
        create_documents_df(spark, documents),
        labels_df,
        texts_per_class=8,
        bytes_per_class=35,
    )
    assert len(set(clean)) == len(clean) == 8 and [len(text) for text in toxic] == [
        10,
        10,
        10,
    ]


def test_job_is_accurate_on_held_out_documents(spark):
    input_dir = get_sample_tables_dir("sf0.1")
    result_df = jobs.toxicity_scores(spark, input_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    scores_pdf = (
        result_df.join(jobs.read(spark, input_dir, "labels"), "doc_id", "left")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(scores_pdf) == 10_000
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    positive_rate_by_label = (
        scores_pdf[scores_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02
