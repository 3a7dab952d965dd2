"""Test that n-best segmentations match exhaustive search scores and decode losslessly."""

import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from grantlens.llm import jobs
from grantlens.llm.segmentation.n_best import (
    Segmenter,
    decode_pieces,
    n_best_segmentations,
)
from grantlens.llm.segmentation.vocabulary import SCORE_UNIT, Vocabulary
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    read_sample_documents,
)
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_physical_plan,
    get_sample_tables_dir,
)

TEXT_FRAGMENTS = [
    "the",
    " ",
    " ",
    "ing",
    "a",
    "aa",
    ".",
    "\n",
    "é",
    "東京",
    "\U0001f9ec",
    "International",
    "1",
]


@pytest.fixture(scope="module")
def model_file():
    return jobs.get_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def piece_scores(model_file):
    return Vocabulary(Path(model_file).read_bytes()).scores


def reference_best_scores(processor, piece_scores, text, n):
    """Return the top n segmentation scores, tracking the n best at every character position."""
    text, best_scores = processor.normalize(text), [[0]]
    for end in range(1, len(text) + 1):
        candidate_scores = []
        for start in range(max(end - 20, 0), end):
            ids = [processor.piece_to_id(text[start:end])]
            if processor.is_unknown(ids[0]) and start == end - 1:
                ids = [
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[start].encode()
                ]
            if not processor.is_unknown(ids[0]) and not processor.is_control(ids[0]):
                candidate_scores += [
                    score + piece_scores[ids].sum() for score in best_scores[start]
                ]
        best_scores.append(sorted(candidate_scores, reverse=True)[:n])
    return best_scores[-1]


def assert_best_segmentations(processor, piece_scores, text, rows, n):
    paths = [np.frombuffer(row["ids"], "<u4").tolist() for row in rows]
    scores = [piece_scores[path].sum() for path in paths]
    assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
    assert scores == reference_best_scores(processor, piece_scores, text, n)
    assert [round(row["score"] / SCORE_UNIT) for row in rows] == scores
    assert len({tuple(path) for path in paths}) == len(paths)
    assert all(
        processor.decode(path) == text and row["lossless"]
        for path, row in zip(paths, rows)
    )


@pytest.mark.parametrize("n", [1, 2, 7])
def test_scores_match_exhaustive_search(model_file, library, piece_scores, n):
    segmenter = Segmenter(Path(model_file).read_bytes(), n)

    @settings(max_examples=100, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        rows = [
            row
            for output_batch in segmenter.segment_batches([batch])
            for row in output_batch.to_pylist()
        ]
        for doc_id, text in enumerate(texts):
            assert_best_segmentations(
                library,
                piece_scores,
                text,
                [row for row in rows if row["doc_id"] == doc_id],
                n,
            )

    assert_matches_reference()


def make_unigram_model(rng):
    """Build a protobuf-serialized unigram model of all short strings of a, b and c, with random scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    words = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abc", repeat=length)
    ]
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [
        encode_piece(text, -rng.uniform(2, 9), normal_type)
        for text in ("▁", *words, *(f"▁{word}" for word in words))
    ]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    keep_spaces = encode_field(3, b"\x20\x00")
    return b"".join(pieces) + byte_fallback + keep_spaces


def test_unigram_scores_match_sentencepiece_nbest():
    rng = random.Random(2)
    model = make_unigram_model(rng)
    processor = SentencePieceProcessor(model_proto=model)
    texts = ["".join(rng.choices("aabbcc ", k=rng.randint(1, 40))) for _ in range(200)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    rows = [
        row
        for output_batch in Segmenter(model, 6).segment_batches([batch])
        for row in output_batch.to_pylist()
    ]
    for doc_id, text in enumerate(texts):
        expected = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode(text, nbest_size=6)
        ]
        assert [
            row["score"] for row in rows if row["doc_id"] == doc_id
        ] == pytest.approx(expected, abs=1e-3)
    assert all(row["lossless"] for row in rows)


@pytest.mark.side_by_side
def test_edge_case_documents_round_trip_losslessly(spark, model_file):
    documents = make_edge_case_documents()
    encoded_df = n_best_segmentations(
        create_documents_df(spark, documents, "ids", "rank"), model_file, 3
    )
    decoded_rows = as_tuples(
        decode_pieces(encoded_df, model_file).select(
            "doc_id", "text", "rank", "lossless"
        )
    )
    originals = [(doc_id, text or "") for doc_id, text in documents]
    assert sorted((row[:2] for row in decoded_rows if row[2] == 1), key=repr) == sorted(
        originals, key=repr
    )
    assert all(row[:2] in originals and row[3] for row in decoded_rows)


@pytest.mark.side_by_side
def test_literal_whitespace_marker_is_reported_as_lossy(spark, model_file):
    assert (
        not n_best_segmentations(
            create_documents_df(spark, [(1, "a▁b")]), model_file, 1
        )
        .first()
        .lossless
    )


@pytest.mark.side_by_side
def test_decode_handles_sentencepiece_and_malformed_ids(spark, model_file, library):
    def serialize_ids(ids):
        return np.array(ids, "<u4").tobytes()

    cases = {
        serialize_ids([1, *library.encode(" Two  words\n🙂"), 2]): " Two  words\n🙂",
        serialize_ids([10**6, library.piece_to_id("<0xFF>")]): "\ufffd",
        b"": "",
        b"odd": None,
        None: None,
    }
    encoded_df = spark.createDataFrame(
        [(ids, 0) for ids in cases], "ids binary, text int"
    )
    assert_same_rows(decode_pieces(encoded_df, model_file), list(cases.items()))


@pytest.mark.side_by_side
def test_empty_input(spark, model_file):
    assert (
        as_tuples(
            decode_pieces(
                n_best_segmentations(create_documents_df(spark, []), model_file, 2),
                model_file,
            )
        )
        == []
    )


@pytest.mark.side_by_side
def test_job_segments_whole_documents_without_shuffle(spark, library, piece_scores):
    result_df = jobs.piece_segmentations(spark, get_sample_tables_dir("sf0.001"))
    rows = result_df.toArrow().to_pylist()
    documents = read_sample_documents()
    assert {row["doc_id"] for row in rows if row["lossless"]} == {
        doc_id for doc_id, _ in documents
    }
    for doc_id, text in documents[:5]:
        assert_best_segmentations(
            library,
            piece_scores,
            text,
            [row for row in rows if row["doc_id"] == doc_id],
            4,
        )
    assert "Exchange" not in get_physical_plan(result_df)
