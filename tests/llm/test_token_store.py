"""Tests that token ids match the tokenizers library and round-trip through the token store."""

import random
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from grantlens.llm import jobs
from grantlens.llm.batches import FragmentCache, limit_batch_bytes
from grantlens.llm.token_shards import read_shard, write_shard
from grantlens.llm.token_store import read_token_store, write_token_store
from grantlens.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    nulls_first,
    make_edge_case_documents,
    prose,
    read_sample_documents,
)
from tests.support import assert_same_rows, get_sample_tables_dir

EDGE_CASE_FRAGMENTS = [
    *"ab Z.,!?'s\n\n  \t\r1é東🙂\u0301\u00a0\u2003\u3000\x85\x1c|",
    "<|endoftext|>",
    "'ll",
    "the",
]


def reference_token_ids(tokenizer, text, end_id=1):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


def encode_texts(encoder, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids
        for encoded_batch in encoder.encode_batches([batch])
        for ids in encoded_batch["ids"].to_pylist()
    ]


def expected_rows(documents, end_id=1):
    tokenizer = Tokenizer.from_file(jobs.get_vocabulary_path("word_bpe_49k.json"))
    offset = 0
    for doc_id, text in sorted(documents, key=nulls_first):
        ids = reference_token_ids(tokenizer, text, end_id)
        yield doc_id, offset, len(ids) // 4, ids
        offset += len(ids) // 4


def write(documents_df, store_dir, end_id=1, **options):
    write_token_store(
        documents_df,
        str(store_dir),
        jobs.get_vocabulary_path("word_bpe_49k.json"),
        end_id,
        **options,
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragment_encoding_matches_whole_text_encoding(name):
    tokenizer = Tokenizer.from_file(jobs.get_vocabulary_path(name))
    encoder = TextEncoder(tokenizer.to_str(), 1)
    assert encoder.cuts_texts

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
            | st.text(),
            min_size=1,
        )
    )
    @example(["\n\n", "a", "b  ", "c\n\n<|endoftext|>"])
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            reference_token_ids(tokenizer, text) for text in texts
        ]

    assert_matches_reference()


def test_context_dependent_tokenizer_falls_back_to_whole_texts():
    tokenizer = Tokenizer.from_file(jobs.get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = EDGE_CASE_TEXTS[1:]
    assert encode_texts(TextEncoder(tokenizer.to_str(), 1), texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_returns_correct_values_after_eviction():
    cache_misses = []

    def recording_upper(fragments):
        cache_misses.extend(fragments.to_pylist())
        return pa.array(
            [fragment.upper() for fragment in fragments.to_pylist()], pa.binary()
        )

    cache = FragmentCache(recording_upper, max_bytes=25)
    for fragments in ([b"a", b"b", b"a"], [b"b"], [b"c", b"b"], [b"a", b"c"], []):
        assert cache(pa.array(fragments, pa.binary())).to_pylist() == [
            fragment.upper() for fragment in fragments
        ]
    assert cache_misses == [b"a", b"b", b"c", b"a"]


def test_rare_fragments_do_not_evict_frequent_fragment():
    cache_misses = []

    def recording_identity(fragments):
        cache_misses.extend(
            fragment for fragment in fragments.to_pylist() if fragment == b"common"
        )
        return fragments

    cache = FragmentCache(recording_identity, max_bytes=10_000)
    for batch_index in range(40):
        cache(pa.array([b"common"]))
        cache(pa.array([b"%d/%d" % (batch_index, i) for i in range(100)]))
    assert cache_misses == [b"common"]


def test_encoder_memory_is_bounded_with_many_distinct_words():
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    encoder = TextEncoder(tokenizer.to_str(), 1)
    baseline_bytes = pa.total_allocated_bytes()
    assert encoder.cuts_texts
    for text_index in range(30):
        text = " ".join(
            f"{text_index:0500}{word_index:0500}" for word_index in range(1000)
        )
        assert encode_texts(encoder, [text]) == [reference_token_ids(tokenizer, text)]
        assert pa.total_allocated_bytes() - baseline_bytes < 16 << 20


def test_parquet_reader_batch_size_is_limited(spark):
    session = spark.newSession()
    limit_batch_bytes(session)
    assert int(session.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 256


@pytest.mark.side_by_side
@pytest.mark.parametrize("own_setting, most_rows", [(None, 40), ("50m", 100)])
def test_arrow_batch_size_is_limited_unless_session_overrides_it(
    spark, own_setting, most_rows
):
    session = spark.newSession()
    if own_setting:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_setting)
    limit_batch_bytes(session)
    texts_df = session.range(100, numPartitions=1).selectExpr(
        "repeat('a', 100000) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    assert most_rows / 2 < max(row.n for row in batch_sizes_df.collect()) <= most_rows


@pytest.mark.side_by_side
@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_documents_round_trip_in_order_across_shards(
    shuffling_spark, tmp_path, end_id
):
    documents = make_edge_case_documents() + read_sample_documents()
    store_dir = tmp_path / "a store"
    write(
        create_documents_df(shuffling_spark, documents, "ids", "start", "lot"),
        store_dir,
        end_id,
    )
    assert len(list(store_dir.glob("*.tokens"))) > 4
    stored_df = read_token_store(shuffling_spark, str(store_dir)).drop("stored_bytes")
    assert_same_rows(stored_df, list(expected_rows(documents, end_id)))


@pytest.mark.side_by_side
@pytest.mark.parametrize("documents", [[], [(5, None)], [(1, "a"), (2, "a")]])
def test_round_trip_with_too_few_documents_to_train_dictionary(
    spark, tmp_path, documents
):
    write(create_documents_df(spark, documents), tmp_path)
    assert_same_rows(
        read_token_store(spark, str(tmp_path)).drop("stored_bytes"),
        list(expected_rows(documents)),
    )


@pytest.mark.side_by_side
def test_invalid_utf8_is_stored_as_replacement_characters(spark, tmp_path):
    # The malformed text is synthetic.
    write(spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text"), tmp_path)
    stored_df = read_token_store(spark, str(tmp_path)).drop("stored_bytes")
    assert_same_rows(stored_df, list(expected_rows([(1, "a\ufffdb")])))


@pytest.mark.side_by_side
def test_lookup_by_doc_id_reads_only_matching_frames(spark, tmp_path):
    documents = read_sample_documents()
    write(create_documents_df(spark, documents), tmp_path)
    # Simulate a corrupt first frame and a partial file left by a failed task.
    shard_path = min(tmp_path.glob("*.tokens"))
    shard_path.write_bytes(b"spoiled" + shard_path.read_bytes()[7:])
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"half")
    expected = [row for row in expected_rows(documents) if row[0] in (7, 8, 150)]
    assert_same_rows(
        read_token_store(spark, str(tmp_path), [150, 7, 8, -1]).drop("stored_bytes"),
        expected,
    )
    with pytest.raises(FileExistsError):
        write(create_documents_df(spark, documents), tmp_path)


@pytest.mark.side_by_side
def test_dictionary_improves_compression_of_short_documents(spark, tmp_path):
    documents_df = create_documents_df(
        spark,
        [(doc_id, text[:300]) for doc_id, text in read_sample_documents("sf0.01")],
    )
    sizes = {}
    for name, sample_texts in (("trained", 500), ("plain", 0)):
        write(
            documents_df,
            tmp_path / name,
            sample_texts=sample_texts,
            dictionary_bytes=16 << 10,
        )
        sizes[name] = (
            read_token_store(spark, str(tmp_path / name))
            .groupBy()
            .sum("stored_bytes")
            .first()[0]
        )
    assert sizes["trained"] < 0.9 * sizes["plain"]
    manifest_df = spark.read.parquet(str(tmp_path / "trained" / "manifest.parquet"))
    dictionary = (tmp_path / "trained" / "dictionary.zdict").read_bytes()
    assert manifest_df.first().dictionary_sha256 == sha256(dictionary).hexdigest()


@pytest.mark.parametrize(
    "n_short, n_long, long_words",
    [(150, 3000, 60), (30, 300, 60), (0, 300, 60), (0, 1, 9000)],
)
def test_dictionary_sample_reaches_target_size_when_short_texts_are_rare(
    spark, tmp_path, monkeypatch, n_short, n_long, long_words
):
    rng = random.Random(4)
    samples = []
    original_train = zstandard.train_dictionary

    def train_spy(size, serialized, **options):
        samples.extend(
            np.frombuffer(ids, "<u2").astype("<u4").tobytes() for ids in serialized
        )
        return original_train(size, serialized, **options)

    monkeypatch.setattr(zstandard, "train_dictionary", train_spy)
    short_texts = [prose(rng, 15) for _ in range(n_short)]
    documents = list(
        enumerate(
            [
                *short_texts,
                *(prose(rng, long_words) for _ in range(n_long)),
                *[None, ""] * 5,
            ]
        )
    )
    write(
        create_documents_df(spark, documents),
        tmp_path,
        sample_texts=100,
        sample_text_bytes=200,
        dictionary_bytes=4 << 10,
    )
    tokenizer = Tokenizer.from_file(jobs.get_vocabulary_path("word_bpe_49k.json"))
    assert len(samples) == 100 and all(1 < len(ids) // 4 <= 201 for ids in samples)
    assert len(
        set(samples) & {reference_token_ids(tokenizer, text) for text in short_texts}
    ) == min(n_short, 100)
    assert (tmp_path / "dictionary.zdict").read_bytes()
    assert_same_rows(
        read_token_store(spark, str(tmp_path)).drop("stored_bytes"),
        list(expected_rows(documents)),
    )


def test_writing_store_without_dictionary_logs_warning(spark, tmp_path, caplog):
    write(create_documents_df(spark, [(1, "a")]), tmp_path)
    assert (tmp_path / "dictionary.zdict").read_bytes() == b""
    assert [
        record.levelname
        for record in caplog.records
        if "without a dictionary" in record.message
    ] == ["WARNING"]


def test_read_shard_detects_dictionary_mismatch_and_corruption(tmp_path):
    path = str(tmp_path / "shard")
    write_shard(
        path,
        [pa.record_batch({"doc_id": [1], "ids": [bytes(range(200))]})],
        b"right",
        4,
    )
    with pytest.raises(ValueError, match="another dictionary"):
        list(read_shard(path, b"wrong"))
    # Simulate a corrupt byte, then a truncated file.
    original_bytes = Path(path).read_bytes()
    Path(path).write_bytes(original_bytes[:50] + b"\xff" + original_bytes[51:])
    with pytest.raises(zstandard.ZstdError):
        list(read_shard(path, b"right"))
    Path(path).write_bytes(original_bytes[:-3])
    with pytest.raises(ValueError, match="not a complete"):
        list(read_shard(path, b"right"))


@pytest.mark.side_by_side
def test_job_returns_checksums_of_stored_tokens(spark):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_rows(read_sample_documents())
    ]
    assert_same_rows(
        jobs.token_store(spark, get_sample_tables_dir("sf0.001")).drop("stored_bytes"),
        expected,
    )
