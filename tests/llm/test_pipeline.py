"""Test that each pipeline stage drops or redacts the expected documents and leaves clean ones unchanged."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from grantlens.distributed.staging import materialize_as_parquet
from tests.llm.corpora import make_paragraphs, prose
from tests.support import as_tuples

pytestmark = pytest.mark.side_by_side

CLEAN_DOC_IDS = range(100, 250)
TOXIC_DOC_IDS = range(300, 380)


def write_tables(directory, texts, labels):
    document_columns = {
        "doc_id": pa.array(list(texts), pa.int64()),
        "text": pa.array(list(texts.values()), pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(
            [None if doc_id % 2 else "site" for doc_id in texts], pa.string()
        ),
        "n_chars": pa.array(
            [text and len(text) or None for text in texts.values()], pa.int64()
        ),
        "score": pa.array(["clash"] * len(texts), pa.string()),
    }
    pq.write_table(pa.table(document_columns), directory / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(list(labels), pa.int64()),
        "toxic": pa.array(list(labels.values()), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), directory / "labels.parquet")
    return str(directory)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(9)
    long_line = prose(rng, 3000)
    # The toxic word and the password are fake test data.
    texts = {
        doc_id: f"{prose(rng, rng.randint(1, 40))} grobnak {prose(rng, 20)}"
        for doc_id in TOXIC_DOC_IDS
    }
    texts |= {doc_id: "\n".join(make_paragraphs(rng, 6)) for doc_id in CLEAN_DOC_IDS}
    texts |= {
        1: None,
        2: "",
        3: long_line,
        4: f"{long_line} ka",
        5: "ka password=7f3a9c1e5b2d8f60 lo",
        500: texts[100],
    }
    input_dir = write_tables(
        tmp_path,
        texts,
        {
            doc_id: int(doc_id in TOXIC_DOC_IDS)
            for doc_id in (*CLEAN_DOC_IDS, *TOXIC_DOC_IDS)
        },
    )

    documents_df, dropped_ids_by_stage = (
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        [],
    )
    before = texts
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize_as_parquet(stage(spark, documents_df, input_dir))
        assert documents_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        after = dict(as_tuples(documents_df.select("doc_id", "text")))
        dropped_ids_by_stage.append(set(before) - set(after))
        before = after
    assert dropped_ids_by_stage == [set(TOXIC_DOC_IDS), {500}, {2, 4}, set()]
    assert {
        doc_id: text for doc_id, text in after.items() if text != texts[doc_id]
    } == {5: "ka password=[SECRET] lo"}
    assert documents_df.filter("n_chars != length(text)").count() == 0
    assert {
        row.doc_id
        for row in corpus_pipeline.pack(spark, documents_df, input_dir).collect()
    } == set(after)


@pytest.mark.parametrize("texts, pieces", [({}, []), ({1: None, 2: None}, [(1, 1)])])
def test_end_to_end_with_empty_or_null_input(spark, tmp_path, texts, pieces):
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, texts, {}))
    assert as_tuples(packed_df.select("doc_id", "length")) == pieces
