"""Compressed storage for a tokenized corpus, with random access to individual documents.

Short documents compress poorly on their own, and large blocks must be decompressed in full. A shared
zstandard dictionary avoids both problems. A store is a directory containing:

* ``dictionary.zdict``, trained on serialized token id arrays;
* one shard per `doc_id` range, in the format described in `grantlens.llm.token_shards`;
* ``manifest.parquet``, which lists the shards with their ranges and the dictionary's hash.

Each task attempt writes its shard under a unique name. The manifest is written last and lists only shards
from successful attempts, so a lost executor leaves at worst an orphaned file.
"""

import logging
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from grantlens.distributed.files import Location
from grantlens.llm.batches import TOKEN_ID_DTYPE
from grantlens.llm.expressions import select_ids_and_texts, indices, let
from grantlens.llm.sampling import sample_bottom_k
from grantlens.llm.token_shards import (
    COMPRESSION_LEVEL,
    open_file,
    read_shard,
    write_shard,
)
from grantlens.llm.tokenizing import broadcast_encoder, tokenize

_LOG = logging.getLogger(__name__)

_DICTIONARY = "dictionary.zdict"
_MANIFEST = "manifest.parquet"
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, stored_bytes bigint, ids binary"
)


def write_token_store(
    documents: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    dictionary_bytes: int = 112 << 10,
    sample_texts: int = 4000,
    sample_text_bytes: int = 4096,
) -> None:
    """Tokenize each full text, append `end_id`, and write the token ids in ascending `doc_id` order.

    The dictionary is trained on up to `sample_texts` texts of at most `sample_text_bytes`, since short
    documents benefit from it most. If there are too few, the sample is supplemented with chunks of that size
    from longer texts. If there is still too little to train on, a warning is logged and the dictionary is empty.
    The sample affects only the file sizes.

    Null texts are stored as empty texts, and duplicate rows are preserved. Null ids sort first, and ties
    are ordered by text. Other columns are ignored. Empty input produces a store with no shards.
    `store_dir` must be new or empty, and on a filesystem accessible to both Spark and PyArrow.
    """
    spark = documents.sparkSession
    texts_df = select_ids_and_texts(documents)
    target = Location(spark, store_dir)
    if target.children():
        raise FileExistsError(f"{store_dir} is not empty")
    target.create()
    store_dir = target.uri()
    id_width = (
        2
        if max(end_id + 1, Tokenizer.from_file(tokenizer_file).get_vocab_size())
        <= 1 << 16
        else 4
    )
    sample_df = tokenize(
        _sample_dictionary_texts(texts_df, sample_texts, sample_text_bytes),
        tokenizer_file,
        end_id,
    )
    dictionary = _train_dictionary(sample_df, dictionary_bytes, id_width)
    with open_file(f"{store_dir}/{_DICTIONARY}", writing=True) as file:
        file.write(dictionary)
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            shard = TaskContext.get().partitionId()
            file_name = f"shard-{shard:06}-{uuid4().hex}.tokens"
            encoded = encoder.get().encode_batches(chain([first_batch], batches))
            index = write_shard(
                f"{store_dir}/{file_name}", encoded, dictionary, id_width
            )
            row = (
                shard,
                file_name,
                index["doc_id"].min(),
                index["doc_id"].max(),
                len(index),
                index["n_tokens"].sum(),
            )
            yield pa.record_batch([[value] for value in row], schema=_SHARD_SCHEMA)

    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    manifest_df = sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_SHARD_SCHEMA)
    )
    # The global window is small: one row per shard.
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df.select(
        "*",
        F.zeroifnull(F.sum("n_tokens").over(preceding_window)).alias("start"),
        F.lit(sha256(dictionary).hexdigest()).alias("dictionary_sha256"),
    ).write.parquet(f"{store_dir}/{_MANIFEST}")


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all stored documents, or only those in `doc_ids` without reading any other frames.

    The columns are `doc_id`, `start` (token offset within the store), `n_tokens`, `stored_bytes` and
    `ids` (little-endian uint32). A corrupt frame or mismatched dictionary raises an error.
    """
    store_dir = Location(spark, store_dir).uri()
    with open_file(f"{store_dir}/{_DICTIONARY}") as file:
        dictionary = file.read()
    manifest_df = spark.read.parquet(f"{store_dir}/{_MANIFEST}")
    requested_ids = None if doc_ids is None else list(doc_ids)
    if requested_ids is not None:
        min_id = F.col("first_doc_id")
        max_id = F.col("last_doc_id")
        manifest_df = manifest_df.where(
            F.exists(
                F.lit(requested_ids).cast("array<bigint>"),
                lambda x: x.between(min_id, max_id),
            )
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_shard(
                f"{store_dir}/{shard['file']}",
                dictionary,
                shard["start"],
                requested_ids,
            )

    shard_files_df = manifest_df.select("file", "start").repartition(
        max(manifest_df.count(), 1)
    )
    return shard_files_df.mapInArrow(read_shards, _DOCUMENT_SCHEMA)


def _sample_dictionary_texts(
    df: DataFrame, n_samples: int, max_bytes: int
) -> DataFrame:
    """Sample up to `n_samples` texts of 1 to `max_bytes` bytes, filling any shortfall with chunks of longer texts."""
    size = F.octet_length("text")
    is_short = size.between(1, max_bytes)
    is_long = size > max_bytes
    chunks_per_text = F.ceil(F.try_divide(size, F.lit(max_bytes))).cast("int")
    n_short, n_chunks = df.agg(
        F.count_if(is_short), F.sum(F.when(is_long, chunks_per_text))
    ).first()
    short_df = sample_bottom_k(
        df.where(is_short).withColumn("lot", F.xxhash64("doc_id", "text")),
        n_samples,
        n_short,
    )
    if n_short >= n_samples or not n_chunks:
        return short_df

    def split_into_chunks(data: Column) -> Column:
        return F.transform(
            indices(chunks_per_text),
            lambda i: F.substring(data, i * max_bytes + 1, max_bytes),
        )

    exploded_chunks = F.posexplode(
        let(F.col("text").cast("binary"), split_into_chunks)
    ).alias("number", "piece")
    chunks_df = df.where(is_long).select("doc_id", exploded_chunks)
    hashed_df = chunks_df.select(
        "doc_id",
        F.col("piece").cast("string").alias("text"),
        F.xxhash64("*").alias("lot"),
    )
    return short_df.unionByName(
        sample_bottom_k(hashed_df, n_samples - n_short, n_chunks)
    )


def _train_dictionary(
    sample_df: DataFrame, dictionary_bytes: int, id_width: int
) -> bytes:
    """Train a zstandard dictionary on the sampled ids. Return empty bytes on failure, e.g. too few samples."""
    id_arrays = sorted(sample_df.select("ids").toArrow()["ids"].to_pylist())
    serialized = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).astype(f"<u{id_width}").tobytes()
        for ids in id_arrays
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, serialized, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError as error:
        _LOG.warning(
            "Storing without a dictionary, since training on %d samples failed: %s",
            len(serialized),
            error,
        )
        return b""
