"""Tokenize documents using a Hugging Face ``tokenizers`` file.

Most words in a corpus recur, so texts are split at boundaries that no token can span, and each distinct
fragment is encoded once per worker and cached. The resulting ids match those from encoding the full text.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from grantlens.llm.batches import (
    TOKEN_ID_DTYPE,
    FragmentCache,
    WorkerSingleton,
    to_binary_array,
    slice_by_bytes,
    split_texts,
    flatten_to_bytes,
    limit_batch_bytes,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from grantlens.llm.expressions import select_ids_and_texts

_BATCH_BYTES = 1 << 20
# Inserting into the cache copies it, so peak memory per worker is a multiple of this size.
_CACHE_BYTES = 10 << 20
_LIBRARY_CALL_BYTES = 2 << 10

# Byte class flags. Visible bytes are printable ASCII and UTF-8 leading bytes, except the four that can start
# Unicode whitespace. "<" and "[" are excluded: they may open a special token, which terminates the preceding text.
_VISIBLE, _LETTER, _MARK = 1, 2, 4
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _VISIBLE
_BYTE_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] |= _LETTER
_BYTE_KINDS[list(b".,;:!?")] |= _MARK
_BYTE_KINDS[list(b"<[")] = 0

# Covers every type of split point, in contexts where tokenizers are known to differ.
_PROBE_TEXT = "It's one of the  best, e.g. No. 12!\nNext line:\n\n\tcafé été; a \nb.\r\nEnd?\n(x) "


class TextEncoder:
    """Encodes texts without adding special tokens and appends `end_id` to each.

    Falls back to encoding full texts if encoding in fragments gives different ids on the probe texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        self._encode_whole = partial(_encode_whole, tokenizer)
        self._cache = FragmentCache(self._encode_whole, _CACHE_BYTES)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array(
            [_PROBE_TEXT, *(f"a\n\n{token}  {token} b" for token in added_tokens)]
        )
        self.cuts_texts = self._encode_in_fragments(probe_texts) == self._encode_whole(
            probe_texts
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode batches of `doc_id` and `text` into batches of `doc_id` and serialized `ids`."""
        encode = self._encode_in_fragments if self.cuts_texts else self._encode_whole
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            ids = pc.binary_join_element_wise(encode(batch["text"]), self._end, b"")
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
        # Python workers are reused across tasks, so release pooled Arrow memory that the next task may not need.
        pa.default_memory_pool().release_unused()

    def _encode_in_fragments(self, texts: pa.Array) -> pa.Array:
        fragments, text_offsets = split_texts(texts, _find_token_boundaries)
        data, id_offsets = flatten_to_bytes(self._cache(fragments))
        return to_binary_array(data, id_offsets[text_offsets])


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> WorkerSingleton[TextEncoder]:
    """Return a per-worker `TextEncoder` for use in tasks. Only the driver needs the tokenizer file."""
    limit_batch_bytes(spark)
    return WorkerSingleton(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return the `doc_id` and token `ids` (little-endian uint32) of each input row.

    The ids cover the full text and end with `end_id`. A null or empty text yields only `end_id`.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file, end_id)
    return select_ids_and_texts(documents).mapInArrow(
        lambda batches: encoder.get().encode_batches(batches),
        "doc_id bigint, ids binary",
    )


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encoded_chunks = [pa.array([], pa.binary())]
    for chunk in slice_by_bytes(texts, _LIBRARY_CALL_BYTES):
        strings = texts[chunk].cast(pa.string()).to_pylist()
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
            * TOKEN_ID_DTYPE.itemsize
        )
        encoded_chunks.append(
            to_binary_array(
                np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), offsets
            )
        )
    return pa.concat_arrays(encoded_chunks)


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points.

    Splits fall before a space that precedes a word, on both sides of a newline that precedes a word,
    and before punctuation that follows a letter.
    """
    flags = _BYTE_KINDS[data]
    next_is_visible = (flags[1:] & _VISIBLE) > 0
    line_breaks = (data[:-1] == ord("\n")) & next_is_visible
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = ((data[:-1] == ord(" ")) & next_is_visible) | line_breaks
    is_boundary[1:] |= (
        ((flags[:-1] & _LETTER) > 0) & ((flags[1:] & _MARK) > 0)
    ) | line_breaks
    return is_boundary
