"""Reader and writer for the token shard file format.

A shard stores documents in ascending `doc_id` order. All numbers are little-endian.

======  ====================================================================================
frames  One zstandard frame of token ids per document, compressed with the shared dictionary
index   One `INDEX_ENTRY_DTYPE` record per document
footer  Dictionary SHA-256, document count, bytes per token id, and magic bytes
======  ====================================================================================
"""

import struct
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard

from grantlens.llm.batches import TOKEN_ID_DTYPE, flatten_to_bytes, lengths_to_offsets

INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("id_is_null", "?"),
        ("first_byte", "<i8"),
        ("n_bytes", "<u4"),
        ("first_token", "<i8"),
        ("n_tokens", "<u4"),
    ]
)
COMPRESSION_LEVEL = 3

_FOOTER_FORMAT = "<32sQB7s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC_BYTES = b"ZDTOK01"
_BATCH_TOKENS = 2 << 20


def open_file(uri: str, writing: bool = False) -> pa.NativeFile:
    """Open a file on any filesystem PyArrow supports. As in Spark, paths do not need escaping."""
    if uri.startswith("file:") or "://" not in uri:
        filesystem = pyarrow.fs.LocalFileSystem()
        path = uri.removeprefix("file://").removeprefix("file:")
    else:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    return (
        filesystem.open_output_stream(path, compression=None)
        if writing
        else filesystem.open_input_file(path)
    )


def write_shard(
    uri: str, batches: Iterable[pa.RecordBatch], dictionary: bytes, id_width: int
) -> np.ndarray:
    """Write batches of `doc_id` and `ids` to a shard and return its index. Requires at least one batch."""
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    index_chunks = []
    with open_file(uri, writing=True) as file:
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["ids"])
            ids, bounds = (
                data.view(TOKEN_ID_DTYPE).astype(f"<u{id_width}"),
                (offsets // TOKEN_ID_DTYPE.itemsize).tolist(),
            )
            frames = [
                compressor.compress(ids[start:end])
                for start, end in zip(bounds, bounds[1:])
            ]
            file.write(b"".join(frames))
            entries = np.zeros(len(batch), INDEX_ENTRY_DTYPE)
            entries["doc_id"], entries["id_is_null"] = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_null(),
            )
            entries["n_bytes"], entries["n_tokens"] = [
                len(frame) for frame in frames
            ], np.diff(bounds)
            index_chunks.append(entries)
        index = np.concatenate(index_chunks)
        index["first_byte"] = lengths_to_offsets(index["n_bytes"])[:-1]
        index["first_token"] = lengths_to_offsets(index["n_tokens"])[:-1]
        file.write(index.tobytes())
        file.write(
            struct.pack(
                _FOOTER_FORMAT,
                sha256(dictionary).digest(),
                len(index),
                id_width,
                _MAGIC_BYTES,
            )
        )
    return index


def read_shard(
    uri: str, dictionary: bytes, token_offset: int = 0, doc_ids: list[int] | None = None
) -> Iterator[pa.RecordBatch]:
    """Read all documents, or seek to those in `doc_ids`. `token_offset` is the token count of preceding shards."""
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    with open_file(uri) as file:
        index, id_width = _read_index(file, uri, dictionary)
        if doc_ids is not None:
            index = index[np.isin(index["doc_id"], doc_ids) & ~index["id_is_null"]]
        for entries in _split_contiguous_runs(index):
            compressed = file.read_at(
                int(entries["n_bytes"].sum()), int(entries["first_byte"][0])
            )
            bounds = lengths_to_offsets(entries["n_bytes"]).tolist()
            frames = (
                decompressor.decompress(compressed[start:end])
                for start, end in zip(bounds, bounds[1:])
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
                    ),
                    "start": entries["first_token"] + token_offset,
                    "n_tokens": entries["n_tokens"].astype(np.int64),
                    "stored_bytes": entries["n_bytes"].astype(np.int64),
                    "ids": [
                        np.frombuffer(frame, f"<u{id_width}")
                        .astype(TOKEN_ID_DTYPE)
                        .tobytes()
                        for frame in frames
                    ],
                }
            )


def _read_index(
    file: pa.NativeFile, uri: str, dictionary: bytes
) -> tuple[np.ndarray, int]:
    footer_offset = file.size() - _FOOTER_BYTES
    footer = file.read_at(_FOOTER_BYTES, max(footer_offset, 0))
    if footer_offset < 0 or not footer.endswith(_MAGIC_BYTES):
        raise ValueError(f"{uri} is not a complete token shard")
    digest, n_documents, id_width, _ = struct.unpack(_FOOTER_FORMAT, footer)
    if digest != sha256(dictionary).digest():
        raise ValueError(
            f"{uri} was written with another dictionary, whose SHA-256 is {digest.hex()}"
        )
    index_size = n_documents * INDEX_ENTRY_DTYPE.itemsize
    return (
        np.frombuffer(
            file.read_at(index_size, footer_offset - index_size), INDEX_ENTRY_DTYPE
        ),
        id_width,
    )


def _split_contiguous_runs(index: np.ndarray) -> list[np.ndarray]:
    """Split index entries into runs of contiguous frames, each fetched in one read and emitted as one batch."""
    has_gap = np.diff(index["first_byte"]) != index["n_bytes"][:-1]
    is_batch_boundary = np.diff(index["first_token"] // _BATCH_TOKENS) > 0
    return (
        np.split(index, np.flatnonzero(has_gap | is_batch_boundary) + 1)
        if len(index)
        else []
    )
