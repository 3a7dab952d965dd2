"""Training sequence packing using best-two-fit bin packing (Friesen and Langston, 1991).

`tokenize_into_chunks` tokenizes documents, `pack_chunks` assigns the chunks to sequences, and
`assemble_sequences` concatenates their token ids.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize_as_parquet
from grantlens.functions.columns import make_unique_column_name
from grantlens.llm.batches import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
)
from grantlens.llm.expressions import select_ids_and_texts
from grantlens.llm.tokenizing import broadcast_encoder


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` tokens are split. The first chunk holds the remainder, and all
    later chunks are full. Null or empty text yields one chunk containing only `end_id`. Duplicate rows
    yield duplicate chunks, and other columns are ignored.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file, end_id)
    return select_ids_and_texts(documents).mapInArrow(
        lambda batches: (
            _split_into_chunks(batch, capacity)
            for batch in encoder.get().encode_batches(batches)
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, pool_pieces: int = 50_000
) -> DataFrame:
    """Bin-pack chunks into sequences of at most `capacity` tokens, adding `sequence_id` and `offset`.

    `chunks` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; other columns are preserved.
    Chunks are hash-partitioned into pools of about `pool_pieces`, and a task packs each pool using only
    the lengths. Every pool follows the corpus's length distribution, so each adds only a few extra sequences.

    Every row is assigned exactly once, including duplicate rows and null ids. Ties in length are broken
    by id, so the result does not depend on how the input is partitioned.
    """
    row_id_col = make_unique_column_name("serial", chunks)
    indexed_df = chunks.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    indexed_df = materialize_as_parquet(indexed_df)
    total_count, valid_count = indexed_df.select(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have a length from 1 to {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bin_ids, offsets = pack_best_two_fit(pool["length"].to_numpy(), capacity)
        base_sequence_id = pool["pool"][0].as_py() << 32
        return pa.table(
            {
                row_id_col: pool[row_id_col],
                "sequence_id": base_sequence_id + bin_ids,
                "offset": offsets,
            }
        )

    pool_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length"), max(1, ceil(total_count / pool_pieces))
    ).alias("pool")
    pools = indexed_df.select(row_id_col, "doc_id", "piece", "length", pool_id).groupBy(
        "pool"
    )
    assignments_df = pools.applyInArrow(
        pack_pool, f"{row_id_col} bigint, sequence_id bigint, offset bigint"
    )
    return lookup(
        indexed_df, materialize_as_parquet(assignments_df), row_id_col, even=True
    ).drop(row_id_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its chunks' ordered `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_two_fit(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset within that bin.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then swapped for
    the best-fitting pair of unpacked items, if that leaves less unused space.
    """
    unpacked = _UnpackedItems(lengths, capacity)
    bins = []
    while unpacked:
        items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            unpacked.take(length)
            items.append(length)
            free_space -= length
        if len(items) > 1 and (
            pair := unpacked.best_pair(items[-1] + 1, items[-1] + free_space)
        ):
            unpacked.put_back(items.pop())
            for length in pair:
                unpacked.take(length)
                items.append(length)
        bins.append(items)

    packed_lengths = np.array([length for items in bins for length in items], np.int64)
    items_per_bin = np.array([len(items) for items in bins], np.int64)
    bin_ids = np.repeat(np.arange(len(bins)), items_per_bin)
    starts = lengths_to_offsets(packed_lengths)
    offsets = starts[:-1] - starts[lengths_to_offsets(items_per_bin)[bin_ids]]
    packed_indices = np.empty(len(lengths), np.int64)
    packed_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_lengths, kind="stable"
    )
    return bin_ids[packed_indices], offsets[packed_indices]


class _UnpackedItems:
    """Counts of unpacked items by length. Available lengths are also tracked in a bitset and a reversed bitset."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._capacity = capacity
        self._counts = np.bincount(lengths, minlength=capacity + 1).tolist()
        self._present = self._mirrored = 0
        for length in np.unique(lengths).tolist():
            self._flip(length)

    def __bool__(self) -> bool:
        return self._present > 0

    def take(self, length: int) -> None:
        self._counts[length] -= 1
        if self._counts[length] == 0:
            self._flip(length)

    def put_back(self, length: int) -> None:
        self._counts[length] += 1
        if self._counts[length] == 1:
            self._flip(length)

    def longest(self, limit: int) -> int:
        """Return the largest available length up to `limit`, or 0 if there is none."""
        return _highest_bit(self._present, limit)

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the two available lengths with the largest sum in the inclusive range, or None.

        Ties go to the most balanced pair, which saves short items for later bins.
        """
        for total in range(max_total, min_total - 1, -1):
            candidate_bits = self._present & (
                self._mirrored >> (self._capacity - total)
            )
            half = total // 2 if self._counts[total // 2] > 1 else (total - 1) // 2
            if shorter := _highest_bit(candidate_bits, half):
                return total - shorter, shorter
        return None

    def _flip(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


def _highest_bit(bits: int, limit: int) -> int:
    return max((bits & ((2 << limit) - 1)).bit_length() - 1, 0)


def _split_into_chunks(batch: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    data, offsets = flatten_to_bytes(batch["ids"])
    token_counts = np.diff(offsets).astype(np.int64) // TOKEN_ID_DTYPE.itemsize
    chunk_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    ends = (
        token_counts[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(
                data, lengths_to_offsets(ends - starts) * TOKEN_ID_DTYPE.itemsize
            ),
        }
    )
