"""Encode texts into their n-best segmentations and decode token ids back to text.

A text's lattice splits into independent fragments at character boundaries that no piece can span, so the
forward pass runs once per distinct fragment. The n best paths of the full text can differ from the best path
only in the n - 1 fragments with the lowest regret, so the backward search is restricted to those fragments.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.batches import (
    TOKEN_ID_DTYPE,
    FragmentCache,
    WorkerSingleton,
    slice_by_bytes,
    split_texts,
    flatten_to_bytes,
    limit_batch_bytes,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from grantlens.llm.expressions import select_ids_and_texts
from grantlens.llm.segmentation.lattice import NO_ALTERNATIVE, Lattice
from grantlens.llm.segmentation.vocabulary import SCORE_UNIT, Vocabulary

_BATCH_BYTES = 2 << 20
_LATTICE_BYTES = 64 << 10


def n_best_segmentations(documents: DataFrame, model_file: str, n: int) -> DataFrame:
    """Return up to `n` most likely segmentations of each full text, one per row.

    The columns are `doc_id`, `rank` (1-based), `score` (log probability), `n_pieces`, `ids`
    (little-endian uint32) and `lossless` (whether the ids decode back to the original text, which the
    model's normalization can prevent). Tie-breaking between equal scores depends only on the text.

    A null or empty text yields one segmentation with no pieces. Duplicate input rows produce duplicate
    output rows, and other columns are ignored. No shuffle is required.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    limit_batch_bytes(documents.sparkSession)
    segmenter = WorkerSingleton(
        documents.sparkSession, Segmenter, Path(model_file).read_bytes(), n
    )
    return select_ids_and_texts(documents).mapInArrow(
        lambda batches: segmenter.get().segment_batches(batches),
        "doc_id bigint, rank int, score double, n_pieces bigint, ids binary, lossless boolean",
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode the serialized `ids` into `text`, which is null if `ids` is null or ends in a partial id.

    Control and out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    All rows and other columns are preserved.
    """
    limit_batch_bytes(df.sparkSession)
    vocabulary = WorkerSingleton(
        df.sparkSession, Vocabulary, Path(model_file).read_bytes()
    )

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.concat_arrays(
                [
                    vocabulary.get().decode(ids[chunk])
                    for chunk in slice_by_bytes(ids, _BATCH_BYTES)
                ]
            )

    has_valid_length = F.length("ids") % TOKEN_ID_DTYPE.itemsize == 0
    decoded = decode_udf(F.when(has_valid_length, F.col("ids")).otherwise(F.lit(b"")))
    return df.withColumn(
        "text", F.when(has_valid_length, F.make_valid_utf8(decoded.cast("string")))
    )


class Segmenter:
    """Segments batches of texts within one task."""

    def __init__(self, model_proto: bytes, n: int):
        self._vocabulary = Vocabulary(model_proto)
        self._n = n
        self._best_paths = FragmentCache(partial(_forward_pass, self._vocabulary))

    def segment_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Segment batches of `doc_id` and `text`. See `n_best_segmentations` for the output schema."""
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            row_indices, ranks, scores, ids = zip(*self._segment(batch["text"]))
            ids = pa.array(ids, pa.binary())
            source_rows = batch.take(list(row_indices))
            yield pa.record_batch(
                {
                    "doc_id": source_rows["doc_id"],
                    "rank": np.array(ranks, np.int32),
                    "score": np.array(scores) * SCORE_UNIT,
                    "n_pieces": pc.binary_length(ids).to_numpy().astype(np.int64)
                    // TOKEN_ID_DTYPE.itemsize,
                    "ids": ids,
                    "lossless": pc.equal(
                        self._vocabulary.decode(ids),
                        source_rows["text"].cast(pa.binary()),
                    ),
                }
            )

    def _segment(self, texts: pa.Array) -> Iterator[tuple[int, int, int, bytes]]:
        """Yield (text index, rank, score, serialized ids) for each segmentation."""
        fragments, offsets = split_texts(
            self._vocabulary.normalize(texts), self._vocabulary.forced_cuts
        )
        best_paths = self._best_paths(fragments)
        best_ids, id_offsets = flatten_to_bytes(best_paths.field("ids"))
        scores = best_paths.field("score").to_numpy()
        regrets = best_paths.field("regret").to_numpy()
        total_scores = np.diff(lengths_to_offsets(scores)[offsets])

        candidates_by_text = [
            start + self._least(regrets[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        lattice = Lattice(
            self._vocabulary, fragments.take(np.concatenate(candidates_by_text))
        )
        candidate_offsets = lengths_to_offsets(
            [len(candidates) for candidates in candidates_by_text]
        )
        for i, candidates in enumerate(candidates_by_text):
            starts, ends = (
                id_offsets[[offsets[i], *candidates + 1]],
                id_offsets[[*candidates, offsets[i + 1]]],
            )
            parts = [b""] * (2 * len(candidates) + 1)
            parts[0::2] = [best_ids[start:end] for start, end in zip(starts, ends)]
            fixed_score = total_scores[i] - scores[candidates].sum()
            paths = islice(
                lattice.paths(range(candidate_offsets[i], candidate_offsets[i + 1])),
                self._n,
            )
            for rank, (score, ids) in enumerate(paths, 1):
                parts[1::2] = [
                    np.array(fragment_ids, TOKEN_ID_DTYPE) for fragment_ids in ids
                ]
                yield i, rank, fixed_score + score, b"".join(parts)

    def _least(self, regrets: np.ndarray) -> np.ndarray:
        """Return the sorted indices of up to n - 1 lowest-regret fragments that have an alternative path."""
        indices = np.sort(np.argsort(regrets, kind="stable")[: self._n - 1])
        return indices[regrets[indices] < NO_ALTERNATIVE]


def _forward_pass(vocabulary: Vocabulary, fragments: pa.Array) -> pa.StructArray:
    chunks = list(slice_by_bytes(fragments, _LATTICE_BYTES)) or [slice(0)]
    return pa.concat_arrays(
        [Lattice(vocabulary, fragments[chunk]).best_paths() for chunk in chunks]
    )
