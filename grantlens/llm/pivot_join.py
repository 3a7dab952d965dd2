"""Hamming-distance similarity join on 64-bit fingerprints using pivot filtering.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound
on their distance (Mico, Oncina and Vidal, 1994). Distances to fixed pivots are computed for each fingerprint,
pairs whose lower bound exceeds the threshold are pruned, and the remaining candidates are verified exactly.

Pivots prune only a constant fraction of the pairs, which alone would leave the work quadratic. Fingerprints
are therefore bucketed by blocks of bits, so that every pair within the threshold shares at least one bucket.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.components import compute_star_edges
from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize

PIVOTS = np.random.default_rng(0).integers(0, 1 << 64, 16, dtype=np.uint64)

_BUCKET_ROWS = 256
_MAX_PENDING_EDGES = 100_000


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_slice: int = 1000
) -> DataFrame:
    """Return (`node`, `neighbour`) edges spanning the connected components formed by pairs within `max_distance`.

    `fingerprints` must have distinct values in the bigint column `fingerprint`. To handle skew, buckets
    larger than `rows_per_slice` are split into slices, and each pair of slices forms a cell that any task
    can process. A task emits a spanning forest rather than all pairs, so its edges never outnumber its input rows.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be from 0 to 31 bits")
    masks = build_bucket_masks(fingerprints.count(), max_distance)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = fingerprints.withColumn("bucket", F.explode(F.array(*bucket_keys)))
    slice_counts_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / rows_per_slice).alias("slices")
    )
    bucketed_df = lookup(
        bucketed_df,
        materialize(slice_counts_df.filter(F.col("slices") > 1)),
        "bucket",
        "left",
    ).fillna(1, "slices")

    slice_id = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    other_slice_id = F.col("other")
    cells_df = (
        bucketed_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        .filter((slice_id != other_slice_id) | (F.col("slices") == 1))
        .select(
            F.xxhash64(
                "bucket",
                F.least(slice_id, other_slice_id),
                F.greatest(slice_id, other_slice_id),
            ).alias("cell"),
            "fingerprint",
        )
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_ids, values in _rebatch_by_cell(batches):
            yield pa.record_batch(
                list(_find_edges_in_cells(cell_ids, values, max_distance)),
                names=["node", "neighbour"],
            )

    partitioned_df = cells_df.repartition("cell").sortWithinPartitions("cell")
    return partitioned_df.mapInArrow(
        find_partition_edges, "node bigint, neighbour bigint"
    )


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within `max_distance` match under at least one.

    Such a pair differs in at most `max_distance` blocks, so each combination of the remaining blocks is a mask.
    More blocks give more but wider masks; this uses the fewest that keep buckets small for `num_fingerprints`.
    """
    for num_blocks in range(max_distance + 1, 65):
        if (
            num_fingerprints >> (64 * (num_blocks - max_distance) // num_blocks)
            <= _BUCKET_ROWS
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into arrays of cell ids and fingerprints without splitting any cell."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _find_edges_in_cells(
    cell_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find edges in all cells at once: sort by distance to the first pivot and compare rows at increasing offsets."""
    pivot_distances = np.bitwise_count(
        PIVOTS[:, None] ^ fingerprints.view(np.uint64)
    ).view(np.int8)
    order = np.lexsort((pivot_distances[0], cell_ids))
    cell_ids = cell_ids[order]
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances[:, order]

    edges = np.empty((2, 0), np.int64)
    rows, offset = np.arange(len(fingerprints)), 0
    while rows.size:
        offset += 1
        rows = rows[rows + offset < len(fingerprints)]
        rows = rows[
            (cell_ids[rows + offset] == cell_ids[rows])
            & (
                pivot_distances[0, rows + offset] - pivot_distances[0, rows]
                <= max_distance
            )
        ]
        lower_bound = np.abs(
            pivot_distances.take(rows, axis=1)
            - pivot_distances.take(rows + offset, axis=1)
        ).max(axis=0)
        candidates = rows[lower_bound <= max_distance]
        pairs = np.stack([fingerprints[candidates], fingerprints[candidates + offset]])
        is_match = (
            np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        )
        edges = np.hstack([edges, pairs[:, is_match]])
        if edges.shape[1] > _MAX_PENDING_EDGES:
            edges = np.stack(compute_star_edges(*edges))
    return compute_star_edges(*edges)
