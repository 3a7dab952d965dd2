"""Exact top-k inner-product search by histogram selection.

Queries and candidates are hash-partitioned into blocks, and each task scores a pair of blocks. Scores are
not stored between passes. Instead, each pass builds a per-query histogram over the range known to contain
the kth score, and narrows the range to one bin. Once every range is a single value, a final pass keeps
the scores at or above that threshold.
"""

from collections.abc import Callable, Iterator
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grantlens.distributed.ranking import get_top_n_per_group
from grantlens.distributed.staging import materialize_as_parquet

# Up to this limit, every score and every score range width fits in 64 bits.
SCORE_LIMIT = 2**61

_EXACT_DOUBLE_LIMIT = 2.0**52
_NO_SCORE = np.iinfo(np.int64).min
_QUERY_BATCH_SIZE = 64

_Reducer = Callable[[dict, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale`, floor it and clamp to bigint. Null or non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        return F.when(F.abs(component) < inf, F.floor(component.cast("double") * scale))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = 256,
    query_block: int = 4096,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Ties are broken by
    ascending `vec_id`, and candidates with the query's own id are excluded. Shorter vectors are
    zero-padded. Duplicate candidates are ranked separately, and duplicate queries each get their own results.

    Rows with a null id, vector or component are dropped. Vectors may be of any size: scores are exact up
    to an absolute value of `SCORE_LIMIT` and clamped beyond it. The result is empty if there are no
    queries or no candidates.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    candidates = materialize_as_parquet(_filter_valid_vectors(candidates))
    queries = materialize_as_parquet(
        _filter_valid_vectors(queries).withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    (n_queries, max_query_norm), (n_candidates, max_candidate_norm) = (
        df.select(F.count("*"), F.zeroifnull(F.max("norm"))).first()
        for df in (queries, candidates)
    )
    block_join = _BlockCrossJoin(
        candidates,
        max(1, ceil(n_queries / query_block)),
        max(1, ceil(n_candidates / candidate_block)),
    )

    def compute_histogram(
        query: dict, scores: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count scores per bin, down to the block's local kth score. The global kth cannot be in a lower bin."""
        scores_in_range = scores[
            (scores >= query["low"]) & (scores < query["low"] + query["width"])
        ]
        counts = np.bincount(
            (scores_in_range - query["low"]) // -(-query["width"] // bins)
        )
        nonempty_bins = np.flatnonzero(counts)[::-1]
        nonempty_bins = nonempty_bins[
            : np.searchsorted(np.cumsum(counts[nonempty_bins]), query["wanted"]) + 1
        ]
        return nonempty_bins, counts[nonempty_bins]

    def select_top_candidates(
        query: dict, scores: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select all candidates above the kth score, plus as many ties as could be needed to reach k."""
        ties = np.flatnonzero(scores == query["low"])[: query["wanted"]]
        selected = np.concatenate([np.flatnonzero(scores > query["low"]), ties])
        return ids[selected], scores[selected]

    # By the Cauchy-Schwarz inequality, scores are bounded by the product of the norms.
    score_bound = F.ceil(
        F.least(F.col("norm") * max_candidate_norm, F.lit(float(SCORE_LIMIT)))
    )
    ranges = queries.withColumns(
        {
            "low": -score_bound,
            "width": 2 * score_bound + 1,
            "wanted": F.lit(k).cast("bigint"),
        }
    )
    max_width = 2 * ceil(min(max_query_norm * max_candidate_norm, SCORE_LIMIT)) + 1
    while max_width > 1:
        ranges = materialize_as_parquet(
            _narrow_score_ranges(
                ranges, block_join.scan(ranges, compute_histogram, "bin", "count"), bins
            )
        )
        max_width = -(-max_width // bins)

    ranked = get_top_n_per_group(
        block_join.scan(ranges, select_top_candidates, "vec_id", "score"),
        ["query"],
        [F.desc("score"), "vec_id"],
        k,
    )
    with_query_ids = ranked.join(
        queries.select("query", F.col("vec_id").alias("query_id")), "query"
    )
    return with_query_ids.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows that can be scored and add `norm`, an upper bound on the L2 norm that allows for rounding error."""
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    l2_norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return typed.withColumn("norm", l2_norm * (1 + 1e-6) + 1).dropna(
        subset=["vec_id", "norm"]
    )


def _narrow_score_ranges(
    ranges: DataFrame, histograms: DataFrame, bins: int
) -> DataFrame:
    """Narrow each range to the bin containing its `wanted`-th score, or its lowest score if it has fewer."""
    bin_counts = histograms.groupBy("query", "bin").agg(F.sum("count").alias("count"))
    higher_bins = (
        Window.partitionBy("query")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count_above = F.zeroifnull(F.sum("count").over(higher_bins)).alias("above")
    cumulative_counts = bin_counts.select(
        "query", F.struct("bin", count_above).alias("step")
    )
    joined = ranges.join(
        cumulative_counts.groupBy("query").agg(F.collect_list("step").alias("steps")),
        "query",
    )
    target_bin = F.array_min(
        F.filter("steps", lambda step: step["above"] < F.col("wanted"))
    )
    bin_width = F.expr(f"(width + {bins - 1}) div {bins}")
    bin_offset = target_bin["bin"] * bin_width
    return joined.withColumns(
        {
            "low": F.col("low") + bin_offset,
            "width": F.least(bin_width, F.col("width") - bin_offset),
            "wanted": F.col("wanted") - target_bin["above"],
        }
    ).drop("steps")


class _BlockCrossJoin:
    """Cross join of query blocks and candidate blocks that broadcasts neither side."""

    def __init__(
        self, candidates: DataFrame, n_query_blocks: int, n_candidate_blocks: int
    ):
        self._blocks = {
            "query_block": n_query_blocks,
            "candidate_block": n_candidate_blocks,
        }
        self._candidates = self._tiles(candidates, "candidate_block", "query_block")

    def scan(
        self, queries: DataFrame, reducer: _Reducer, *output_cols: str
    ) -> DataFrame:
        """Score all pairs. `reducer` maps a query's scores in one block, sorted by id, to the two `output_cols`."""
        schema = pa.schema((name, pa.int64()) for name in ("query", *output_cols))

        def scan_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            candidate_table = candidate_table.sort_by("vec_id")
            ids = candidate_table["vec_id"].to_numpy()
            results = [np.empty((3, 0), np.int64)]
            for query, scores in zip(
                query_table.drop_columns("vector").to_pylist(),
                _score_rows(query_table, candidate_table),
            ):
                scores[ids == query["vec_id"]] = _NO_SCORE
                first_col, second_col = reducer(query, scores, ids)
                results.append(
                    np.stack(
                        [np.full(len(first_col), query["query"]), first_col, second_col]
                    )
                )
            return pa.table(list(np.hstack(results)), schema=schema)

        tiles = self._tiles(queries, "query_block", "candidate_block").cogroup(
            self._candidates
        )
        return tiles.applyInArrow(scan_tile, from_arrow_schema(schema))

    def _tiles(
        self, df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        block_id = F.pmod(F.xxhash64("vec_id", "vector"), self._blocks[block_col]).cast(
            "int"
        )
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(self._blocks[other_block_col] - 1))
        )
        return (
            df.withColumn(block_col, block_id)
            .withColumn(other_block_col, other_block_ids)
            .groupBy(*self._blocks)
        )


def _score_rows(queries: pa.Table, candidates: pa.Table) -> Iterator[np.ndarray]:
    """Yield each query's exact scores, using the much faster float64 when it can represent every sum exactly.

    Pairs that might overflow 64 bits are recomputed with Python's arbitrary-precision integers.
    """
    if not (len(queries) and len(candidates)):
        return
    query_norms, candidate_norms = (
        table["norm"].to_numpy() for table in (queries, candidates)
    )
    score_bounds = query_norms * candidate_norms.max()
    dtype = np.float64 if score_bounds.max() < _EXACT_DOUBLE_LIMIT else np.int64
    width = min(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    query_matrix, candidate_matrix = (
        _to_padded_matrix(table["vector"], width, dtype)
        for table in (queries, candidates)
    )
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        for row, scores in enumerate(
            (
                query_matrix[start : start + _QUERY_BATCH_SIZE] @ candidate_matrix.T
            ).astype(np.int64),
            start,
        ):
            if score_bounds[row] > SCORE_LIMIT:
                may_overflow = query_norms[row] * candidate_norms > SCORE_LIMIT
                exact_scores = candidate_matrix[may_overflow].astype(
                    object
                ) @ query_matrix[row].astype(object)
                scores[may_overflow] = exact_scores.clip(-SCORE_LIMIT, SCORE_LIMIT)
            yield scores


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """Stack the vectors into a matrix, truncating or zero-padding each to `width` components."""
    matrix = np.zeros((len(vectors), width), dtype)
    if width:
        truncated = pc.list_slice(vectors, 0, width)
        has_value = (
            np.arange(width) < pc.list_value_length(truncated).to_numpy()[:, None]
        )
        matrix[has_value] = pc.list_flatten(truncated).to_numpy()
    return matrix
