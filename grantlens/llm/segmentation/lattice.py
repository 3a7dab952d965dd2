"""Forward Viterbi and backward A* search over subword lattices (Soong and Huang, 1991; Kudo, 2018)."""

import heapq
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from grantlens.llm.batches import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
)
from grantlens.llm.segmentation.vocabulary import Vocabulary

NO_ALTERNATIVE = 1 << 60


class Lattice:
    """Segmentation lattices for a batch of non-empty strings, with the Viterbi forward score of each node.

    A string of n bytes has its own n + 1 nodes. Edges are sorted by target node.
    """

    def __init__(self, vocabulary: Vocabulary, strings: pa.Array):
        data, offsets = flatten_to_bytes(strings)
        starts, ends, ids = vocabulary.edges(data, offsets)
        order = np.argsort(ends, kind="stable")
        string_idx = np.repeat(np.arange(len(strings)), np.diff(offsets))[starts[order]]
        self._sources = starts[order] + string_idx
        self._targets = ends[order] + string_idx
        self._ids = ids[order]
        self._scores = vocabulary.scores[self._ids]
        self._first_nodes = offsets + np.arange(len(offsets))
        self._first_edges = lengths_to_offsets(
            np.bincount(self._targets, minlength=self._first_nodes[-1])
        )
        self._forward = self._viterbi(self._targets - self._first_nodes[string_idx])
        # An edge's regret is the score lost by reaching its target through that edge instead of the best one.
        self._regrets = (
            self._forward[self._targets] - self._forward[self._sources] - self._scores
        )

    def best_paths(self) -> pa.StructArray:
        """Return each string's best path: its `ids`, `score` and `regret` (score gap to the second-best path)."""
        regrets = self._regrets.copy()
        best_edge = np.full(len(self._forward), -1)
        np.maximum.at(
            best_edge, self._targets[regrets == 0], np.flatnonzero(regrets == 0)
        )
        last_nodes = self._first_nodes[1:] - 1
        on_path = np.zeros(len(best_edge), bool)
        nodes = last_nodes
        while (nodes := nodes[best_edge[nodes] >= 0]).size:
            on_path[nodes] = True
            nodes = self._sources[best_edge[nodes]]

        path_edges = best_edge[on_path]
        # The second-best path follows an optimal prefix, then merges into the best path through a different edge.
        regrets[path_edges] = NO_ALTERNATIVE
        regrets[~on_path[self._targets]] = NO_ALTERNATIVE
        id_offsets = (
            lengths_to_offsets(on_path)[self._first_nodes] * TOKEN_ID_DTYPE.itemsize
        )
        columns = {
            "ids": to_binary_array(
                self._ids[path_edges].astype(TOKEN_ID_DTYPE), id_offsets
            ),
            "score": self._forward[last_nodes],
            "regret": np.minimum.reduceat(
                regrets, self._first_edges[self._first_nodes[:-1]]
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def paths(self, string_range: range) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (score, ids per string) for every path through the concatenated strings, best first.

        The A* search runs backward from the last node. A partial path's priority is its own score plus the
        forward score of its current node, which is an exact heuristic. Ties are broken in LIFO order, so
        each path is completed before another is expanded.
        """
        first_nodes = self._first_nodes[
            string_range.start : string_range.stop + 1
        ].tolist()
        best_score = sum(int(self._forward[node - 1]) for node in first_nodes[1:])
        tiebreaker = count(-1, -1)
        heap = [(-best_score, 0, len(string_range) - 1, first_nodes[-1] - 1, None)]
        while heap:
            cost, _, string_idx, node, tail = heapq.heappop(heap)
            if string_idx >= 0 and node == first_nodes[string_idx]:
                string_idx, node = string_idx - 1, node - 1
            if string_idx < 0:
                yield -cost, _backtrack(tail, len(string_range))
                continue
            edges = slice(self._first_edges[node], self._first_edges[node + 1])
            columns = (
                self._sources[edges].tolist(),
                self._ids[edges].tolist(),
                self._regrets[edges].tolist(),
            )
            for source, token_id, regret in zip(*columns):
                heapq.heappush(
                    heap,
                    (
                        cost + regret,
                        next(tiebreaker),
                        string_idx,
                        source,
                        (string_idx, token_id, tail),
                    ),
                )

    def _viterbi(self, depths: np.ndarray) -> np.ndarray:
        """Compute forward scores for all strings at once, relaxing edges in order of end offset within the string."""
        forward = np.full(self._first_nodes[-1], -NO_ALTERNATIVE)
        forward[self._first_nodes[:-1]] = 0
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for start, end in pairwise(lengths_to_offsets(np.bincount(depths))):
            edges = order[start:end]
            np.maximum.at(
                forward,
                self._targets[edges],
                forward[self._sources[edges]] + self._scores[edges],
            )
        return forward


def _backtrack(tail: tuple | None, n_strings: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(n_strings)]
    while tail:
        string_idx, token_id, tail = tail
        ids[string_idx].append(token_id)
    return ids
