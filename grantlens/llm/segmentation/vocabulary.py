"""SentencePiece vocabulary and piece scores, indexed by a byte-level trie."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from grantlens.llm.batches import TOKEN_ID_DTYPE, to_binary_array, flatten_to_bytes

# Scores are fixed-point integers (millionths), so sums are exact and ties do not depend on summation order.
SCORE_UNIT = 1e-6

_SPACE_MARK = "▁"
# Fallback bytes score this far below the least likely piece, matching SentencePiece's unknown-character penalty.
_FALLBACK_PENALTY = 10.0
# UTF-8 character length, indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10]).astype(
    np.uint8
)

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vocabulary:
    """Stores a model's pieces as UTF-8 bytes with plain spaces. The model must have byte fallback.

    Unigram model scores are log probabilities and are used directly. BPE models only rank their
    pieces, so log probabilities are derived from the ranks using Zipf's law.
    """

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(processor.is_byte(self._byte_ids.tolist())):
            raise ValueError("the SentencePiece model has no byte fallback")
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.pieces = {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " ").encode(): token_id
            for token_id in ids
            if not any(is_reserved(token_id) for is_reserved in reserved_checks)
        }
        id_to_bytes = {token_id: piece for piece, token_id in self.pieces.items()}
        id_to_bytes |= {
            token_id: bytes([byte])
            for byte, token_id in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array([id_to_bytes.get(token_id, b"") for token_id in ids])
        self._adds_space = processor.normalize("a") != "a"

        scores = np.array([processor.get_score(token_id) for token_id in ids])
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights[list(self.pieces.values())].sum())
        scores[self._byte_ids] = scores.min() - _FALLBACK_PENALTY
        self.scores = (scores / SCORE_UNIT).round().astype(np.int64)
        self._build_trie()

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization and replace its whitespace marker with a plain space."""
        normalized = pa.array(
            [self._processor.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        return pc.replace_substring(normalized, _SPACE_MARK, " ")

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of mandatory split points: character boundaries whose byte pair occurs in no piece."""
        joinable = self._joinable.take(np.roll(data, 1).astype(np.uint16) << 8 | data)
        return ~joinable & (_CHARACTER_BYTES[data] > 0)

    def edges(self, data: np.ndarray, offsets: np.ndarray) -> Edges:
        """Return (starts, ends, ids) of all piece matches, plus byte-fallback edges for characters with no piece."""
        starts, ends, ids = map(np.concatenate, zip(*self._matches(data, offsets)))
        has_piece = np.zeros(len(data), bool)
        has_piece[starts[ends - starts == _CHARACTER_BYTES[data[starts]]]] = True
        is_leading_byte = _CHARACTER_BYTES[data] > 0
        unknown = np.flatnonzero(
            ~has_piece[is_leading_byte][np.cumsum(is_leading_byte) - 1]
        )
        return (
            np.append(starts, unknown),
            np.append(ends, unknown + 1),
            np.append(ids, self._byte_ids[data[unknown]]),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode serialized ids to bytes, skipping control and unknown ids."""
        data, offsets = flatten_to_bytes(ids)
        token_ids = data.view(TOKEN_ID_DTYPE)
        token_ids = np.where(
            token_ids < len(self._spellings), token_ids, self._processor.unk_id()
        )
        decoded, piece_offsets = flatten_to_bytes(self._spellings.take(token_ids))
        texts = to_binary_array(
            decoded, piece_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        )
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _build_trie(self) -> None:
        """Build the trie with nodes numbered breadth-first, so a node's id is its index in the sorted transitions."""
        prefixes = {
            piece[:length]
            for piece in self.pieces
            for length in range(1, len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        transitions = [
            nodes.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in nodes
        ]
        self._steps = np.array([*transitions, np.iinfo(np.int64).max])
        self._piece_at = np.array([self.pieces.get(prefix, -1) for prefix in nodes])
        self._joinable = np.zeros(1 << 16, bool)
        self._joinable[
            [int.from_bytes(prefix[-2:], "big") for prefix in nodes if len(prefix) > 1]
        ] = True

    def _matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Edges]:
        """Yield piece matches by traversing the trie from every byte offset at once, one level per pass."""
        starts = np.arange(len(data))
        string_ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes = np.full(len(data), -1)
        length = 0
        yield starts[:0], starts[:0], starts[:0]
        while starts.size:
            transitions = nodes * 256 + data[starts + length]
            nodes = np.searchsorted(self._steps, transitions)
            is_match = self._steps[nodes] == transitions
            starts = starts[is_match]
            nodes = nodes[is_match]
            length = length + 1
            ids = self._piece_at[nodes]
            yield starts[ids >= 0], starts[ids >= 0] + length, ids[ids >= 0]
            in_bounds = starts + length < string_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
