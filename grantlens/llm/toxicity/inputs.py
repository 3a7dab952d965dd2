"""Model input features: overlapping word windows, and hashed words and character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantlens.llm.batches import to_binary_array, flatten_to_bytes, lengths_to_offsets

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
BUCKET_BITS = 19
PADDING = -1

_NGRAM_SIZES = (4, 6, 8)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Windows:
    """Sliding windows covering every word in a batch of texts. A text with no words gets one all-padding window."""

    vocabulary: pa.Array
    """The distinct lowercased words."""
    words: np.ndarray
    """Vocabulary indices of the words in each window, padded with `PADDING`."""
    offsets: np.ndarray
    """Index of each text's first window, followed by the total window count."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Tokenize texts into alphanumeric words and build sliding windows over them."""
        data, text_offsets = flatten_to_bytes(
            pc.binary_join_element_wise(pc.utf8_lower(texts), " ", "")
        )
        in_word = _IS_WORD_BYTE[data]
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        encoded = to_binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()

        word_offsets = np.searchsorted(starts, text_offsets)
        last_window_starts = np.maximum(np.diff(word_offsets) - WINDOW_WORDS, 0)
        window_counts = 1 + -(-last_window_starts // WINDOW_STRIDE)
        offsets = lengths_to_offsets(window_counts)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        window_starts = np.minimum(
            (np.arange(offsets[-1]) - offsets[text_indices]) * WINDOW_STRIDE,
            last_window_starts[text_indices],
        )
        word_indices = (word_offsets[text_indices] + window_starts)[
            :, None
        ] + np.arange(WINDOW_WORDS)
        word_indices[word_indices >= word_offsets[text_indices + 1, None]] = len(starts)
        return cls(
            encoded.dictionary,
            np.append(encoded.indices.to_numpy(), PADDING)[word_indices],
            offsets,
        )

    def take(self, indices: np.ndarray) -> "Windows":
        """Select windows by index, treating each as a separate text and dropping unused vocabulary."""
        word_ids = self.words[indices]
        used_ids = np.unique(word_ids[word_ids != PADDING])
        remapped_ids = np.where(
            word_ids == PADDING, PADDING, np.searchsorted(used_ids, word_ids)
        )
        return Windows(
            self.vocabulary.take(used_ids), remapped_ids, np.arange(len(indices) + 1)
        )


@dataclass(frozen=True)
class Spellings:
    """Embedding table indices for each word and its character n-grams."""

    word_rows: np.ndarray
    """One word embedding index per word."""
    gram_rows: np.ndarray
    """Embedding indices by n-gram size and word byte, for the n-gram ending one position after that byte."""
    offsets: np.ndarray
    """Index of each word's first column in `gram_rows`, followed by the total column count."""

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "Spellings":
        """Hash the words and their character n-grams. N-grams are zero-padded at word boundaries."""
        data, offsets = flatten_to_bytes(vocabulary)
        position = np.arange(len(data), dtype=np.int32) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        rolling_hashes = np.roll(data, -1).astype(np.uint32)
        rolling_hashes[offsets[1:] - 1] = 0
        ngram_hashes = []
        for lag in range(max(_NGRAM_SIZES) - 1):
            rolling_hashes = rolling_hashes * _HASH_MULTIPLIER + np.roll(data, lag) * (
                position >= lag
            )
            if lag + 2 in _NGRAM_SIZES:
                ngram_hashes.append(_mix_hashes(rolling_hashes))
        word_hashes = _mix_hashes(
            np.add.reduceat(ngram_hashes[-1], offsets[:-1], dtype=np.uint32)
        )
        return cls(
            word_hashes >> (32 - BUCKET_BITS),
            np.stack(ngram_hashes) >> (32 - BUCKET_BITS),
            offsets,
        )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 15)) * _HASH_MULTIPLIER
