"""Train the network from document-level labels.

A text's toxicity is the maximum over its windows. Each step therefore scores all windows in a mini-batch
of clean and toxic texts, and backpropagates each text's loss through its highest-scoring window.
"""

import numpy as np
import pyarrow as pa

from grantlens.llm.toxicity.inputs import BUCKET_BITS, Spellings, Windows
from grantlens.llm.toxicity.network import (
    Gradients,
    Weights,
    compute_gradients,
    initialize_weights,
    compute_window_logits,
)

_CLEAN_PER_STEP, _TOXIC_PER_STEP = 20, 12
_LAYER_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.02
_EMBEDDING_DAMPING = 1e-4
_WARM_START_SCALE = 0.5
_WARM_START_Z_SCORE = 1.5


def fit(clean: pa.Array, toxic: pa.Array, steps: int, seed: int) -> Weights:
    """Train the network on clean and toxic texts. Both classes must be non-empty."""
    rng = np.random.default_rng(seed)
    weights = initialize_weights(rng)
    _warm_start_embeddings(weights, clean, toxic)
    optimizer = _Optimizer(weights)
    texts = pa.concat_arrays([clean, toxic])
    labels = np.repeat(np.float32([0, 1]), [_CLEAN_PER_STEP, _TOXIC_PER_STEP])
    for step in range(steps):
        clean_indices = rng.integers(len(clean), size=_CLEAN_PER_STEP)
        toxic_indices = rng.integers(len(clean), len(texts), size=_TOXIC_PER_STEP)
        unique_indices, inverse_indices = np.unique(
            np.append(clean_indices, toxic_indices), return_inverse=True
        )
        windows = Windows.of(texts.take(unique_indices))
        logits_by_text = np.split(
            compute_window_logits(weights, windows), windows.offsets[1:-1]
        )
        top_windows = windows.offsets[:-1] + [
            logits.argmax() for logits in logits_by_text
        ]
        optimizer.step(
            compute_gradients(
                weights, windows.take(top_windows[inverse_indices]), labels
            ),
            pace=min(1, 2 * (1 - step / steps)),
        )
    return weights


def _warm_start_embeddings(weights: Weights, clean: pa.Array, toxic: pa.Array) -> None:
    """Initialize each embedding's first dimension to a conservative log ratio of toxic to clean frequency.

    Labels do not locate the toxic span within a long text. This warm start (based on Wang and Manning,
    2012) steers early steps towards likely toxic windows instead of overfitting to rare words.
    """
    for table, clean_counts, toxic_counts in zip(
        ("words", "grams"),
        _compute_document_frequencies(clean),
        _compute_document_frequencies(toxic),
    ):
        clean_freq = (clean_counts + 0.5) / (clean_counts.sum() + 1)
        toxic_freq = np.maximum(
            toxic_counts - _WARM_START_Z_SCORE * np.sqrt(toxic_counts), 0
        ) / (toxic_counts.sum() + 1)
        weights[table][:, 0] = _WARM_START_SCALE * np.log(
            np.maximum(toxic_freq / clean_freq / 2, 1)
        )


def _compute_document_frequencies(texts: pa.Array) -> np.ndarray:
    """Count the texts that use each row of the word and n-gram embedding tables."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for index in range(len(texts)):
        spellings = Spellings.of(Windows.of(texts[index : index + 1]).vocabulary)
        counts[0, spellings.word_rows] += 1
        counts[1, spellings.gram_rows] += 1
    return counts


class _Optimizer:
    """Adam for the layers and Adagrad for the embeddings, damped to limit updates to rarely used rows."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._row_squares = {
            name: np.full(1 << BUCKET_BITS, _EMBEDDING_DAMPING)
            for name in ("words", "grams")
        }
        self._steps = 0

    def step(self, gradients: Gradients, pace: float) -> None:
        self._steps += 1
        learning_rate = (
            pace
            * _LAYER_LEARNING_RATE
            * (1 - 0.999**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.layers.items():
            first_moment, second_moment = self._moments.get(name, (0, 0))
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            self._moments[name] = first_moment, second_moment
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
        for name, (rows, gradient) in gradients.tables.items():
            squared_grad_sums = self._row_squares[name]
            squared_grad_sums[rows] += (gradient**2).sum(axis=1)
            self._weights[name][rows] -= (
                pace
                * _EMBEDDING_LEARNING_RATE
                * gradient
                / np.sqrt(squared_grad_sums[rows])[:, None]
            )
