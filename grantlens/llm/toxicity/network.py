"""Forward and backward passes of a bidirectional GRU with attention pooling.

Each word is represented by its embedding concatenated with the sum of its character n-gram embeddings.
Gated recurrent units (Cho et al., 2014) encode a window in both directions, attention (Yang et al., 2016)
pools the hidden states, and a linear layer outputs the window's logit.

Arrays are laid out as (step, direction, feature, window), so a single matrix product advances both
directions for a batch of windows.
"""

from dataclasses import dataclass

import numpy as np

from grantlens.llm.toxicity.inputs import BUCKET_BITS, PADDING, Spellings, Windows

Weights = dict[str, np.ndarray]

EMBEDDING_SIZE = 8
STATE_SIZE = 12

_WINDOW_BATCH_SIZE = 256
_RESET, _UPDATE, _CANDIDATE = (
    slice(gate * STATE_SIZE, (gate + 1) * STATE_SIZE) for gate in range(3)
)
_GATES_SLICE = slice(0, 2 * STATE_SIZE)


@dataclass(frozen=True)
class Gradients:
    """Loss gradients: dense arrays for the layers, and sparse (rows, values) pairs for the embedding tables."""

    layers: Weights
    tables: dict[str, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _ForwardCache:
    """Forward pass activations cached for the backward pass."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def initialize_weights(rng: np.random.Generator) -> Weights:
    """Initialize layers randomly and embeddings to zero, so words unseen in training carry no signal."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "words": np.zeros((1 << BUCKET_BITS, EMBEDDING_SIZE), np.float32),
        "grams": np.zeros((1 << BUCKET_BITS, EMBEDDING_SIZE), np.float32),
        "input": init_layer(2, 3 * STATE_SIZE, 2 * EMBEDDING_SIZE),
        "recurrent": init_layer(2, 3 * STATE_SIZE, STATE_SIZE) / 2,
        "gate_bias": np.zeros((2, 3 * STATE_SIZE, 1), np.float32),
        "attention": init_layer(2 * STATE_SIZE),
        "output": init_layer(2 * STATE_SIZE),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def compute_window_logits(weights: Weights, windows: Windows) -> np.ndarray:
    """Return the logit for each window."""
    embeddings = _embed(weights, Spellings.of(windows.vocabulary))
    batch_starts = range(0, len(windows.words), _WINDOW_BATCH_SIZE)
    return np.concatenate(
        [
            _forward(
                weights, embeddings, windows.words[start : start + _WINDOW_BATCH_SIZE]
            ).logits
            for start in batch_starts
        ]
    )


def compute_gradients(
    weights: Weights, windows: Windows, labels: np.ndarray
) -> Gradients:
    """Backpropagate the windows' mean cross-entropy loss through the attention, GRU and embedding layers."""
    spellings = Spellings.of(windows.vocabulary)
    embeddings = _embed(weights, spellings)
    cache = _forward(weights, embeddings, windows.words)

    d_logits = (sigmoid(cache.logits) - labels) / len(labels)
    d_pooled = np.outer(weights["output"], d_logits)
    d_attention_scores = cache.attention * np.einsum(
        "tfw,fw->tw", cache.states - cache.pooled, d_pooled
    )
    d_states = (
        cache.attention[:, None] * d_pooled
        + d_attention_scores[:, None] * weights["attention"][:, None]
    )
    d_input_proj, d_recurrent = _backpropagate_through_time(weights, cache, d_states)

    d_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
    d_embeddings = np.zeros_like(embeddings)
    np.add.at(
        d_embeddings,
        windows.words,
        (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(2, 0, 1),
    )
    d_words, d_ngram_sums = np.hsplit(d_embeddings[:PADDING], 2)
    d_ngrams = np.tile(
        np.repeat(d_ngram_sums, np.diff(spellings.offsets), axis=0),
        (len(spellings.gram_rows), 1),
    )
    layer_grads = {
        "input": (d_input_proj @ cache.inputs.swapaxes(2, 3)).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("tfw,tw->f", cache.states, d_attention_scores),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    table_grads = {
        "words": _sum_by_row(spellings.word_rows, d_words),
        "grams": _sum_by_row(spellings.gram_rows.ravel(), d_ngrams),
    }
    return Gradients(layer_grads, table_grads)


def _embed(weights: Weights, spellings: Spellings) -> np.ndarray:
    """Return one embedding per word, followed by a zero vector for padding."""
    byte_embeddings = sum(
        weights["grams"].take(rows, axis=0) for rows in spellings.gram_rows
    )
    ngram_sums = np.add.reduceat(byte_embeddings, spellings.offsets[:-1])
    return np.pad(
        np.hstack([weights["words"].take(spellings.word_rows, axis=0), ngram_sums]),
        ((0, 1), (0, 0)),
    )


def _forward(
    weights: Weights, embeddings: np.ndarray, word_ids: np.ndarray
) -> _ForwardCache:
    sequence = np.ascontiguousarray(embeddings.take(word_ids.T, axis=0).swapaxes(1, 2))
    inputs = np.stack([sequence, sequence[::-1]], axis=1)
    state = np.zeros((2, STATE_SIZE, len(word_ids)), embeddings.dtype)
    states = np.empty((len(inputs), 2 * STATE_SIZE, len(word_ids)), embeddings.dtype)
    steps = []
    for step, step_input in enumerate(inputs):
        input_proj = weights["input"] @ step_input + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, _GATES_SLICE] + hidden_proj[:, _GATES_SLICE])
        candidate = np.tanh(
            input_proj[:, _CANDIDATE] + gates[:, _RESET] * hidden_proj[:, _CANDIDATE]
        )
        steps.append(
            (
                state,
                gates[:, _RESET],
                gates[:, _UPDATE],
                hidden_proj[:, _CANDIDATE],
                candidate,
            )
        )
        state = candidate + gates[:, _UPDATE] * (state - candidate)
        states[step, :STATE_SIZE], states[-1 - step, STATE_SIZE:] = state

    attention_scores = np.where(
        word_ids.T == PADDING, -1e4, weights["attention"] @ states
    )
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tfw,tw->fw", states, attention)
    return _ForwardCache(
        inputs,
        steps,
        states,
        attention,
        pooled,
        weights["output"] @ pooled + weights["output_bias"],
    )


def _backpropagate_through_time(
    weights: Weights, cache: _ForwardCache, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients for each step's input projection and for the recurrent weights."""
    d_outputs = np.stack(
        [d_states[:, :STATE_SIZE], d_states[::-1, STATE_SIZE:]], axis=1
    )
    d_state, d_recurrent, d_input_proj = 0, 0, []
    for d_output, (prev_state, reset, update, hidden_proj, candidate) in zip(
        d_outputs[::-1], cache.steps[::-1]
    ):
        d_state = d_state + d_output
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        d_recurrent = d_recurrent + d_hidden_proj @ prev_state.swapaxes(1, 2)
        d_state = d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
    return np.stack(d_input_proj[::-1]), d_recurrent


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_rows, inverse_indices = np.unique(rows, return_inverse=True)
    sums = [
        np.bincount(inverse_indices, feature, len(unique_rows)) for feature in values.T
    ]
    return unique_rows, np.stack(sums, axis=1).astype(values.dtype)
