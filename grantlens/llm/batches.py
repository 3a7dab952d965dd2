"""Vectorized helpers for processing Arrow batches of text on executors with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

# Serialization dtype of every `ids` column in this subpackage. Decode with ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)``.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks.

    The arguments should be data whose size is independent of the corpus, such as a vocabulary.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, building it on first access."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class FragmentCache:
    """Memoizes an expensive function over byte strings.

    Most distinct fragments never recur, so when the cache exceeds `max_bytes` it retains only the entries
    from the latest call, plus the most frequently used entries up to half its capacity.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.binary())
        self._values = compute(self._keys)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, fragments: pa.Array) -> pa.Array:
        encoded = fragments.dictionary_encode()
        dict_indices = (
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))

        new_keys = encoded.dictionary.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        values = self._values.take(cache_indices)
        if self._keys.nbytes + self._values.nbytes > self._max_bytes:
            self._evict(cache_indices)
        # The replaced buffers are slightly too small to be reused, so they would accumulate in Arrow's memory pool.
        pa.default_memory_pool().release_unused()
        return values.take(encoded.indices)

    def _evict(self, latest_indices: np.ndarray) -> None:
        num_to_keep = (
            len(self._keys)
            * self._max_bytes
            // (2 * (self._keys.nbytes + self._values.nbytes))
        )
        mask = np.zeros(len(self._keys), bool)
        mask[np.argsort(-self._uses, kind="stable")[:num_to_keep]] = mask[
            latest_indices
        ] = True
        # Decay the usage counts so that words from newer parts of the corpus can replace stale entries.
        self._keys, self._values, self._uses = (
            self._keys.filter(mask),
            self._values.filter(mask),
            self._uses[mask] // 2,
        )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Configure small Parquet reader and Arrow batch sizes, unless the session already sets them.

    The default batch size is thousands of rows. When each row is a whole document, the copies held by the
    JVM and the Python worker add up to several hundred megabytes per task.
    """
    for setting, size in _SMALL_BATCH_SETTINGS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, size)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets plus the final end offset."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from zero-copy slices of `data` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_texts(
    texts: pa.Array, find_splits: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each byte flagged by `find_splits`. Return the fragments and each text's offset into them.

    `find_splits` may look one byte ahead. At a text's last byte it would read the next text, so no split is made there.
    """
    data, offsets = flatten_to_bytes(texts)
    split_mask = np.append(find_splits(data), True)
    split_mask[offsets - 1] = False
    split_mask[offsets] = True
    split_offsets = np.flatnonzero(split_mask)
    return to_binary_array(data, split_offsets), np.searchsorted(split_offsets, offsets)


def slice_by_bytes(strings: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices covering at most `max_bytes` each. An oversized string gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    start = 0
    while start < len(strings):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most `max_bytes` of `text`. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
