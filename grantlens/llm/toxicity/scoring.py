"""Train the toxicity model on a bounded sample and score every window of every document."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup, union_by_name
from grantlens.distributed.staging import materialize
from grantlens.llm.batches import slice_by_bytes, limit_batch_bytes
from grantlens.llm.expressions import select_ids_and_texts, text_or_empty
from grantlens.llm.sampling import sample_bottom_k
from grantlens.llm.toxicity.inputs import PADDING, Windows
from grantlens.llm.toxicity.network import (
    Weights,
    initialize_weights,
    sigmoid,
    compute_window_logits,
)
from grantlens.llm.toxicity.training import fit

_LOG = logging.getLogger(__name__)
_BATCH_BYTES = 1 << 20


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 4000,
    bytes_per_class: int = 16 << 20,
    steps: int = 250,
    seed: int = 0,
) -> Weights:
    """Fit the model to `labels` (`doc_id`, `toxic`), using the document text as the only feature.

    The sample consists of the distinct, untruncated texts with the lowest hashes, capped per class at
    `texts_per_class` and `bytes_per_class`. Texts larger than a third of the byte limit are excluded.

    Labels other than 0 and 1, or with no matching document, are ignored. An id or text with conflicting
    labels is treated as toxic. If either class is empty, an untrained model is returned, which scores
    0.5 for any text containing a word.
    """
    clean, toxic = _sample_training_texts(
        select_ids_and_texts(documents), labels, texts_per_class, bytes_per_class
    )
    if len(clean) and len(toxic):
        return fit(clean, toxic, steps, seed)
    _LOG.warning(
        "the toxicity model is untrained: %d clean and %d toxic texts",
        len(clean),
        len(toxic),
    )
    return initialize_weights(np.random.default_rng(seed))


def score_toxicity(documents: DataFrame, model: Weights) -> DataFrame:
    """Set `score` to the maximum toxicity, from 0 to 1, across all overlapping windows of the text.

    Texts that are null, empty or have no words score 0. All rows and other columns are preserved, and
    duplicate rows get the same score. No shuffle is needed, and the broadcast model has a fixed size.
    """
    limit_batch_bytes(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [
                score_texts(broadcast_model.value, texts[row_slice])
                for row_slice in slice_by_bytes(texts, _BATCH_BYTES)
            ]
            yield pa.array(np.concatenate(scores), pa.float64())

    return documents.withColumn(
        "score", score_batches(F.make_valid_utf8(text_or_empty()))
    )


def score_texts(model: Weights, texts: pa.Array) -> np.ndarray:
    """Return toxicity scores for a batch of non-null texts."""
    windows = Windows.of(texts)
    scores = np.where(
        windows.words[:, 0] == PADDING,
        0,
        sigmoid(compute_window_logits(model, windows).astype(float)),
    )
    return np.maximum.reduceat(scores, windows.offsets[:-1])


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> list[pa.Array]:
    """Sample the clean and toxic training texts, selecting by hash and size to avoid shuffling the corpus text."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    hashed = texts.withColumn("lot", F.xxhash64("text"))
    text_metadata = hashed.select("doc_id", "lot", F.octet_length("text").alias("size"))
    deduplicated = materialize(
        lookup(text_metadata, valid_labels.distinct(), "doc_id", even=True)
        .groupBy("lot", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    class_dfs = [
        deduplicated.where(
            (F.col("toxic") == label) & (F.col("size") <= max_bytes // 3)
        )
        for label in (0, 1)
    ]
    sample_metadata = union_by_name(
        sample_bottom_k(df, max_texts, df.count()) for df in class_dfs
    )
    sample_metadata = sample_metadata.toArrow().to_pandas().sort_values("lot")
    sample_metadata = sample_metadata[
        sample_metadata.groupby("toxic")["size"].cumsum() <= max_bytes
    ]

    sample_keys = texts.sparkSession.createDataFrame(
        pa.Table.from_pandas(sample_metadata, preserve_index=False)
    )
    sample_texts = (
        hashed.join(F.broadcast(sample_keys), ["doc_id", "lot"])
        .select("lot", "toxic", "text")
        .distinct()
    )
    sample = sample_texts.toArrow().sort_by("lot")
    is_toxic = sample["toxic"].to_numpy() == 1
    return [
        sample["text"].filter(mask).combine_chunks().cast(pa.string())
        for mask in (~is_toxic, is_toxic)
    ]
