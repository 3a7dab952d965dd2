"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are computed without shuffling documents and then deduplicated, so exact duplicates add no
cost to the similarity join. `grantlens.llm.pivot_join` finds the edges between distinct fingerprints.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.components import connected_components
from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize, materialize_as_parquet
from grantlens.functions.columns import column, row_hash, make_unique_column_name
from grantlens.llm.batches import limit_batch_bytes
from grantlens.llm.expressions import document_key, text_or_empty
from grantlens.llm.pivot_join import find_spanning_edges

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each input row.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives.
    `component_id` is the minimum `doc_id` in the connected component, including the document's own.

    Null texts and texts with no words share fingerprint 0. Duplicate rows get the same result, and
    other columns are ignored. Rows with a null id are matched normally but never supply the component
    id, so a component containing only such rows has a null `component_id`.
    """
    fingerprints_df = _materialize_fingerprints(documents, shingle_words)
    fingerprints_df = fingerprints_df.select(
        F.col("document.id").cast("bigint").alias("doc_id"), "fingerprint"
    )
    labeled_df = _with_component_labels(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
        max_distance,
    )
    component_ids_df = materialize_as_parquet(
        labeled_df.groupBy("label").agg(F.min("least_id").alias("component_id"))
    )
    joined_df = lookup(
        lookup(fingerprints_df, labeled_df, "fingerprint"),
        component_ids_df,
        "label",
        costly=True,
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum `doc_id`, preserving all columns.

    A row with a null id is kept only if its group has no non-null id. Rows that share an id are grouped by their
    own text, and exact duplicates are reduced to one row. Remaining ties are broken by hash, so the result is
    independent of partitioning. Null texts and texts with no words form one group. Empty input gives empty output.
    """
    distinct_df = materialize_as_parquet(
        _materialize_fingerprints(documents, shingle_words)
        .groupBy("document", "fingerprint")
        .count()
    )
    sort_key = F.struct(F.isnull("document.id").alias("lacks_id"), "document", "count")
    labeled_df = _with_component_labels(
        distinct_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        max_distance,
    )
    canonical_df = materialize_as_parquet(
        labeled_df.groupBy("label").agg(F.min("first").alias("first")).select("first.*")
    )
    join_key = make_unique_column_name("document", documents)

    def filter_documents(how: str, filter_df: DataFrame) -> DataFrame:
        keys_df = materialize_as_parquet(
            filter_df.select(F.col("document").alias(join_key))
        )
        return lookup(
            documents.withColumn(join_key, document_key()),
            keys_df,
            join_key,
            how,
            even=True,
        )

    # Most canonical documents occur once and skip the aggregation. Only those with duplicate rows need it.
    unique_df = filter_documents(
        "anti",
        distinct_df.join(canonical_df.filter(F.col("count") == 1), "document", "anti"),
    )
    duplicates_df = filter_documents("semi", canonical_df.filter(F.col("count") > 1))
    columns = [column(name) for name in documents.columns]
    deduplicated_df = duplicates_df.groupBy(join_key).agg(
        F.min_by(F.struct(*columns), row_hash(documents)).alias("row")
    )
    return unique_df.select(*columns).union(deduplicated_df.select("row.*"))


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        "big",
        signed=True,
    )


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's `document` key and `fingerprint`, and materialize the result as Parquet."""
    limit_batch_bytes(documents.sparkSession)

    @F.arrow_udf("bigint")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [compute_simhash(text.as_py(), shingle_words) for text in texts],
                pa.int64(),
            )

    text_bytes = F.make_valid_utf8(text_or_empty()).cast("binary")
    fingerprints_df = documents.select(
        document_key().alias("document"), simhash_udf(text_bytes).alias("fingerprint")
    )
    return materialize_as_parquet(fingerprints_df)


def _with_component_labels(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Add a connected component `label` to a DataFrame with one row per `fingerprint`."""
    distinct_df = materialize_as_parquet(distinct_df)
    components_df = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    labeled_df = distinct_df.join(
        components_df.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    return materialize_as_parquet(
        labeled_df.withColumn("label", F.coalesce("label", "fingerprint"))
    )
