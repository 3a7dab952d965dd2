"""Corpus-wide deduplication of runs of lines at any position in a document.

Documents are split by content-defined chunking: a chunk ends at each local minimum of a rolling hash over
the line hashes. Boundaries depend only on nearby lines, so insertions and deletions elsewhere do not move
them. Minima are never adjacent, so a chunk has at least two lines, and three on average.

Chunks at the edges of a duplicated passage include surrounding lines, and a short passage has no interior
chunks. Two-line sliding windows are therefore counted too. A window below the minimum size is extended, once
forwards and once backwards, until it is large enough. A duplicated passage is thus covered by windows within it.

Chunks and windows are counted by hash. Their text is fetched only for duplicate hashes, and is then compared
byte for byte. Documents are not shuffled if the duplicates are few enough to broadcast. Otherwise they are
shuffled once to fetch text and once to remove lines. Only built-in Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize, materialize_as_parquet
from grantlens.functions.columns import make_unique_column_name
from grantlens.llm.expressions import (
    join_on_document_key,
    document_key,
    indices,
    let,
    text_or_empty,
)

_LOCATION_COLUMNS = ("document", "span")


def remove_repeated_chunks(documents: DataFrame, min_bytes: int = 40) -> DataFrame:
    """Remove duplicate runs of two or more lines from `text` and add `n_removed_lines`.

    Occurrences are ordered by `doc_id` (nulls first), then by position in the document. They may overlap,
    and the first occurrence of a line is always kept. Duplicates shorter than `min_bytes` in total, such
    as blank lines and closing brackets, are also kept. Null and single-line texts are unchanged.
    A text becomes empty if all of its lines are removed.

    Rows with the same id and text are treated as one document and get the same result. All rows and
    other columns are preserved.
    """
    chunks_df = materialize_as_parquet(_hash_chunks(documents, min_bytes))
    duplicate_hashes_df = materialize(
        chunks_df.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates_df = materialize(
        lookup(chunks_df, duplicate_hashes_df, "hash", "semi")
        .select(*_LOCATION_COLUMNS)
        .distinct()
    )
    first_occurrences_df = (
        _with_chunk_bytes(candidates_df, documents)
        .groupBy("bytes")
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"))
    )
    duplicates_df = candidates_df.join(
        first_occurrences_df.select("place.*"), list(_LOCATION_COLUMNS), "anti"
    )
    line_numbers = F.array_distinct(
        F.flatten(F.collect_list(_line_numbers(F.col("span"))))
    )

    removed_col = make_unique_column_name("removed", documents)
    joined_df = join_on_document_key(
        documents,
        materialize(duplicates_df.groupBy("document").agg(line_numbers)),
        removed_col,
    )

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_indices = F.array_except(indices(F.size(lines)), removed_col)
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    return joined_df.withColumns(
        {
            "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
                let(_lines(), drop_duplicate_lines)
            ),
            "n_removed_lines": F.zeroifnull(F.array_size(removed_col)).cast("bigint"),
        }
    ).drop(removed_col)


def chunk_starts(lines: Column) -> Column:
    """Return the zero-based index of each chunk's first line, followed by the total line count."""

    def compute_rolling_hashes(hashes: Column) -> Column:
        """Compute a two-line cyclic polynomial hash: XOR each line's hash with the rotated previous hash."""

        def hash_window(current: Column, i: Column) -> Column:
            previous = F.zeroifnull(F.get(hashes, i - 1))
            return (
                F.shiftleft(previous, 1)
                .bitwiseOR(F.shiftrightunsigned(previous, 63))
                .bitwiseXOR(current)
            )

        return F.transform(hashes, hash_window)

    def find_local_minima(hashes: Column) -> Column:
        interior_indices = F.transform(indices(F.size(lines) - 3), lambda i: i + 2)
        return F.filter(
            interior_indices,
            lambda i: (hashes[i] < hashes[i - 1]) & (hashes[i] <= hashes[i + 1]),
        )

    line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return F.concat(
        F.array(F.lit(0)),
        let(let(line_hashes, compute_rolling_hashes), find_local_minima),
        F.array(F.size(lines)),
    )


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _encode_span(first_line: Column, last_line: Column) -> Column:
    """Encode a line range as a bigint that sorts by position. Unlike structs, bigints deduplicate in linear time."""
    return F.shiftleft(first_line.cast("bigint"), 32) + last_line


def _line_numbers(span: Column) -> Column:
    return F.sequence(
        F.shiftright(span, 32).cast("int"), span.bitwiseAND(2**32 - 1).cast("int")
    )


def _chunk_spans(lines: Column) -> Column:
    def to_spans(starts: Column) -> Column:
        return F.transform(
            indices(F.size(starts) - 1),
            lambda i: _encode_span(starts[i], starts[i + 1] - 1),
        )

    return let(chunk_starts(lines), to_spans)


def _window_spans(lines: Column, min_bytes: int) -> Column:
    """Return the spans of all two-line sliding windows, extending those under `min_bytes` in each direction."""

    def build_windows(line_sizes: Column) -> Column:
        def count_lines_to_add(
            missing_bytes: Column, boundary: Column, step: int, available_lines: Column
        ) -> Column:
            def add_line(acc: Column, offset: Column) -> Column:
                remaining_bytes = (
                    acc["missing"] - line_sizes[boundary + step * (offset + 1)] - 1
                )
                extended = F.struct(
                    (offset + 1).alias("added"), remaining_bytes.alias("missing")
                )
                return F.when(acc["missing"] > 0, extended).otherwise(acc)

            initial = F.struct(F.lit(0).alias("added"), missing_bytes.alias("missing"))
            # Each line adds at least one byte (its newline), so at most `missing_bytes` lines are needed.
            return F.aggregate(
                indices(F.least(missing_bytes, available_lines)), initial, add_line
            )["added"]

        def build_spans_at(i: Column) -> Column:
            missing_bytes = min_bytes - (line_sizes[i] + 1 + line_sizes[i + 1])
            forward_span = _encode_span(
                i,
                i
                + 1
                + count_lines_to_add(
                    missing_bytes, i + 1, 1, F.size(line_sizes) - i - 2
                ),
            )
            backward_span = _encode_span(
                i - count_lines_to_add(missing_bytes, i, -1, i), i + 1
            )
            return F.when(
                missing_bytes > 0, F.array(forward_span, backward_span)
            ).otherwise(F.array(_encode_span(i, i + 1)))

        return F.flatten(F.transform(indices(F.size(line_sizes) - 1), build_spans_at))

    return let(F.transform(lines, lambda line: F.octet_length(line)), build_windows)


def _chunk_bytes(lines: Column, span: Column) -> Column:
    # Inside a lambda, `slice` would copy the whole array for every chunk.
    return F.array_join(
        F.transform(_line_numbers(span), lambda i: lines[i]), "\n"
    ).cast("binary")


def _chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _hash_chunks(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Return the location and `hash` of every chunk and window of at least `min_bytes`."""

    def hash_spans(lines: Column) -> Column:
        def hash_span(span: Column) -> Column:
            digest = let(
                _chunk_bytes(lines, span),
                lambda chunk: F.when(F.length(chunk) >= min_bytes, _chunk_hash(chunk)),
            )
            return F.struct(span.alias("span"), digest.alias("hash"))

        spans = F.array_union(_chunk_spans(lines), _window_spans(lines, min_bytes))
        return F.when(F.size(lines) > 1, F.transform(spans, hash_span))

    keyed_df = documents.select(document_key().alias("document"), "text")
    return keyed_df.select(
        "document", F.inline_outer(let(_lines(), hash_spans))
    ).filter(F.col("hash").isNotNull())


def _with_chunk_bytes(locations: DataFrame, documents: DataFrame) -> DataFrame:
    """Fetch the `bytes` of the lines at each location, splitting each document only once."""
    spans_df = locations.groupBy("document").agg(F.collect_list("span").alias("spans"))
    texts_df = lookup(
        documents.select(document_key().alias("document"), "text"),
        materialize(spans_df),
        "document",
        even=True,
    )

    def extract_chunks(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.struct(
                span.alias("span"), _chunk_bytes(lines, span).alias("bytes")
            ),
        )

    return texts_df.select("document", F.inline_outer(let(_lines(), extract_chunks)))
