"""Jobs that run the operators on a directory of tables with production settings.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding). Vocabulary files are read from the directory set in TOKENIZER_DIR.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.staging import create_scratch_dir
from grantlens.llm.expressions import text_or_empty
from grantlens.llm.line_dedup import remove_repeated_chunks
from grantlens.llm.packing import tokenize_into_chunks, pack_chunks
from grantlens.llm.quality import LINE_RULES, apply_quality_rules
from grantlens.llm.secrets import BASE_KINDS, EXAMPLE, KINDS, LIVE, find_secrets
from grantlens.llm.segmentation.n_best import n_best_segmentations
from grantlens.llm.sharding import assign_shards
from grantlens.llm.simhash import find_near_duplicate_groups
from grantlens.llm.token_store import read_token_store, write_token_store
from grantlens.llm.top_k import quantize, top_k_inner_products
from grantlens.llm.toxicity.scoring import score_toxicity, train_toxicity_model

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048

# DuckDB reference query for `nearest_embeddings`, written for readability rather than scale.
NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT asked.vec_id AS query_id, offered.vec_id,
            coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(asked.vector, offered.vector)]), 0)::BIGINT AS score
        FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id % 20 = 0 AND asked.vec_id <> offered.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 20
"""


def token_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and return a checksum for each."""
    store_dir = output_dir or create_scratch_dir(spark)
    write_token_store(
        read(spark, input_dir, "documents"),
        store_dir,
        get_vocabulary_path("word_bpe_49k.json"),
        end_id=1,
    )
    stored_df = read_token_store(spark, store_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the full-match spans of each document's secrets, with counts of live and example secrets."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    def to_match_entry(span: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), span["kind"])
        entry = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"].alias("start"), rank.alias("rank"), entry.alias("entry")
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            F.sort_array(F.transform(spans, to_match_entry)),
            lambda match: match["entry"],
        )
        return F.array_join(entries, ",")

    return find_secrets_by_source(read(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_secrets("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_secrets("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
    )


def shuffled_shards(
    spark: SparkSession, input_dir: str, shards: int = 40, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle, balancing shards by row count."""
    text_bytes = text_or_empty().cast("binary")
    # A stored record consists of the text plus a 16-byte header.
    records_df = read(spark, input_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(records_df, shards, seed).select(
        *records_df.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the one-third held out from training."""
    scored_df = train_and_score_toxicity(
        read(spark, input_dir, "documents"), read(spark, input_dir, "labels")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's position and checksum."""
    return pack_chunks(
        build_training_chunks(read(spark, input_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def piece_segmentations(spark: SparkSession, input_dir: str, n: int = 4) -> DataFrame:
    """Compute the n-best SentencePiece segmentations of each document and check that each decodes."""
    return n_best_segmentations(
        read(spark, input_dir, "documents"),
        get_vocabulary_path("piece_bpe_32k.model"),
        n,
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read(spark, input_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(
    spark: SparkSession, input_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top `k` inner-product matches for each quantized embedding whose id is a multiple of `query_every`."""
    vectors_df = read(spark, input_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k_inner_products(
        vectors_df.filter(F.col("vec_id") % query_every == 0), vectors_df, k
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line-level filtering."""
    return apply_quality_rules(read(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_chars",
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate runs of lines across all documents, keeping the first occurrence."""
    return remove_repeated_chunks(read(spark, input_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


def train_and_score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels outside the holdout set and add a `score` to every document."""
    return score_toxicity(
        documents, train_toxicity_model(documents, labels.filter(~_is_held_out()))
    )


def find_secrets_by_source(documents: DataFrame) -> DataFrame:
    """Find secrets, parsing `source` as ``owner/repository``. A source without a slash is used as both."""
    return find_secrets(documents, F.col("source"), F.substring_index("source", "/", 1))


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence and add a checksum of each chunk's `ids`."""
    chunks_df = tokenize_into_chunks(
        documents,
        get_vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
        capacity=SEQUENCE_TOKENS,
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def get_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
