"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the shared
checkpoint directory and read back, so losing an executor only recomputes tasks from a single stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.distributed.staging import materialize_as_parquet
from grantlens.llm import jobs
from grantlens.llm.line_dedup import remove_repeated_chunks
from grantlens.llm.packing import pack_chunks
from grantlens.llm.secrets import redact_secrets
from grantlens.llm.simhash import drop_near_duplicates

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labels in `sf_dir`. Null and empty texts are kept."""
    scored_df = jobs.train_and_score_toxicity(docs, jobs.read(spark, sf_dir, "labels"))
    return scored_df.filter(F.col("score") < jobs.TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop any documents that become blank as a result."""
    is_modified = F.col("n_removed_lines") > 0
    deduped_df = remove_repeated_chunks(docs).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    return _recompute_n_chars(deduped_df, is_modified)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4).select(
        *DOCUMENT_COLUMNS
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all detected secrets. No documents are dropped, and those without secrets are unchanged."""
    scanned_df = jobs.find_secrets_by_source(docs).withColumn(
        "masked", F.size("secrets") > 0
    )
    return _recompute_n_chars(redact_secrets(scanned_df), F.col("masked"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token IDs of all documents into training sequences. Null text is treated as empty."""
    return pack_chunks(jobs.build_training_chunks(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Extra columns are dropped; empty input gives empty output."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame, is_modified: Column) -> DataFrame:
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
