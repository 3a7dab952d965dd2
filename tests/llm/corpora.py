"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_sample_tables_dir

Document = tuple[int | None, str | None]

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "vé", "zo", "pi", "ßu", "the", "ing"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n",
    "one",
    "It's  two spaces ,\ttabs\r\nand CAPS. \n\nDon't!?\x0b\x0cend ",
    "naïve e\u0301te\u0301 \u0301x ΣΑΣ İ 東京。🙂🙂 \U0001f9ec a\u00a0b \u00a0 c\u2028 d \u3000e\x00f\x1c g \x85h",
    "a <|endoftext|> b.<|startoftext|>c <s> 12,345.6",
    "x" * 3000,
]


def prose(rng: random.Random, words: int) -> str:
    """Generate a sentence of random synthetic words."""
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
        )
        + "."
    )


def make_paragraphs(rng: random.Random, count: int, words: int = 12) -> list[str]:
    """Generate random lines that are distinct with high probability."""
    return [prose(rng, words) for _ in range(count)]


def make_edge_case_documents() -> list[Document]:
    """Build documents with null, empty, very long and duplicate texts, a duplicate row, and reused, null and extreme ids."""
    rng = random.Random(0)
    duplicate_text = "\n".join(make_paragraphs(rng, 5))
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (2**62, "\n".join(make_paragraphs(rng, 2500, 24))),
        (9101, duplicate_text),
        (9100, duplicate_text),
        (9100, duplicate_text),
        (9100, prose(rng, 30)),
        (None, prose(rng, 30)),
        (-(2**62), prose(rng, 30)),
    ]


def read_sample_documents(scale: str = "sf0.001") -> list[Document]:
    """Read (doc_id, text) pairs from the sample documents table."""
    table = pq.read_table(f"{get_sample_tables_dir(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def create_documents_df(
    spark: SparkSession, documents: list[Document], *extra_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame of documents, filling each extra column with its own name."""
    df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
                "text": pa.array([text for _, text in documents], pa.string()),
            }
        )
    )
    return df.repartition(3).select(
        "*", *(F.lit(name).alias(name) for name in (*extra_columns, "a.b"))
    )


def nulls_first(document: Document) -> tuple:
    """Return a sort key that orders by id and then by text, with nulls first."""
    doc_id, text = document
    return doc_id is not None, doc_id or 0, (text or "").encode()
