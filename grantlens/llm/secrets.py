"""Secret detection that distinguishes live credentials from widely copied examples.

Candidates are matched by regex. Distinct repositories and owners are then counted per SHA-256 hash across
the corpus, so no plaintext secret is shuffled or stored. Spans are measured in code points and are
end-exclusive. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize
from grantlens.llm.expressions import (
    join_on_document_key,
    document_key,
    let,
    text_or_empty,
)

EXAMPLE = "example"
LIVE = "live"
UNCERTAIN = "uncertain"


@dataclass(frozen=True)
class _SecretDetector:
    """A regex whose last group, `value_group`, captures the secret. Values shorter than `min_length` are dropped.

    `hint` is an optional pre-filter that matches every text containing such a secret. It starts with a rare
    character, so other texts are rejected quickly.
    """

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 0
    hint: str | None = None


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_BASE_DETECTORS = (
    _SecretDetector(
        "assign",
        _ASSIGNMENT_PATTERN,
        value_group=2,
        min_length=12,
        hint="""[:=] *["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    _SecretDetector("access", "AKIA[A-Z0-9]{14,}"),
    _SecretDetector("hex", "[0-9a-f]{16,}"),
)
# Matches any long token containing a digit. This is too broad to report unless the value is classified as live.
_OWNED_DETECTOR = _SecretDetector(
    "owned",
    r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{20,}",
    hint=r"\d(?:[\w-]{10}|(?<=[\w-]{11}))",
)
_DETECTORS = (*_BASE_DETECTORS, _OWNED_DETECTOR)
BASE_KINDS = tuple(detector.name for detector in _BASE_DETECTORS)
KINDS = tuple(detector.name for detector in _DETECTORS)

# Keywords and character sequences typical of placeholder values in documentation.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your_|123456|abcdef|(.)\1{5}"
)
_MIN_DISTINCT_CHARACTERS = 8
_BLOCK_CHARACTERS = 512


def find_secrets(
    documents: DataFrame, repository: Column, owner: Column, min_example_owners: int = 3
) -> DataFrame:
    """Add `secrets`, an array of the spans detected in the full text, sorted by start and then by kind.

    Each span has `start`, `end`, `kind`, `value_sha256`, the corpus-wide `n_repositories` and `n_owners`
    counts for its value, and a `verdict`:

    * ``example``: the value appears under at least `min_example_owners` owners;
    * ``live``: it appears under a single owner and looks generated rather than like a word or placeholder;
    * ``uncertain``: neither applies.

    `start` is the offset of the secret value. `match_start` is the offset of the full match, which for an
    assignment includes the key, as in ``password=``. Both ranges end at `end`.

    Spans of `BASE_KINDS` (assigned values, access key ids and hex strings) are always reported. Any other
    long token is reported as kind ``owned`` if it is live and no base span has the same range.

    Null or empty text has no spans. Null repositories or owners count as a single unknown value. Duplicate
    rows get the same spans and do not inflate the counts. All rows and other columns are preserved.
    """
    candidates_df = materialize(_candidates(documents, repository, owner))
    classified_df = lookup(
        candidates_df,
        materialize(_count_repositories_and_owners(candidates_df)),
        "value_sha256",
    ).withColumn(
        "verdict",
        F.when(F.col("n_owners") >= min_example_owners, EXAMPLE)
        .when((F.col("n_owners") == 1) & F.col("looks_generated"), LIVE)
        .otherwise(UNCERTAIN),
    )
    is_base = F.col("kind") != _OWNED_DETECTOR.name
    reported_df = classified_df.filter(
        is_base | ((F.col("verdict") == LIVE) & F.col("first_here"))
    )
    fields = (
        "start",
        "rank",
        "end",
        "kind",
        "value_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct(*fields))),
        lambda span: span.dropFields("rank"),
    )
    joined_df = join_on_document_key(
        documents, materialize(reported_df.groupBy("document").agg(spans)), "secrets"
    )
    return joined_df.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(scanned_documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the spans detected by `find_secrets` with `mask` and drop the `secrets` column.

    Overlapping or adjacent spans are merged. Text without spans is unchanged, including null text.
    """
    # Even when spans overlap, each gap runs from the nth smallest end to the (n+1)th smallest start.
    gap_starts = F.array_prepend(F.sort_array("secrets.end"), 0).alias("start")
    gap_ends = F.array_append("secrets.start", F.length("text")).alias("end")
    gaps = F.filter(
        F.arrays_zip(gap_starts, gap_ends),
        lambda gap, i: i.isin(0, F.size("secrets")) | (gap.start < gap.end),
    )

    def extract_gap_text(blocks: Column, gap: Column) -> Column:
        """Extract a gap from fixed-size blocks, since `substring` on the full text scans from the beginning."""
        block_indices = F.sequence(
            *(
                (offset / _BLOCK_CHARACTERS).cast("int")
                for offset in (gap.start, gap.end)
            )
        )
        block_text = F.concat_ws(
            "", F.transform(block_indices, lambda i: F.get(blocks, i))
        )
        return F.substring(
            block_text, gap.start % _BLOCK_CHARACTERS + 1, gap.end - gap.start
        )

    def apply_mask(blocks: Column) -> Column:
        return F.array_join(
            F.transform(gaps, lambda gap: extract_gap_text(blocks, gap)), mask
        )

    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0)
    redacted_text = F.when(F.size("secrets") > 0, let(blocks, apply_mask))
    return scanned_documents.withColumn(
        "text", redacted_text.otherwise(F.col("text"))
    ).drop("secrets")


def _candidates(documents: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Return one row per match, with offsets computed from a running sum of match and gap lengths."""
    text = text_or_empty()
    matches_df = documents.select(
        document_key().alias("document"),
        repository.alias("repository"),
        owner.alias("owner"),
        F.inline_outer(
            F.concat(
                *(
                    _matches(text, detector, rank)
                    for rank, detector in enumerate(_DETECTORS)
                )
            )
        ),
    )
    matches_df = matches_df.filter(F.col("kind").isNotNull()).distinct()
    partition_cols = ("document", "repository", "owner")
    end_offset = F.sum("advance").over(
        Window.partitionBy(*partition_cols, "rank").orderBy("ordinal")
    )
    spans_df = (
        matches_df.repartition("document")
        .withColumn("end", end_offset)
        .filter("long_enough")
    )
    spans_df = spans_df.withColumn("start", F.col("end") - F.col("length"))
    spans_df = spans_df.withColumn("match_start", F.col("end") - F.col("match_length"))
    span_window = Window.partitionBy(*partition_cols, "start", "end")
    return spans_df.withColumn(
        "first_here", F.col("rank") == F.min("rank").over(span_window)
    ).drop("ordinal", "advance", "length", "match_length", "long_enough")


def _matches(text: Column, detector: _SecretDetector, rank: int) -> Column:
    """Return a detector's leftmost non-overlapping matches, each with its end relative to the previous match's end."""

    def build_match_struct(match: Column, gap: Column, ordinal: Column) -> Column:
        return let(
            F.regexp_extract(match, detector.pattern, detector.value_group),
            lambda value: F.struct(
                F.lit(detector.name).alias("kind"),
                F.lit(rank).alias("rank"),
                ordinal.alias("ordinal"),
                (F.length(gap) + F.length(match)).alias("advance"),
                F.length(value).alias("length"),
                F.length(match).alias("match_length"),
                (F.length(value) >= detector.min_length).alias("long_enough"),
                F.sha2(value, 256).alias("value_sha256"),
                _looks_generated(value).alias("looks_generated"),
            ),
        )

    def build_match_array(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, detector.pattern)),
            lambda gaps: F.transform(
                matches,
                lambda match, ordinal: build_match_struct(
                    match, gaps[ordinal], ordinal
                ),
            ),
        )

    prefiltered_text = (
        F.when(text.rlike(detector.hint), text).otherwise("") if detector.hint else text
    )
    return let(
        F.regexp_extract_all(prefiltered_text, F.lit(detector.pattern), 0),
        build_match_array,
    )


def _looks_generated(value: Column) -> Column:
    """Check that a value interleaves letters and digits, has enough distinct characters, and is not a placeholder."""
    return (
        (F.regexp_count(value, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]")) >= 2)
        & (F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS)
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Compute exact distinct counts per value, aggregating in three stages so common values do not cause skew."""
    repositories_df = candidates.select(
        "value_sha256", "owner", "repository"
    ).distinct()
    owners_df = repositories_df.groupBy("value_sha256", "owner").count()
    return owners_df.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
