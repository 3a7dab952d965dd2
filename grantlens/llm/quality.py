"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

All metrics are computed per row with built-in Spark expressions, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.columns import make_unique_column_name
from grantlens.llm.expressions import array_sum, indices, let, text_or_empty

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Sentence-ending punctuation in Latin, Arabic, Indic and East Asian scripts.
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[؟।。！？]"""
# Markup symbols and consecutive exclamation or question marks.
_NOISE_PATTERN = rf"{_SYMBOL_PATTERN}|[!?](?=[!?])"
# Separators between menu or breadcrumb entries.
_SEPARATOR_PATTERN = r" [|>»›·•] "
# Lines that contain only a web page navigation control.
_NAVIGATION_PATTERN = (
    r"^\W*(?:home|menu|search|next|previous|back to top|skip to (?:main )?content|read more|share(?: this)?"
    r"|(?:log|sign) ?(?:in|out|up)|contact us|about us)\W*$"
)
# Phrases found in legal notices and site boilerplate.
_BOILERPLATE_PATTERN = (
    r"all rights reserved|©|copyright \(c\)|(?:licensed|released) under|privacy policy|terms of (?:use|service)"
    r"|cookie policy|uses? cookies|enable javascript|subscribe to our|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality filters."""

    min_words: int = 20
    repeat_window: int = 8
    """A word counts as repeated if it is part of an n-gram of this size that occurs more than once in the text."""
    max_repeat_percent: int = 30
    max_notice_chars: int = 200
    """Longer lines are not treated as boilerplate even if they contain a boilerplate phrase."""
    max_entry_chars: int = 30
    """A line is a menu if it has at least two separators and averages at least one per this many characters."""
    max_noise_percent: int = 8
    max_lost_percent: int = 30


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, `clean_text` and a `kept` flag to each document.

    Words are delimited by ASCII whitespace. `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier line) and `n_repeat_words` are computed on the full text. `base_failed`
    is true if the text is too short or too repetitive.

    A non-blank line is removed by the first rule it fails and counted in ``n_<rule>_lines``:
    *navigation* for menus and controls, *boilerplate* for short notices, and *punctuation* for lines with
    no sentence-ending punctuation or a high symbol ratio. `lost_chars` is the total length of those lines.
    A document is kept unless it fails the base rules or loses more than `max_lost_percent` of its characters.

    Null text is treated as empty and fails. Rows are evaluated independently, including duplicates. Existing
    columns with these names are overwritten and all others are preserved.
    """
    metrics_col = make_unique_column_name("quality", documents)
    metrics_expr = let(text_or_empty(), lambda text: _text_metrics(text, rules))
    # The explode makes Spark compute the struct once, however many of its fields are read or filtered on.
    metrics_df = documents.withColumn(metrics_col, F.explode(F.array(metrics_expr)))
    metrics = F.col(metrics_col)
    word_metrics = metrics["words"]
    line_metrics = metrics["lines"]
    base_failed = (word_metrics["n_words"] < rules.min_words) | (
        100 * word_metrics["n_repeat_words"]
        > rules.max_repeat_percent * word_metrics["n_words"]
    )
    exceeds_loss_limit = (
        100 * line_metrics["lost_chars"] > rules.max_lost_percent * metrics["n_chars"]
    )
    metric_columns = {
        name: metrics[group][name]
        for group in ("words", "lines")
        for name in metrics_df.schema[metrics_col].dataType[group].dataType.names
    }
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~exceeds_loss_limit,
    }
    return metrics_df.withColumns(metric_columns | flag_columns).drop(metrics_col)


def _text_metrics(text: Column, rules: QualityRules) -> Column:
    words = F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
    return F.struct(
        F.length(text).cast("bigint").alias("n_chars"),
        let(words, lambda words: _word_metrics(text, words, rules)).alias("words"),
        let(F.split(text, "\n"), lambda lines: _line_metrics(lines, rules)).alias(
            "lines"
        ),
    )


def _word_metrics(text: Column, words: Column, rules: QualityRules) -> Column:
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        _count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(ngram_size)
                ),
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        any_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            any_duplicates,
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    def build_ngram(start: Column) -> Column:
        # Inside a lambda, `slice` would copy the whole array for every n-gram.
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(ngram_size))
        )

    return let(
        F.transform(indices(F.size(words) - ngram_size + 1), build_ngram),
        count_from_ngrams,
    )


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    def build_metrics(failures: Column) -> Column:
        def filter_lines(failed: bool) -> Column:
            return F.filter(lines, lambda _, i: failures[i].isNotNull() == failed)

        def count_failures(rule: str) -> Column:
            return F.size(F.filter(failures, lambda failure: failure == rule)).cast(
                "bigint"
            )

        non_blank = F.filter(lines, _has_word)
        duplicate_count = let(
            non_blank,
            lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank)),
        )
        return F.struct(
            duplicate_count.cast("bigint").alias("n_dup_lines"),
            *(count_failures(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
            F.length(F.concat_ws("", filter_lines(failed=True)))
            .cast("bigint")
            .alias("lost_chars"),
            F.array_join(filter_lines(failed=False), "\n").alias("clean_text"),
        )

    def check_line(line: Column) -> Column:
        return let(
            F.length(line).cast("bigint"),
            lambda length: _first_failed_rule(line, length, rules),
        )

    return let(F.transform(lines, check_line), build_metrics)


def _first_failed_rule(line: Column, length: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it fails none."""
    is_short = length <= rules.max_notice_chars
    is_menu = F.regexp_count(line, F.lit(_SEPARATOR_PATTERN)) >= F.greatest(
        length / rules.max_entry_chars, F.lit(2)
    )
    is_noisy = (
        F.regexp_count(line, F.lit(_NOISE_PATTERN))
        > length * rules.max_noise_percent / 100
    )
    navigation, boilerplate, punctuation = LINE_RULES
    return (
        F.when(~_has_word(line), None)
        .when(
            is_menu | (is_short & F.lower(line).rlike(_NAVIGATION_PATTERN)), navigation
        )
        .when(is_short & F.lower(line).rlike(_BOILERPLATE_PATTERN), boilerplate)
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, punctuation)
    )


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{_WHITESPACE_CHARS}]")
