"""Line-level quality filtering using built-in Spark functions.

Each line is checked against punctuation, navigation and boilerplate rules. Failing lines are removed, and a
document is rejected if it loses too much text. Rows are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"

# Patterns for sentence terminators and menu item separators.
SENTENCE_END = r"""[.!?…](?:["'”’»)\]]*(?:\s|$))|[。！？؟।]"""
MENU_SEPARATOR = "[|»›•·]"

# Phrases that start short navigation lines, and phrases that appear in short boilerplate lines.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "see also",
    "log in",
    "sign in",
    "sign up",
    "subscribe",
    "share",
    "follow us",
    "contact us",
    "about us",
    "click here",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "©",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks."""

    short_line_words: int = 20
    max_symbols_per_word: float = 0.5
    max_separators_per_word: float = 0.2
    max_echoes_per_word: float = 0.5
    max_lost_percent: int = 40
    min_words: int = 20
    repeat_window: int = 8
    max_repeated_percent: int = 30


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), func)[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _first_failed_rule(
    line: Column, words: Column, symbol_count: Column, rules: QualityRules
) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes."""
    count = size(words)
    is_short = count <= rules.short_line_words
    is_menu = regexp_count(line, lit(MENU_SEPARATOR)) > greatest(
        count * rules.max_separators_per_word, lit(1)
    )
    is_nav_link = is_short & line.rlike(
        rf"(?i)^\P{{L}}*+(?:{'|'.join(NAVIGATION_PHRASES)})\P{{L}}*+$"
    )
    is_notice = is_short & line.rlike(f"(?i){'|'.join(BOILERPLATE_PHRASES)}")
    consecutive_repeats = size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    )
    noise_count = symbol_count + regexp_count(line, lit("[!?][!?]+"))
    return (
        when(count == 0, lit(None))
        .when(is_menu | is_nav_link, "navigation")
        .when(
            is_notice | (consecutive_repeats > count * rules.max_echoes_per_word),
            "boilerplate",
        )
        .when(
            ~line.rlike(SENTENCE_END)
            | (noise_count > count * rules.max_symbols_per_word),
            "punctuation",
        )
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def parse_line(line: Column) -> Column:
        symbol_count = regexp_count(line, lit(SYMBOL))
        return struct(
            line.alias("text"),
            extract_words(line).alias("words"),
            symbol_count.alias("symbols"),
        )

    def apply_rules(line: Column) -> Column:
        failed_rule = _first_failed_rule(
            line["text"], line["words"], line["symbols"], rules
        )
        return line.withField("chars", length(concat_ws("", line["words"]))).withField(
            "failed", failed_rule
        )

    return transform(transform(split(text, "\n"), parse_line), apply_rules)


def _count_repeated_ngram_words(words: Column, n: int) -> Column:
    """Count the words covered by any n-gram that occurs more than once."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["run"].isin(
                get(sorted_ngrams, i - 1)["run"], get(sorted_ngrams, i + 1)["run"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts, lambda start, i: least(start - get(starts, i - 1), lit(n))
            )
        )

    def count_repeated_words(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda ngram, i: struct(ngram.alias("run"), i.alias("start"))
            )
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            _let(_let(sorted_ngrams, find_repeat_starts), count_covered_words),
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - n + 1)
    ngrams = transform(starts, lambda start: concat_ws(" ", F.slice(words, start, n)))
    return when(size(words) > n, _let(ngrams, count_repeated_words)).otherwise(0)


def _compute_metrics(lines: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line["chars"] > 0)["text"]
    failed_lines = F.filter(lines, lambda line: line["failed"].isNotNull())
    num_repeated = _let(
        flatten(lines["words"]),
        lambda words: _count_repeated_ngram_words(words, rules.repeat_window),
    )
    return struct(
        _array_sum(transform(lines, lambda line: size(line["words"]))).alias("n_words"),
        _array_sum(lines["chars"]).alias("word_chars"),
        _array_sum(lines["symbols"]).alias("n_symbols"),
        (size(non_blank_lines) - size(array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        num_repeated.alias("n_repeat_words"),
        array_join(
            F.filter(lines, lambda line: line["failed"].isNull())["text"], "\n"
        ).alias("clean_text"),
        size(failed_lines).cast("long").alias("n_removed_lines"),
        _array_sum(failed_lines["chars"]).alias("lost_chars"),
        sort_array(array_distinct(failed_lines["failed"])).alias("failed_rules"),
    )


def with_quality_verdict(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each full ``text`` line by line and flag whether the document is ``kept``.

    Words are split on ASCII whitespace and lines on line feeds. Adds the following columns:

    - input metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
      an earlier line) and ``n_repeat_words`` (words in any repeated n-gram of ``repeat_window`` words);
    - cleaning results: ``clean_text``, ``n_removed_lines``, ``lost_chars`` (excluding whitespace) and ``failed_rules``;
    - flags: ``base_failed`` if the text is too short or too repetitive, and ``kept`` if it is neither and has lost
      at most ``max_lost_percent``. A value exactly at a threshold passes.

    Null is treated as empty text, which fails as too short. Blank lines are preserved. Rows are evaluated
    independently, including duplicates. Output columns replace input columns of the same name.
    """
    lines = _evaluate_lines(coalesce(col("text"), lit("")), rules)
    metrics = inline(
        transform(
            array(lines),
            lambda evaluated_lines: _compute_metrics(evaluated_lines, rules),
        )
    )
    metrics_df = docs.drop(*docs.select(metrics).columns, "base_failed", "kept").select(
        "*", metrics
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "word_chars"
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )
