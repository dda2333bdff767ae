"""Match all ticker aliases against a corpus in a single pass.

An alias matches when its words appear consecutively in one field. Text is exploded into words, a join on
the first word finds the few candidate start positions, and a second join looks up the full phrase at each
position. The cost scales with text length rather than with the number of aliases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    get,
    posexplode,
    posexplode_outer,
    size,
    split,
    substring_index,
)

from tickertone.functions.text import words
from tickertone.operators.scaling import (
    broadcast_if_small,
    join_by_hash,
    repartition_if_small,
)
from tickertone.sources.schemas import CORPUS_TEXT

_CONTEXT_OFFSETS = (1, 2)


def alias_phrases(aliases: DataFrame) -> DataFrame:
    """Build a lookup table of each ticker's distinct tokenised aliases for :func:`find_mentions`."""
    phrases = aliases.select("ticker", array_join(words("alias"), " ").alias("phrase"))
    distinct_phrases = phrases.filter(col("phrase") != "").distinct()
    return broadcast_if_small(
        distinct_phrases.withColumn("word_count", size(split("phrase", " ")))
    )


def find_mentions(
    articles: DataFrame, phrases: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per occurrence of a ticker's phrase; ``field_no`` is 0 for the title.

    ``before`` and ``after`` contain the two words on either side, nearest first. ``keep`` lists small article
    columns to pass through to the output.
    """
    passthrough_columns = ["article_id", *keep]
    first_words = phrases.select(
        substring_index("phrase", " ", 1).alias("word"), "word_count"
    ).distinct()
    max_word_count = phrases.agg(F.max("word_count")).scalar()
    # An inner explode would make Spark re-evaluate the tokeniser regex to filter out empty arrays.
    tokens = (
        repartition_if_small(articles, "article_id")
        .select(
            *passthrough_columns,
            posexplode(array(*CORPUS_TEXT)).alias("field_no", "text"),
        )
        .withColumn("words", words("text"))
        .select(
            *passthrough_columns,
            "field_no",
            "words",
            posexplode_outer("words").alias("word_no", "word"),
        )
        .withColumn(
            "before",
            array(
                *[get("words", col("word_no") - offset) for offset in _CONTEXT_OFFSETS]
            ),
        )
        .withColumn(
            "words",
            F.slice(
                "words", col("word_no") + 1, max_word_count + len(_CONTEXT_OFFSETS)
            ),
        )
    )
    phrase = concat_ws(" ", F.slice("words", 1, col("word_count")))
    candidates = join_by_hash(tokens, first_words, "word", "inner").withColumn(
        "phrase", phrase
    )
    matches = candidates.join(phrases, ["phrase", "word_count"])
    words_after = array(
        *[get("words", col("word_count") + offset - 1) for offset in _CONTEXT_OFFSETS]
    ).alias("after")
    return matches.select(
        "ticker",
        *passthrough_columns,
        "phrase",
        "word_count",
        "field_no",
        "word_no",
        "before",
        words_after,
    )


def tag_articles(
    articles: DataFrame, phrases: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per (ticker, article) pair where the article mentions any of the ticker's phrases."""
    mentions = find_mentions(articles, phrases, keep)
    return mentions.groupBy("ticker", "article_id", *keep).agg(
        (F.min("field_no") == 0).alias("in_title")
    )


def match_aliases(
    articles: DataFrame, aliases: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per (ticker, article) pair with an alias match, ignoring case and punctuation."""
    return tag_articles(articles, alias_phrases(aliases), keep)
