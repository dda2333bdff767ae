"""Builders for small test corpora. All words and languages are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": ("sk", "or", "val", "hei", "m", "dr", "ung", "tj"),
    "south": ("la", "mi", "ño", "que", "ra", "bé", "ci", "to"),
    "east": ("ко", "на", "ри", "ст", "во", "де", "мы", "жу"),
    "west": ("wh", "yx", "pf", "zz", "gw", "aa", "uy", "fb"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b\x1cc \U0001f600 é\0",
    "1234 !!",
    "x" * 70_000,
]


def words(rng: Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: Random, word_count: int, language: str = "north") -> str:
    """Generate ten-word sentences with a line break after every third sentence."""
    separators = [" "] * 9 + [". "] + [" "] * 9 + [". "] + [" "] * 9 + [".\n"]
    text = "".join(
        word + separators[i % 30]
        for i, word in enumerate(words(rng, word_count, language))
    )
    return text.rstrip(". \n") + "."


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0, in at most three partitions."""
    return create_documents_df_from_rows(spark, enumerate(texts))


def create_documents_df_from_rows(
    spark: SparkSession, rows: Iterable[tuple]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", list(rows)).coalesce(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with output or intermediate columns, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*column_names, "odd.name"], lit("mine")))


def in_order(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by ``doc_id``."""
    return [
        tuple(row[1:])
        for row in sorted(
            df.select("doc_id", *column_names).collect(), key=lambda row: row[0]
        )
    ]


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
