"""Readers for the input tables in a data directory, each stored as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, get, lower, split

from tickertone.operators.aliases import company_aliases
from tickertone.operators.idioms import ExtendedRules
from tickertone.operators.sentiment import Lexicon, Rules
from tickertone.sources import schemas
from tickertone.sources.files import FileSystem


def read_pages(
    spark: SparkSession, landing_path: str, file_format: str = "json"
) -> DataFrame:
    """Recursively read search responses from a landing directory, one row per request."""
    if not FileSystem(spark, landing_path).exists(landing_path):
        raise FileNotFoundError(f"No landing folder at {landing_path}")
    reader = spark.read.format(file_format).schema(schemas.RESPONSE_PAGES)
    return reader.options(recursiveFileLookup="true", mode="FAILFAST").load(
        landing_path
    )


def read_valence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated lexicon file whose first two fields are the token and its valence.

    Tokens are lowercased, and the valences of duplicate tokens are averaged.
    """
    fields = split("value", "\t")
    entries_df = spark.read.text(path).select(
        lower(get(fields, 0)).alias("token"),
        get(fields, 1).try_cast("double").alias("valence"),
    )
    return entries_df.dropna().groupBy("token").agg(avg("valence").alias("valence"))


@dataclass(frozen=True)
class Tables:
    """Loads the tables in ``folder`` on demand, so only those a job reads need to exist."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))

    def watchlist(self) -> DataFrame:
        return self._read("watchlist", schemas.WATCHLIST)

    def companies(self) -> DataFrame:
        return self._read("companies", schemas.COMPANIES)

    def corpus(self) -> DataFrame:
        return self._read("article_corpus", schemas.ARTICLE_CORPUS)

    def opinions(self) -> DataFrame:
        return self._read("opinion_pieces", schemas.OPINION_PIECES)

    def pages(self) -> DataFrame:
        return self._read("response_pages", schemas.RESPONSE_PAGES)

    def csv_exports(self) -> DataFrame:
        return self._read("csv_exports", schemas.CSV_EXPORTS)

    def reviews(self) -> DataFrame:
        return self._read("article_reviews", schemas.ARTICLE_REVIEWS)

    def store(self) -> DataFrame:
        """Read the news store with an inferred schema, since its columns vary between releases."""
        return self.spark.read.parquet(self.path("news_store"))

    def aliases(self) -> DataFrame:
        """Return the company aliases for the watchlist tickers."""
        return company_aliases(self.watchlist(), self.companies())

    def valences(self) -> DataFrame:
        return self._read("sentiment_lexicon", schemas.SENTIMENT_LEXICON)

    def modifiers(self) -> DataFrame:
        return self._read("modifier_words", schemas.MODIFIER_WORDS)

    def extended_rules(self) -> ExtendedRules:
        """Build the extended scoring rules, using the idiom and emoji description tables if present.

        Neither lookup table grows with news volume, so both are collected and embedded in the plan as literals.
        """
        lookup_tables = {
            "idioms": ("sentiment_idioms", schemas.SENTIMENT_IDIOMS),
            "emoji": ("emoji_descriptions", schemas.EMOJI_DESCRIPTIONS),
        }
        fs = FileSystem(self.spark, self.folder)
        existing_tables = {
            field: table
            for field, table in lookup_tables.items()
            if fs.exists(self.path(table[0]))
        }
        return ExtendedRules(
            **{
                field: dict(self._read(*table).collect())
                for field, table in existing_tables.items()
            }
        )

    def lexicon(self, rules: Rules | None = None) -> Lexicon:
        """Build the scoring lexicon from the valence and modifier tables."""
        return Lexicon.of(self.valences(), self.modifiers(), rules)
