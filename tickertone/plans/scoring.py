"""Queries that score text and explain the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.analytics import explain
from tickertone.operators import sentiment
from tickertone.operators.search import filter_by_language
from tickertone.sources.schemas import CORPUS_TEXT
from tickertone.sources.tables import Tables


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment score and label of every corpus article."""
    tables = Tables(spark, data_dir)
    return sentiment.score_sentiment(
        tables.corpus(), tables.lexicon(), ["article_id"], CORPUS_TEXT
    )


def _score_extended_and_standard(articles: DataFrame, tables: Tables) -> DataFrame:
    lexicon = tables.lexicon()
    extended = sentiment.score_sentiment(
        articles, lexicon, ["article_id"], CORPUS_TEXT, tables.extended_rules()
    )
    standard = sentiment.score_sentiment(articles, lexicon, ["article_id"], CORPUS_TEXT)
    return extended.join(
        standard.toDF("article_id", "standard_score", "standard_label"), "article_id"
    )


def score_idioms_and_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every article with idiom, emoji and special negation rules, alongside its standard score and label."""
    tables = Tables(spark, data_dir)
    return _score_extended_and_standard(tables.corpus(), tables)


def score_opinion_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare extended and standard scores for informal opinion pieces, where idioms and emoji matter most."""
    tables = Tables(spark, data_dir)
    return _score_extended_and_standard(tables.opinions(), tables)


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lexicon words that contribute most to each ticker's scores."""
    tables = Tables(spark, data_dir)
    return explain.sentiment_drivers(tables.store(), tables.lexicon())


def headline_body_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find English articles whose headline and body have opposite sentiment polarity."""
    tables = Tables(spark, data_dir)
    return explain.headline_body_conflicts(
        filter_by_language(tables.corpus()), tables.lexicon()
    )
