"""Queries that train models or evaluate rule-based scores against human labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.learning import forecast, lexicon, relevance, reviews, themes, tone
from tickertone.plans import FORECAST_CUTOFF, TRAINING_CUTOFF
from tickertone.scratch import scratch_path
from tickertone.sources.tables import Tables


def _load_tone_dataset(tables: Tables) -> DataFrame:
    return reviews.build_tone_dataset(
        tables.corpus(), tables.reviews(), TRAINING_CUTOFF
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of human tone labels against rule-based labels."""
    tables = Tables(spark, data_dir)
    return reviews.scorer_agreement(tables.corpus(), tables.reviews(), tables.lexicon())


def tune_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each pair of label thresholds against the human tone labels."""
    tables = Tables(spark, data_dir)
    return reviews.tune_label_thresholds(_load_tone_dataset(tables), tables.lexicon())


def learn_tone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the reviews and predict the tone of every English article."""
    predictions, _ = tone.learn_tone_classifier(
        _load_tone_dataset(Tables(spark, data_dir)), scratch_path(spark, "model")
    )
    return predictions


def learn_mention_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the probability that each English alias match refers to the company."""
    tables = Tables(spark, data_dir)
    predictions, _ = relevance.learn_mention_relevance(
        tables.corpus(),
        tables.aliases(),
        tables.reviews(),
        TRAINING_CUTOFF,
        scratch_path(spark, "model"),
    )
    return predictions


def learn_lexicon_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return learned valences for out-of-vocabulary words and write the extended lexicon."""
    tables = Tables(spark, data_dir)
    additions = lexicon.learn_lexicon_additions(
        _load_tone_dataset(tables), tables.valences(), tables.modifiers()
    )
    lexicon.write_extended_lexicon(
        tables.valences(), additions, scratch_path(spark, "lexicon")
    )
    return additions


def forecast_news_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's forecast and actual article counts for the week after the cutoff."""
    return forecast.forecast_news_volume(
        Tables(spark, data_dir).store(), FORECAST_CUTOFF
    ).rows


def news_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the article count and mean score per ticker and discovered theme."""
    return themes.news_themes(Tables(spark, data_dir).store())
