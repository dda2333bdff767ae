"""Train an article tone classifier on human labels, as an alternative to the lexicon."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    concat_ws,
    element_at,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tickertone.functions.scores import LABELS
from tickertone.learning.classifier import TermClassifier
from tickertone.learning.reviews import HELD_OUT, TRAIN
from tickertone.operators.scaling import repartition_if_small
from tickertone.scratch import materialize_with_metrics
from tickertone.sources.schemas import CORPUS_TEXT

logger = logging.getLogger(__name__)

# Matches a negation and an optional adverb, up to the start of the negated word.
_NEGATION_PATTERN = r"(?:\b(?:no|not|never|without|hardly|neither|nor|cannot)|n't)\s+(?:(?:\w+ly|very|somewhat)\s+)?"


def _extract_terms() -> Column:
    """Extract the distinct words of the text, marking negated words as ``~word``."""
    marked_text = regexp_replace(
        lower(concat_ws(" ", *CORPUS_TEXT)), _NEGATION_PATTERN, " ~"
    )
    return array_distinct(regexp_extract_all(marked_text, lit(r"~?\p{L}+"), 0))


def train_tone_classifier(
    tone_dataset: DataFrame, model_path: str, l2_penalty: float = 20.0
) -> None:
    """Fit a model to the training articles and publish it."""
    label = array_position(lit(list(LABELS)), col("human_tone")) - 1
    examples = tone_dataset.filter(col("data_split") == TRAIN).select(
        _extract_terms().alias("terms"), label.alias("label")
    )
    TermClassifier.fit(examples, len(LABELS), l2_penalty).save(
        tone_dataset.sparkSession, model_path
    )


def predict_tone(articles: DataFrame, model_path: str) -> DataFrame:
    """Replace the text columns with the saved model's ``predicted_tone`` and its probability, ``confidence``."""
    features = (
        repartition_if_small(articles, "article_id")
        .withColumn("terms", _extract_terms())
        .drop(*CORPUS_TEXT)
    )
    predictions = TermClassifier.load(articles.sparkSession, model_path).predict(
        features
    )
    max_probability = array_max("chances")
    tone = element_at(
        lit(list(LABELS)), array_position("chances", max_probability).cast("int")
    )
    # Round to six decimals to hide floating-point noise from non-deterministic gradient summation order.
    confidence = greatest(F.round(max_probability, 6), lit(1 / len(LABELS)))
    return predictions.withColumns(
        {"predicted_tone": tone, "confidence": confidence}
    ).drop("chances")


def learn_tone_classifier(
    tone_dataset: DataFrame, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train, then label all articles with the saved model. Returns the predictions and the held-out accuracy."""
    train_tone_classifier(tone_dataset, model_path)
    is_correct = (col("predicted_tone") == col("human_tone")).cast("int")
    predictions, metrics = materialize_with_metrics(
        predict_tone(tone_dataset, model_path),
        accuracy=avg(when(col("data_split") == HELD_OUT, is_correct)),
    )
    logger.info("Held-out accuracy of the tone classifier: %s", metrics["accuracy"])
    return predictions, metrics["accuracy"]
