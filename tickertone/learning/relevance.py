"""Learn which alias matches are about the company, rather than an ordinary word or a passing mention."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    concat_ws,
    flatten,
    floor,
    get,
    least,
    lit,
    log2,
    size,
    struct,
    when,
)

from tickertone.learning.classifier import TermClassifier
from tickertone.learning.reviews import HELD_OUT, TRAIN, data_split, latest_verdict
from tickertone.operators.matching import alias_phrases, find_mentions
from tickertone.operators.search import filter_by_language
from tickertone.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


def _feature_term(prefix: str, *values: Column | str) -> Column:
    return concat_ws(":", lit(prefix), *values)


def extract_mention_features(articles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per ticker and matching article, with mention position and context features in ``terms``."""
    context_features = [
        _feature_term(f"{side}{offset}", get(side, offset))
        for side in ("before", "after")
        for offset in range(2)
    ]
    mention_features = array(
        _feature_term("phrase", "phrase"),
        _feature_term("field", "field_no"),
        _feature_term("length", "word_count"),
        *context_features,
    )
    first_mention = F.min(struct("field_no", "word_no"))
    # The collected sets stay small: each covers one ticker's mentions in one article.
    mention_count = size(collect_set(_feature_term("at", "field_no", "word_no")))
    article_features = array(
        _feature_term(
            "first", first_mention.field_no, floor(log2(first_mention.word_no + 1))
        ),
        _feature_term("mentions", least(mention_count, lit(4))),
    )
    terms = array_union(article_features, flatten(collect_set(mention_features)))
    mentions = find_mentions(articles, alias_phrases(aliases), keep=["indexed_at"])
    return mentions.groupBy("ticker", "article_id", "indexed_at").agg(
        terms.alias("terms")
    )


def predict_relevance(features: DataFrame, model_path: str) -> DataFrame:
    """Replace ``terms`` with the saved model's probability that the article is about the company."""
    predictions = TermClassifier.load(features.sparkSession, model_path).predict(
        features
    )
    return predictions.withColumn("relevance", F.round(get("chances", 1), 6)).drop(
        "chances"
    )


def learn_mention_relevance(
    corpus: DataFrame,
    aliases: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    model_path: str,
    l2_penalty: float = 10.0,
) -> tuple[DataFrame, float | None]:
    """Train on the labelled English matches indexed before ``cutoff``, then score all matches with the saved model.

    Returns the predictions and the held-out ROC AUC, which is None unless the held-out set contains both classes.
    """
    labels = (
        reviews.filter(col("relevant").isNotNull())
        .groupBy(col("symbol").alias("ticker"), "article_id")
        .agg(latest_verdict("relevant").alias("human_relevant"))
    )
    dataset = extract_mention_features(filter_by_language(corpus), aliases).join(
        labels, ["ticker", "article_id"], "left"
    )
    split = col("data_split")
    is_relevant = col("human_relevant")
    matches = materialize(
        dataset.withColumn("data_split", data_split("human_relevant", cutoff)).select(
            "ticker", "article_id", split, is_relevant, "terms"
        )
    )
    examples = matches.filter(split == TRAIN).withColumn(
        "label", is_relevant.cast("int")
    )
    TermClassifier.fit(examples, 2, l2_penalty).save(corpus.sparkSession, model_path)

    predictions, metrics = materialize_with_metrics(
        predict_relevance(matches, model_path),
        verdicts=collect_set(when(split == HELD_OUT, is_relevant)),
    )
    auc = None
    if len(metrics["verdicts"]) == 2:
        held_out = predictions.filter(split == HELD_OUT).withColumn(
            "label", is_relevant.cast("double")
        )
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="relevance", numBins=0
        ).evaluate(held_out)
    logger.info("Held-out area under the curve of the relevance model: %s", auc)
    return predictions, auc
