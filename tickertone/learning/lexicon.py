"""Learn valences for domain-specific terms missing from the lexicon."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    transform,
)

from tickertone.functions.text import split_on_whitespace
from tickertone.learning.reviews import TRAIN
from tickertone.operators.sentiment import lookup_form
from tickertone.scratch import materialize, materialize_with_metrics
from tickertone.sources.schemas import CORPUS_TEXT
from tickertone.sources.versions import VersionedTable

MAX_VALENCE = 4.0

# Valence per unit of log odds, and the squared z-score at which shrinkage halves the valence.
_VALENCE_PER_LOG_ODDS = 1.5
_SHRINKAGE_STRENGTH = 9.0
# Cap on the prior odds, limiting how far class imbalance can shift the neutral point.
_MAX_PRIOR_ODDS = 3.0


def learn_lexicon_additions(
    tone_dataset: DataFrame,
    valences: DataFrame,
    modifiers: DataFrame,
    min_articles: int = 10,
) -> DataFrame:
    """Estimate a valence for each out-of-lexicon token found in at least ``min_articles`` training articles.

    The valence is based on the token's log odds of appearing in a positive rather than a negative article,
    shrunk towards zero where the evidence is weak.
    """
    positive_count, negative_count = (
        count_if(col("human_tone") == tone) + 1 for tone in ("positive", "negative")
    )
    train_df, metrics = materialize_with_metrics(
        tone_dataset.filter(col("data_split") == TRAIN),
        odds=positive_count / negative_count,
    )
    prior_log_odds = math.log(
        min(max(metrics["odds"], 1 / _MAX_PRIOR_ODDS), _MAX_PRIOR_ODDS)
    )

    tokens = array_distinct(
        transform(split_on_whitespace(concat_ws(" ", *CORPUS_TEXT)), lookup_form)
    )
    token_stats = (
        train_df.select("human_tone", explode(tokens).alias("token"))
        .groupBy("token")
        .agg(
            count("*").alias("article_count"),
            (log(positive_count / negative_count) - prior_log_odds).alias("lean"),
            (1 / positive_count + 1 / negative_count).alias("variance"),
        )
        .filter(col("article_count") >= min_articles)
        .join(
            valences.select("token").union(modifiers.select("token")),
            "token",
            "left_anti",
        )
    )
    z_squared = col("lean") ** 2 / col("variance")
    valence = (
        col("lean")
        * _VALENCE_PER_LOG_ODDS
        * z_squared
        / (z_squared + _SHRINKAGE_STRENGTH)
    )
    clipped_valence = greatest(least(valence, lit(MAX_VALENCE)), lit(-MAX_VALENCE))
    return materialize(
        token_stats.select(
            "token", "article_count", F.round(clipped_valence, 4).alias("valence")
        )
    )


def write_extended_lexicon(
    valences: DataFrame, additions: DataFrame, path: str
) -> DataFrame:
    """Publish the existing entries, unchanged, together with the additions, and return the saved table."""
    table = VersionedTable(valences.sparkSession, path)
    table.replace(
        valences.select("token", "valence").union(additions.select("token", "valence"))
    )
    return table.read()
