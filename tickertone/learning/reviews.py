"""Build labels from human reviews and evaluate the rule-based scorer against them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickertone.functions.scores import LABELS, score_to_units
from tickertone.functions.times import timestamp_literal
from tickertone.operators.search import filter_by_language
from tickertone.operators.sentiment import Lexicon, score_sentiment
from tickertone.scratch import materialize
from tickertone.sources.schemas import CORPUS_TEXT

TRAIN = "train"
HELD_OUT = "held_out"
UNREVIEWED = "unreviewed"


def latest_verdict(label_col: str) -> Column:
    """Return an aggregate expression that selects ``label_col`` from the most recent review."""
    return max_by(label_col, struct("reviewed_at", "review_id"))


def human_tones(reviews: DataFrame) -> DataFrame:
    """Return each reviewed article's ``human_tone``, taken from its latest review with a valid tone."""
    return (
        reviews.filter(col("tone").isin(*LABELS))
        .groupBy("article_id")
        .agg(latest_verdict("tone").alias("human_tone"))
    )


def data_split(label_col: str, cutoff: datetime) -> Column:
    """Assign labelled rows indexed before ``cutoff`` to the training set and hold out the other labelled rows."""
    is_before_cutoff = col("indexed_at") < timestamp_literal(cutoff)
    return (
        when(col(label_col).isNull(), UNREVIEWED)
        .when(is_before_cutoff, TRAIN)
        .otherwise(HELD_OUT)
    )


def build_tone_dataset(
    corpus: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the text of every English article, with its ``data_split`` and ``human_tone``."""
    dataset = filter_by_language(corpus).join(
        human_tones(reviews), "article_id", "left"
    )
    return dataset.select(
        "article_id",
        data_split("human_tone", cutoff).alias("data_split"),
        "human_tone",
        *CORPUS_TEXT,
    )


def scorer_agreement(
    corpus: DataFrame, reviews: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute the confusion matrix of human tones against rule-based labels, including zero-count cells."""
    labelled = corpus.join(human_tones(reviews), "article_id")
    scored = score_sentiment(
        labelled, lexicon, ["article_id", "human_tone"], CORPUS_TEXT
    )
    label_pairs = scored.select(
        "human_tone", coalesce("sentiment_label", lit("unscored")), lit(1)
    )
    zero_cells = (
        corpus.sparkSession.range(1)
        .select(explode(lit(list(LABELS))).alias("human_tone"))
        .select(
            "*",
            explode(lit([*LABELS, "unscored"])).alias("scored_label"),
            lit(0).alias("found"),
        )
    )
    confusion_matrix = (
        zero_cells.union(label_pairs)
        .groupBy("human_tone", "scored_label")
        .agg(F.sum("found").alias("article_count"))
    )
    tone_total = F.sum("article_count").over(Window.partitionBy("human_tone"))
    return confusion_matrix.withColumn(
        "tone_share", try_divide(col("article_count"), tone_total)
    )


def tune_label_thresholds(
    tone_dataset: DataFrame, lexicon: Lexicon, step: int = 5
) -> DataFrame:
    """Count correct labels for each threshold pair (in hundredths) and flag the best pair on the training set.

    Scores are first bucketed between adjacent thresholds, so the grid search runs on a few hundred
    pre-aggregated counts rather than on individual articles.
    """
    labelled = tone_dataset.filter(col("human_tone").isNotNull())
    scored = score_sentiment(
        labelled, lexicon, ["article_id", "data_split", "human_tone"], CORPUS_TEXT
    )
    # Truncating towards zero maps a score to the largest-magnitude threshold it reaches, preserving its sign.
    bucket = (score_to_units(col("sentiment_score")) / (100 * step)).cast("int") * step
    bucket_counts = scored.groupBy(
        "data_split", "human_tone", bucket.alias("band")
    ).count()

    thresholds = sequence(lit(step), lit(99), lit(step))
    predicted_label = (
        when(col("band") >= col("positive_cut"), "positive")
        .when(col("band") <= -col("negative_cut"), "negative")
        .when(col("band").isNotNull(), "neutral")
    )
    correct_count = when(predicted_label == col("human_tone"), col("count"))
    # The row of nulls keeps the grid complete when nothing has been reviewed.
    grid = materialize(
        bucket_counts.unionByName(
            tone_dataset.sparkSession.range(1).select(), allowMissingColumns=True
        )
        .withColumn("positive_cut", explode(thresholds))
        .withColumn("negative_cut", explode(thresholds))
        .groupBy("positive_cut", "negative_cut")
        .agg(
            *[
                zeroifnull(
                    F.sum(when(col("data_split") == split, correct_count))
                ).alias(f"{split}_correct")
                for split in (TRAIN, HELD_OUT)
            ]
        )
    )
    rank_key = struct(
        (-col("train_correct")).alias("errors"), "positive_cut", "negative_cut"
    )
    return grid.withColumn("chosen", rank_key == grid.agg(F.min(rank_key)).scalar())
