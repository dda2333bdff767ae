"""Explain sentiment scores through top headlines, top contributing words and headline/body conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    concat_ws,
    count,
    desc,
    greatest,
    least,
    posexplode,
    when,
)

from tickertone.functions.scores import LABEL_THRESHOLD, nan_to_null, score_to_label
from tickertone.functions.text import normalize_title
from tickertone.operators.dating import filter_trailing, with_published_time
from tickertone.operators.scaling import first_per_key, top_per_key
from tickertone.operators.sentiment import (
    Lexicon,
    score_sentiment,
    standard_rules,
    concat_text_columns,
)
from tickertone.sources.schemas import STORE_TEXT


def top_headlines(news: DataFrame, days: int = 7, limit: int = 3) -> DataFrame:
    """Return each ticker's most positive and most negative distinct headlines from the last ``days`` days."""
    recent_news = filter_trailing(with_published_time(news), days)
    candidates = recent_news.withColumns(
        {"side": score_to_label(nan_to_null()), "headline": normalize_title("title")}
    ).filter(
        col("ticker").isNotNull()
        & col("headline").isNotNull()
        & (col("side") != "neutral")
    )
    sort_order = [F.abs("sentiment_score").desc(), desc("published_time"), "ingest_seq"]
    deduplicated = first_per_key(candidates, ["ticker", "side", "headline"], sort_order)
    ranked = top_per_key(
        deduplicated, ["ticker", "side"], sort_order, limit, "headline_rank"
    )
    return ranked.select(
        "ticker",
        "side",
        "headline_rank",
        "ingest_seq",
        "title",
        "url",
        "sentiment_score",
    )


def sentiment_drivers(news: DataFrame, lexicon: Lexicon, limit: int = 10) -> DataFrame:
    """Return the lexicon words with the largest absolute contribution to each ticker's article scores."""
    texts = concat_text_columns(
        news.filter(col("ticker").isNotNull()), ["ingest_seq", "ticker"], STORE_TEXT
    )
    per_article = (
        standard_rules(texts, lexicon)
        .filter(col("_valence").isNotNull())
        .groupBy("ingest_seq", "ticker", col("_token").alias("token"))
        .agg(
            count("*").alias("occurrences"),
            F.sum("_contribution").alias("contribution"),
        )
    )
    totals = per_article.groupBy("ticker", "token").agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("article_count"),
        bround(F.sum("contribution"), 4).cast("double").alias("contribution"),
    )
    return top_per_key(
        totals,
        ["ticker"],
        [F.abs("contribution").desc(), "token"],
        limit,
        "driver_rank",
    )


def headline_body_conflicts(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the articles whose title and body have opposite sentiment when scored separately."""
    sections = posexplode(
        array("title", concat_ws(" ", "description", "content"))
    ).alias("half", "text")
    texts = articles.select("article_id", "source_name", sections)
    section_scores = score_sentiment(
        texts, lexicon, ["article_id", "source_name", "half"], ["text"]
    )
    score_columns = ("title_score", "body_score")
    article_scores = section_scores.groupBy("article_id", "source_name").agg(
        *[
            F.max(when(col("half") == index, col("sentiment_score"))).alias(name)
            for index, name in enumerate(score_columns)
        ]
    )
    return article_scores.filter(
        (greatest(*score_columns) >= LABEL_THRESHOLD)
        & (least(*score_columns) <= -LABEL_THRESHOLD)
    )
