"""Queries on trends, outlets, stories and the ticker co-mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.analytics import (
    communities,
    explain,
    history,
    network,
    outlets,
    reprints,
    sketches,
    stories,
    trends,
)
from tickertone.operators.dedup import backfill_keys
from tickertone.sources.tables import Tables


def rolling_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and mean scores per ticker over rolling windows of 1, 7 and 30 calendar days."""
    return trends.rolling_ticker_sentiment(Tables(spark, data_dir).store())


def point_in_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary as of the end of each historical day."""
    return history.point_in_time_summary(Tables(spark, data_dir).store())


def sentiment_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by the change in sentiment between the last 7 days and the rest of the last 30."""
    return trends.sentiment_movers(Tables(spark, data_dir).store())


def news_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a ticker's news volume spiked relative to the previous 30 days."""
    return trends.news_volume_spikes(Tables(spark, data_dir).store())


def sentiment_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a ticker's sentiment changed from positive to negative or vice versa."""
    return trends.sentiment_reversals(Tables(spark, data_dir).store())


def top_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's three most positive and three most negative headlines from the last 7 days."""
    return explain.top_headlines(Tables(spark, data_dir).store())


def source_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article volume and sentiment per outlet and ticker."""
    return outlets.source_sentiment_profile(Tables(spark, data_dir).store())


def source_adjusted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's sentiment adjusted for outlet bias."""
    return outlets.source_adjusted_sentiment(Tables(spark, data_dir).store())


def syndicated_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stories stored under multiple URLs."""
    return stories.syndicated_stories(backfill_keys(Tables(spark, data_dir).store()))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored row to a story cluster."""
    return stories.story_clusters(Tables(spark, data_dir).store())


def story_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticker summary, counting each story once regardless of reprints or edits."""
    return stories.story_summary(Tables(spark, data_dir).store())


def reworded_reprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find syndicated copies with near-duplicate headlines."""
    return reprints.reworded_reprints(Tables(spark, data_dir).store())


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tickers that appear in the same articles."""
    return network.ticker_co_mentions(Tables(spark, data_dir).store())


def ticker_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's centrality in the co-mention graph."""
    return network.ticker_centrality(Tables(spark, data_dir).store())


def ticker_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticker to a community and compare its sentiment with that of its peers."""
    return communities.ticker_communities(Tables(spark, data_dir).store())


def approx_ticker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of URLs, outlets and authors per ticker and window."""
    return sketches.approx_ticker_reach(Tables(spark, data_dir).store())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles, per ticker and overall."""
    return sketches.approx_score_quantiles(Tables(spark, data_dir).store())


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay before each outlet's articles become searchable."""
    return sketches.approx_arrival_delay(Tables(spark, data_dir).corpus())


def frequent_headline_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent terms in positive, neutral and negative headlines."""
    return sketches.frequent_headline_terms(Tables(spark, data_dir).store())
