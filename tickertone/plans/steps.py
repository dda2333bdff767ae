"""Individual steps of the update and report jobs, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions import keys, text
from tickertone.jobs.report import write_extracts
from tickertone.operators import (
    columns,
    dating,
    dedup,
    listing,
    responses,
    search,
    sentiment,
    summary,
)
from tickertone.operators.merge import merge_runs
from tickertone.plans import SEARCH_PERIOD
from tickertone.scratch import materialize, scratch_path, stage
from tickertone.sources.schemas import ARTICLE_COLUMNS, KEY_COLUMNS, STORE_TEXT
from tickertone.sources.store import NewsStore, read_store
from tickertone.sources.tables import Tables


def read_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store the same way the jobs do."""
    return read_store(spark, Tables(spark, data_dir).path("news_store"))


def write_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store to a new location and read it back."""
    store = NewsStore(spark, scratch_path(spark, "store"))
    store.replace(Tables(spark, data_dir).store(), maintained=False)
    return store.read()


def filter_language_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the corpus to English articles in the search period."""
    return search.filter_language_dates(Tables(spark, data_dir).corpus(), SEARCH_PERIOD)


def dedup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first fetched article per run, watchlist entry and URL across all readable pages."""
    articles = responses.flatten_articles(Tables(spark, data_dir).pages())
    return dedup.dedup_by_url(articles, ["run_id", "ticker_ord"], responses.FETCH_ORDER)


def with_news_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the URL-based ``news_id`` for each stored row."""
    return (
        Tables(spark, data_dir)
        .store()
        .select("ingest_seq", keys.news_id().alias("news_id"))
    )


def with_article_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the title-based ``article_key`` for each stored row."""
    return (
        Tables(spark, data_dir)
        .store()
        .select("ingest_seq", keys.article_key().alias("article_key"))
    )


def dedup_by_news_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store by ``news_id`` to remove repeated fetches."""
    return dedup.dedup_by_news_id(dedup.backfill_keys(Tables(spark, data_dir).store()))


def dedup_by_article_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store by ``news_id``, then by ``article_key`` to remove syndicated copies."""
    return dedup.dedup_by_article_key(dedup_by_news_id(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and fetched rows before the merge deduplicates them."""
    tables = Tables(spark, data_dir)
    return columns.union_batches(
        tables.store(), responses.fetched_batches(tables.pages()).drop("page_no")
    )


def merge_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert-only merge of all runs into the store, before scoring and writing."""
    tables = Tables(spark, data_dir)
    stored = stage(dedup_by_article_key(spark, data_dir))
    merged = merge_runs(
        stored, stage(responses.fetched_batches(tables.pages())), responses.FETCH_ORDER
    )
    return columns.union_batches(stored, merged.added).select(
        *ARTICLE_COLUMNS, *KEY_COLUMNS, "run_id"
    )


def assemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each stored row's non-blank text columns for scoring."""
    return (
        Tables(spark, data_dir)
        .store()
        .select("ingest_seq", text.concat_non_blank(STORE_TEXT).alias("text"))
    )


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the sentiment label from each stored score."""
    return sentiment.label_sentiment(Tables(spark, data_dir).store()).select(
        "ingest_seq", "sentiment_label"
    )


def latest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest publication time in the store, which is the end of every trailing window."""
    return dating.latest_timestamp(
        dating.with_published_time(Tables(spark, data_dir).store())
    )


def filter_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the store to rows published in the last 7 days."""
    return dating.filter_trailing(
        dating.with_published_time(Tables(spark, data_dir).store()), 7
    )


def ticker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's all-time article count and mean score."""
    return summary.round_averages(
        summary.ticker_totals(Tables(spark, data_dir).store())
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral and negative articles per ticker."""
    return summary.label_counts(Tables(spark, data_dir).store())


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's article count and mean score over the last 7 days."""
    return summary.round_averages(
        summary.window_stats(Tables(spark, data_dir).store(), 7)
    )


def join_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's totals with its statistics for the last 1, 7 and 30 days."""
    news = Tables(spark, data_dir).store()
    recent = materialize(
        summary.trailing_news(news).select("ticker", "published_at", "sentiment_score")
    )
    stats_dfs = [summary.window_stats(recent, days) for days in summary.WINDOW_DAYS]
    return summary.round_averages(
        summary.join_window_stats(summary.ticker_totals(news), *stats_dfs)
    )


def with_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored score with its report highlight colour."""
    return listing.with_highlight(
        Tables(spark, data_dir).store().select("ingest_seq", "sentiment_score")
    )


def sort_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store in the report's row and column order."""
    news = dating.with_published_time(Tables(spark, data_dir).store())
    return listing.sort_news(columns.order_columns(news, listing.LEADING_COLUMNS))


def write_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-ticker extracts and return each row with its position in its extract."""
    extracts = write_extracts(
        Tables(spark, data_dir).store(), scratch_path(spark, "extracts")
    )
    return extracts.read().select(
        "ingest_seq", "ticker", "extract_position", "published_time"
    )
