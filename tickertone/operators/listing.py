"""Build the sorted news listing for the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat,
    desc_nulls_last,
    lit,
    regexp_replace,
    sha2,
    substring,
    when,
)

from tickertone.functions.scores import score_to_highlight, nan_to_null
from tickertone.operators.columns import order_columns
from tickertone.operators.dating import with_published_time
from tickertone.operators.dedup import shuffle_without_keys
from tickertone.operators.scaling import (
    broadcast_if_small,
    number_rows,
    with_running_total,
)

# Columns that appear first in a report, in order. All other columns follow.
LEADING_COLUMNS = (
    "published_time",
    "ticker",
    "source_name",
    "author",
    "title",
    "description",
    "sentiment_score",
    "sentiment_label",
    "url",
)


def _report_order(news: DataFrame) -> list[Column]:
    directions = {
        "ticker": asc_nulls_last,
        "published_time": desc_nulls_last,
        "ingest_seq": asc,
    }
    return [
        direction(name)
        for name, direction in directions.items()
        if name in news.columns
    ] or [lit(True)]


def sort_news(news: DataFrame) -> DataFrame:
    """Sort by ticker, publication time (descending) and ingestion order, skipping any missing columns."""
    return news.orderBy(*_report_order(news))


def with_highlight(news: DataFrame) -> DataFrame:
    """Add the report highlight colour for each score. NaN scores become null."""
    return news.withColumns(
        {
            "sentiment_score": nan_to_null(),
            "highlight": score_to_highlight(nan_to_null()),
        }
    )


def all_news_listing(news: DataFrame) -> DataFrame:
    """Return all rows in :func:`sort_news` order, with parsed timestamp, highlight and ``list_position``."""
    if has_published_at := "published_at" in news.columns:
        news = with_published_time(news)
    if "sentiment_score" in news.columns:
        news = with_highlight(news)
    numbered = shuffle_without_keys(
        news, lambda df: number_rows(df, _report_order(df), "list_position")
    )
    return order_columns(
        numbered.drop("published_at") if has_published_at else numbered, LEADING_COLUMNS
    )


def ticker_extracts(news: DataFrame) -> DataFrame:
    """Return the listing for rows with a non-null ticker, numbered per ticker in ``extract_position``.

    Positions are derived from the global row number to avoid skew: a high-volume ticker still spans many tasks.
    """
    ticker_news = news.filter(col("ticker").isNotNull())
    listing = all_news_listing(ticker_news)
    ticker_counts = with_running_total(
        ticker_news.groupBy("ticker").count(), ["ticker"], "count", "end"
    )
    offsets = broadcast_if_small(
        ticker_counts.select("ticker", (col("end") - col("count")).alias("_start"))
    )
    position = col("list_position") - col("_start")
    numbered = listing.join(offsets, "ticker").withColumn("extract_position", position)
    return order_columns(numbered.drop("list_position", "_start"), LEADING_COLUMNS)


def extract_folder_name() -> Column:
    """Return a ticker's folder name: the ticker itself if path-safe, otherwise a sanitised name with a hash suffix.

    This avoids collisions on any file system for tickers that are empty or differ only in case or whitespace.
    """
    ticker = col("ticker")
    sanitized = substring(regexp_replace(ticker, "[^A-Za-z0-9]", "_"), 1, 30)
    escaped = concat(sanitized, lit("-"), substring(sha2(ticker, 256), 1, 16))
    return when(ticker.rlike(r"\A[A-Z0-9.]{0,30}[A-Z0-9]\z"), ticker).otherwise(escaped)
