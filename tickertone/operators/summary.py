"""Article counts and mean sentiment per ticker, for all time and for trailing windows.

Statistics are stored as additive integer metrics, so the same code can aggregate raw rows,
daily totals and streaming state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullifzero,
    try_divide,
    when,
)

from tickertone.functions.scores import (
    LABELS,
    UNITS_PER_POINT,
    nan_to_null,
    mean_score_from_units,
    score_to_units,
)
from tickertone.operators.dating import (
    filter_trailing,
    in_window,
    with_anchor,
    with_published_time,
)
from tickertone.operators.sentiment import label_sentiment

WINDOW_DAYS = (1, 7, 30)
SCORE_METRICS = ("article_count", "scored_count", "score_sum")
LABEL_METRICS = tuple(f"{label}_count" for label in LABELS)
ADDITIVE_METRICS = SCORE_METRICS + LABEL_METRICS


def with_row_metrics(news: DataFrame) -> DataFrame:
    """Add ``published_time`` and per-row additive metrics. Derive labels from scores if the column is missing."""
    if "sentiment_label" not in news.columns:
        news = label_sentiment(news)
    score_units = score_to_units(nan_to_null())
    row_metrics = {
        "article_count": lit(1),
        "scored_count": score_units.isNotNull(),
        "score_sum": coalesce(score_units, lit(0)),
        **{
            f"{label}_count": col("sentiment_label").eqNullSafe(label)
            for label in LABELS
        },
    }
    return with_published_time(news).withColumns(
        {name: expr.cast("bigint") for name, expr in row_metrics.items()}
    )


def sum_metrics(metric_names: Sequence[str] = ADDITIVE_METRICS) -> list[Column]:
    """Return a sum expression for each named metric."""
    return [F.sum(name).alias(name) for name in metric_names]


def mean_score_from_metrics(suffix: str = "") -> Column:
    """Compute the rounded mean score from the metric columns ending in ``suffix``."""
    return mean_score_from_units(
        col(f"score_sum{suffix}"), col(f"scored_count{suffix}")
    )


def summary_columns(window_days: Sequence[int] = WINDOW_DAYS) -> list[Column]:
    """Build the summary output columns from all-time metrics and window metrics such as ``score_sum_7d``."""
    suffixes = {**{f"{days}d": f"_{days}d" for days in window_days}, "total": ""}
    return [
        *[
            nullifzero(f"article_count{suffix}").alias(f"article_count_{name}")
            for name, suffix in suffixes.items()
        ],
        *[
            mean_score_from_metrics(suffix).alias(f"avg_sentiment_{name}")
            for name, suffix in suffixes.items()
        ],
        *[col(f"{label}_count").alias(f"{label}_total") for label in LABELS],
    ]


def summarize_metrics(
    metrics: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Build the summary in a single aggregation from metrics with ``ticker`` and ``published_time`` columns."""
    window_aggs = [
        F.sum(when(in_window(days), col(name))).alias(f"{name}_{days}d")
        for days in window_days
        for name in SCORE_METRICS
    ]
    ticker_metrics = with_anchor(metrics).filter(col("ticker").isNotNull())
    return (
        ticker_metrics.groupBy("ticker")
        .agg(*sum_metrics(), *window_aggs)
        .select("ticker", *summary_columns(window_days))
    )


def ticker_summary(
    news: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Build the main report table, ordered by ticker.

    Windows end at the latest publication time in the whole table. Undated rows count in the totals only,
    and a window in which a ticker has no news is null rather than zero.
    """
    return summarize_metrics(with_row_metrics(news), window_days).orderBy("ticker")


def trailing_news(
    news: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Return the rows in the trailing windows, each tagged with the shortest window that contains it."""
    recent = filter_trailing(with_published_time(news), max(window_days))
    return recent.withColumns(
        {"sentiment_score": nan_to_null(), "window_days": shortest_window(window_days)}
    )


def shortest_window(window_days: Sequence[int] = WINDOW_DAYS) -> Column:
    """Return the length in days of the shortest window that contains the row, or null if none does."""
    return coalesce(*[when(in_window(days), days) for days in sorted(window_days)])


def aggregate_daily_metrics(
    news: DataFrame, *extra_aggs: Column, apart_by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate metrics and ``extra_aggs`` by ticker, UTC ``news_day`` and ``apart_by``, excluding undated rows."""
    metrics = with_row_metrics(news.filter(col("ticker").isNotNull()))
    grouped = metrics.groupBy(
        "ticker", col("published_time").cast("date").alias("news_day"), *apart_by
    )
    return grouped.agg(*sum_metrics(), *extra_aggs).filter(col("news_day").isNotNull())


def _count_and_mean(news: DataFrame, suffix: str) -> DataFrame:
    score_units = score_to_units(nan_to_null())
    mean = try_divide(
        F.sum(score_units).cast("decimal(20, 0)"), count(score_units) * UNITS_PER_POINT
    )
    grouped = news.filter(col("ticker").isNotNull()).groupBy("ticker")
    return grouped.agg(
        count("*").alias(f"article_count_{suffix}"),
        mean.alias(f"avg_sentiment_{suffix}"),
    )


def ticker_totals(news: DataFrame) -> DataFrame:
    """Return the row count and unrounded mean score per ticker. Publication times are not required."""
    return _count_and_mean(news, "total")


def window_stats(news: DataFrame, days: int) -> DataFrame:
    """Return the row count and unrounded mean score for each ticker with news in the last ``days`` days."""
    return _count_and_mean(filter_trailing(with_published_time(news), days), f"{days}d")


def label_counts(news: DataFrame) -> DataFrame:
    """Count the rows with each sentiment label per ticker."""
    counts = [
        count_if(col("sentiment_label") == label).alias(f"{label}_total")
        for label in LABELS
    ]
    return news.filter(col("ticker").isNotNull()).groupBy("ticker").agg(*counts)


def join_window_stats(totals: DataFrame, *stats_dfs: DataFrame) -> DataFrame:
    """Left-join per-ticker statistics onto ``totals``; unmatched tickers get nulls in the joined columns."""
    return reduce(lambda acc, df: acc.join(df, "ticker", "left"), stats_dfs, totals)


def round_averages(summary: DataFrame) -> DataFrame:
    """Round every ``avg_sentiment_*`` column to three decimal places using half-even rounding."""
    avg_columns = [
        name for name in summary.columns if name.startswith("avg_sentiment_")
    ]
    return summary.withColumns(
        {name: bround(name, 3).cast("double") + 0.0 for name in avg_columns}
    )
