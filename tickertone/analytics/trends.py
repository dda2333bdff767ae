"""News volume and sentiment trends per ticker.

Rows are pre-aggregated by ticker and day, so each window partition has at most one row per calendar day,
regardless of the ticker's news volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, least, row_number, sqrt, unix_date, when

from tickertone.functions.scores import (
    nan_to_null,
    score_to_label,
    mean_score_from_units,
    mean_score,
)
from tickertone.operators.dating import filter_trailing, in_window, with_published_time
from tickertone.operators.scaling import number_rows
from tickertone.operators.summary import (
    WINDOW_DAYS,
    aggregate_daily_metrics,
    mean_score_from_metrics,
)
from tickertone.scratch import materialize


def _ticker_day_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("day_no")


def _daily_totals_with_day_number(news: DataFrame) -> DataFrame:
    return aggregate_daily_metrics(news).withColumn("day_no", unix_date("news_day"))


def rolling_ticker_sentiment(
    news: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute article counts and mean scores over trailing calendar-day windows per ticker and day with news."""
    counts, means = [], []
    for days in window_days:
        frame = _ticker_day_window().rangeBetween(1 - days, 0)
        counts.append(
            F.sum("article_count").over(frame).alias(f"article_count_{days}d")
        )
        mean = mean_score_from_units(
            F.sum("score_sum").over(frame), F.sum("scored_count").over(frame)
        )
        means.append(mean.alias(f"avg_sentiment_{days}d"))
    return _daily_totals_with_day_number(news).select(
        "ticker", "news_day", *counts, *means
    )


def news_volume_spikes(
    news: DataFrame,
    baseline_days: int = 30,
    z_threshold: int = 3,
    min_articles: int = 5,
    min_active_days: int = 5,
) -> DataFrame:
    """Return days whose article count is more than ``z_threshold`` standard deviations above the baseline mean.

    The baseline covers the preceding ``baseline_days``, counting days without news as zero. A spike requires
    at least ``min_articles`` articles and ``min_active_days`` baseline days with news.
    """
    baseline = _ticker_day_window().rangeBetween(-baseline_days, -1)
    count = col("article_count").cast("decimal(12, 0)")
    total = F.sum(count).over(baseline)
    sum_squares = F.sum(count * count).over(baseline)
    # Scale the excess by baseline_days and the variance by its square, so the comparison uses whole numbers.
    excess = count * baseline_days - total
    variance = sum_squares * baseline_days - total * total
    is_spike = (
        (count >= min_articles)
        & (F.count("*").over(baseline) >= min_active_days)
        & (excess > 0)
        & (excess * excess > variance * z_threshold**2)
    )
    flagged = _daily_totals_with_day_number(news).select(
        "ticker",
        "news_day",
        "article_count",
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(variance) / baseline_days).alias("baseline_stddev"),
        mean_score_from_metrics().alias("avg_sentiment"),
        is_spike.alias("is_spike"),
    )
    return flagged.filter("is_spike").drop("is_spike")


def sentiment_reversals(news: DataFrame) -> DataFrame:
    """Return days when a ticker flipped between positive and negative, with the previous streak's length."""
    daily_sentiment = aggregate_daily_metrics(news).select(
        "ticker",
        "news_day",
        score_to_label(mean_score_from_metrics()).alias("new_label"),
        mean_score_from_metrics().alias("avg_sentiment"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("news_day")
    non_neutral_days = daily_sentiment.filter(
        col("new_label") != "neutral"
    ).withColumns(
        {
            "previous_day": lag("news_day").over(ticker_window),
            "previous_label": lag("new_label").over(ticker_window),
            "place": row_number().over(ticker_window).cast("bigint"),
        }
    )
    streak_starts = non_neutral_days.filter(
        ~col("new_label").eqNullSafe(col("previous_label"))
    )
    reversals = streak_starts.withColumn(
        "streak_days", col("place") - lag("place").over(ticker_window)
    )
    return reversals.filter(col("streak_days").isNotNull()).drop(
        "previous_label", "place"
    )


def sentiment_movers(
    news: DataFrame, recent_days: int = 7, lookback_days: int = 30, min_scores: int = 3
) -> DataFrame:
    """Rank tickers by absolute change in mean score between ``recent_days`` and the rest of ``lookback_days``."""
    rows = filter_trailing(with_published_time(news), lookback_days).filter(
        col("ticker").isNotNull()
    )
    is_recent = in_window(recent_days)
    scores = {
        "recent": when(is_recent, nan_to_null()),
        "earlier": when(~is_recent, nan_to_null()),
    }
    movers = (
        rows.groupBy("ticker")
        .agg(
            *[F.count(score).alias(f"{name}_count") for name, score in scores.items()],
            *[mean_score(score).alias(f"{name}_avg") for name, score in scores.items()],
        )
        .filter(least("recent_count", "earlier_count") >= min_scores)
        .withColumn("shift", F.round(col("recent_avg") - col("earlier_avg"), 3))
    )
    return number_rows(
        materialize(movers), [F.abs("shift").desc(), "ticker"], "mover_rank"
    )
