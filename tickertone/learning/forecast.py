"""Forecast each ticker's daily article count, to plan search intervals and request budgets.

Per-ticker daily counts are too noisy to show weekly seasonality, so the forecast is the typical market-wide
volume for the weekday multiplied by the ticker's share of it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile,
    sequence,
    sqrt,
    unix_date,
    zeroifnull,
)

from tickertone.functions.times import timestamp_literal
from tickertone.operators.dating import with_published_time
from tickertone.operators.scaling import broadcast_if_small
from tickertone.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

_DAYS_PER_WEEK = 7
# Weighted percentiles require integer frequencies, so daily weights are scaled by this factor.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class ForecastResult:
    """Forecast and actual counts, with the sum of squared errors for the forecast and a previous-week baseline."""

    rows: DataFrame
    squared_error: float
    baseline_squared_error: float


def _recency_weight(last_day: date, half_life_days: float) -> Column:
    return F.pow(0.5, datediff(lit(last_day), "news_day") / half_life_days)


def _weekday_volumes(
    history: DataFrame, last_day: date, half_life_days: float
) -> DataFrame:
    """Compute the recency-weighted median of the market-wide article count for each weekday.

    Days without news are zero-filled only from the weighted 1st percentile of article dates onward,
    so that a few very old outliers do not add years of zero counts.
    """
    weight = ceil(_recency_weight(last_day, half_life_days) * _WEIGHT_SCALE)
    start_epoch_day = percentile(
        unix_date("news_day"), 0.01, col("known") * weight
    ).cast("int")
    calendar = history.agg(date_from_unix_date(start_epoch_day).alias("first")).select(
        explode(sequence("first", lit(last_day))).alias("news_day"),
        lit(0).alias("known"),
    )
    daily_totals = (
        calendar.union(history.select("news_day", "known"))
        .groupBy("news_day")
        .agg(F.sum("known").alias("known"))
    )
    volume = percentile("known", 0.5, weight).alias("volume")
    return daily_totals.groupBy(dayofweek("news_day").alias("weekday")).agg(volume)


def _ticker_shares(
    history: DataFrame, last_day: date, half_life_days: float
) -> DataFrame:
    """Compute each ticker's recency-weighted share of news volume, capping outlier daily counts."""
    median_count = median("known").over(Window.partitionBy("ticker"))
    capped_count = least("known", median_count * 2 + sqrt(median_count) * 3)
    weight = greatest(
        capped_count * _recency_weight(last_day, half_life_days), lit(1e-12)
    )
    weighted = history.select("ticker", weight.cast("decimal(28, 12)").alias("weight"))
    weights = weighted.groupBy("ticker").agg(F.sum("weight").alias("weight"))
    share = col("weight").cast("double") / weights.agg(F.sum("weight")).scalar()
    return weights.select("ticker", share.alias("share"))


def forecast_news_volume(
    news: DataFrame, cutoff: date, half_life_days: float = 28
) -> ForecastResult:
    """Forecast the week starting at ``cutoff``, using all rows that were published and stored before it."""
    cutoff_ts = timestamp_literal(datetime.combine(cutoff, time()))
    last_day = cutoff - timedelta(days=1)
    day = col("news_day")
    known_at_cutoff = (col("published_time") < cutoff_ts) & (
        col("stored_at") < cutoff_ts
    )
    daily_counts = materialize(
        with_published_time(news.filter(col("ticker").isNotNull()))
        .groupBy("ticker", col("published_time").cast("date").alias("news_day"))
        .agg(count("*").alias("actual_count"), count_if(known_at_cutoff).alias("known"))
    )
    history = daily_counts.filter(col("known") > 0)
    volumes = broadcast_if_small(_weekday_volumes(history, last_day, half_life_days))

    forecast_days = explode(
        sequence(lit(cutoff), lit(last_day + timedelta(days=_DAYS_PER_WEEK)))
    ).alias("news_day")
    forecasts = (
        history.select("ticker")
        .distinct()
        .join(_ticker_shares(history, last_day, half_life_days), "ticker", "left")
        .select("*", forecast_days)
        .join(volumes, dayofweek(day) == col("weekday"), "left")
        .join(daily_counts.drop("known"), ["ticker", "news_day"], "left")
        .join(
            history.select(
                "ticker", date_add(day, _DAYS_PER_WEEK).alias("news_day"), "known"
            ),
            ["ticker", "news_day"],
            "left",
        )
        .fillna(0)
        .withColumn("forecast", col("share") * col("volume"))
    )
    forecasts, errors = materialize_with_metrics(
        forecasts,
        squared_error=zeroifnull(F.sum((col("forecast") - col("actual_count")) ** 2)),
        baseline_squared_error=zeroifnull(
            F.sum((col("known") - col("actual_count")) ** 2)
        ),
    )
    logger.info(
        "Squared error: %(squared_error).1f, against %(baseline_squared_error).1f for the week before",
        errors,
    )
    return ForecastResult(
        forecasts.select("ticker", "news_day", "forecast", "actual_count"), **errors
    )
