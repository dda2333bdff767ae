"""Publication timestamp parsing and trailing windows anchored at the latest timestamp."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickertone.functions import times


def with_published_time(news: DataFrame) -> DataFrame:
    """Add ``published_time``: ``published_at`` parsed to a UTC timestamp, or null if it cannot be parsed."""
    return news.withColumn("published_time", times.parse_timestamp("published_at"))


def latest_timestamp(news: DataFrame) -> DataFrame:
    """Return a single row with ``anchor_time``, the latest publication time across all tickers."""
    return news.agg(F.max("published_time").alias("anchor_time"))


def with_anchor(news: DataFrame) -> DataFrame:
    """Add ``anchor_time``. Windows end there rather than at the current time, so reports are reproducible."""
    return news.withColumn("anchor_time", latest_timestamp(news).scalar())


def in_window(days: int) -> Column:
    """Return a predicate for rows published at most ``days`` * 24 hours before the anchor."""
    return col("published_time") >= col("anchor_time") - times.days(days)


def raw_time_between(lower_bound: str, upper_bound: str = "~") -> Column:
    """Return a coarse predicate on the raw ``published_at`` string that allows Parquet row group pruning.

    Values with leading whitespace sort before or after all dates and always pass the filter.
    """
    raw = col("published_at")
    return raw.between(lower_bound, upper_bound) | (raw < "!") | (raw > "~")


@dataclass(frozen=True)
class Anchor:
    """The latest publication time as a string, or None if no row has a timestamp."""

    time: str | None

    def first_date(self, days: int) -> str:
        """Return the earliest raw date possible in the window. A UTC offset shifts a date by at most one day."""
        try:
            return (
                date.fromisoformat((self.time or "")[:10]) - timedelta(days=days + 1)
            ).isoformat()
        except (ValueError, OverflowError):
            return "0"


def find_anchor(news: DataFrame) -> Anchor:
    return Anchor(
        latest_timestamp(news).select(col("anchor_time").cast("string")).first()[0]
    )


def filter_trailing(news: DataFrame, days: int) -> DataFrame:
    """Filter to the last ``days`` days and add ``anchor_time``. Only timestamps are read from older row groups."""
    anchor = find_anchor(news)
    recent = news.filter(raw_time_between(anchor.first_date(days)))
    return recent.withColumn(
        "anchor_time", lit(anchor.time).cast("timestamp_ntz")
    ).filter(in_window(days))
