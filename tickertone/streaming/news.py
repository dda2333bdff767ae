"""Streaming aggregations over new store rows: the ticker summary, negative-news alerts and news bursts.

Each stream pre-aggregates its micro-batch before updating state, so high-volume tickers add no extra state cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    date_sub,
    floor,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions import times
from tickertone.functions.scores import nan_to_null, score_to_label
from tickertone.operators.dating import latest_timestamp, with_published_time
from tickertone.operators.summary import (
    SCORE_METRICS,
    ADDITIVE_METRICS,
    WINDOW_DAYS,
    summarize_metrics,
    sum_metrics,
    mean_score_from_metrics,
    with_row_metrics,
)
from tickertone.sources.schemas import NEWS_STORE
from tickertone.sources.versions import MAX_SMALL_FOLDERS, PartitionSpec, VersionedTable
from tickertone.streaming.runtime import Feed, MicroBatch


def _published_date() -> Column:
    return col("published_time").cast("date")


def _aggregate_by_day(tallies: DataFrame) -> DataFrame:
    """Sum metrics by ticker and day, keeping each group's latest ``published_time``."""
    grouped = tallies.groupBy("ticker", _published_date().alias("day"))
    return grouped.agg(
        F.max("published_time").alias("published_time"), *sum_metrics()
    ).drop("day")


def _window_start_dates(tallies: DataFrame, window_days: Sequence[int]) -> list[str]:
    """Return the window start dates in ascending order, or an empty list if no row has a timestamp."""
    anchor_day = col("anchor_time").cast("date")
    start_dates = [
        date_sub(anchor_day, days).cast("string")
        for days in sorted(window_days, reverse=True)
    ]
    return (
        latest_timestamp(tallies).select(array_compact(array(*start_dates))).first()[0]
    )


def stream_ticker_summary(
    feed: Feed, table_path: str, window_days: Sequence[int] = WINDOW_DAYS
) -> StreamingQuery:
    """Refresh the ticker summary after each micro-batch.

    Only a window's start date can partially overlap it. The summary therefore uses per-timestamp aggregates
    for start dates and daily aggregates, stored in the ``days`` subtable, for all other dates. Per-timestamp
    aggregates are appended to the ``moments`` subtable for every date that can still be a window start.
    """

    def process_batch(batch: MicroBatch) -> None:
        summary_table = VersionedTable(feed.spark, table_path)
        daily_table, timestamp_table = (
            VersionedTable(feed.spark, f"{table_path}/{name}")
            for name in ("days", "moments")
        )
        if batch.is_new_to(daily_table):
            daily_table.upsert(
                _aggregate_by_day(batch.rows),
                PartitionSpec(times.format_year_month(_published_date())),
                _aggregate_by_day,
                **batch.notes,
            )
        start_dates = _window_start_dates(daily_table.read(), window_days)
        if batch.is_new_to(timestamp_table):
            recent_rows = batch.rows.filter(
                _published_date() >= start_dates[0] if start_dates else lit(False)
            )
            timestamp_metrics = recent_rows.groupBy("ticker", "published_time").agg(
                *sum_metrics()
            )
            timestamp_table.append(
                timestamp_metrics,
                PartitionSpec(_published_date().cast("string")),
                **batch.notes,
            )
            timestamp_table.compact(MAX_SMALL_FOLDERS)
        if batch.is_new_to(summary_table):
            daily_metrics = daily_table.read().filter(
                _published_date().isNull()
                | ~_published_date().cast("string").isin(start_dates)
            )
            summary_table.replace(
                summarize_metrics(
                    daily_metrics.union(timestamp_table.read(start_dates)), window_days
                ),
                **batch.notes,
            )

    return feed.start(
        with_row_metrics(feed.read(NEWS_STORE)).select(
            "ticker", "published_time", *ADDITIVE_METRICS
        ),
        process_batch,
    )


def stream_negative_news_alerts(
    feed: Feed,
    table_path: str,
    length: str = "24 hours",
    slide: str = "6 hours",
    least_negative: int = 3,
) -> StreamingQuery:
    """Maintain a table of the sliding windows in which most of a ticker's scored news is negative.

    Spark's state store holds the counts for all windows; the table holds only alerts, partitioned by month.
    """
    scores = with_published_time(feed.read(NEWS_STORE)).select(
        "ticker", "published_time", nan_to_null().alias("score")
    )
    counts = (
        scores.dropna()
        .groupBy(
            "ticker",
            window("published_time", length, slide).start.alias("window_start"),
        )
        .agg(
            count("*").alias("scored_count"),
            count_if(score_to_label(col("score")) == "negative").alias(
                "negative_count"
            ),
        )
    )

    def get_active_alerts(window_counts: DataFrame) -> DataFrame:
        # Counts never decrease, so the maximum is the latest value.
        latest_counts = [
            F.max(name).alias(name) for name in ("scored_count", "negative_count")
        ]
        negative_count = col("negative_count")
        is_alert = (negative_count >= least_negative) & (
            negative_count * 2 > col("scored_count")
        )
        return (
            window_counts.groupBy("ticker", "window_start")
            .agg(*latest_counts)
            .filter(is_alert)
        )

    def process_batch(batch: MicroBatch) -> None:
        table = VersionedTable(feed.spark, table_path)
        if batch.is_new_to(table):
            partition_spec = PartitionSpec(times.format_year_month(col("window_start")))
            table.upsert(batch.rows, partition_spec, get_active_alerts, **batch.notes)

    return feed.start_stateful(counts, process_batch)


def _aggregate_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    time_bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    return (
        spans.groupBy("ticker", *group_cols)
        .agg(*time_bounds, *sum_metrics(SCORE_METRICS))
        .drop(*group_cols)
    )


def _merge_spans(spans: DataFrame, gap_seconds: int, *group_cols: str) -> DataFrame:
    """Merge each ticker's time spans that overlap or are at most ``gap_seconds`` apart."""
    window_spec = Window.partitionBy("ticker", *group_cols).orderBy(
        "first_time", "last_time"
    )
    max_previous_end = F.max("last_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens",
        col("first_time") > max_previous_end + times.seconds_interval(gap_seconds),
    )
    return _aggregate_spans(
        flagged.withColumn("burst", count_if("opens").over(window_spec)),
        *group_cols,
        "burst",
    )


def stream_news_bursts(
    feed: Feed, table_path: str, gap_minutes: int = 60
) -> StreamingQuery:
    """Maintain a table of each ticker's bursts: sessions of consecutive articles at most ``gap_minutes`` apart.

    Rows in the same time bucket of that length always share a burst, so they are pre-aggregated per bucket.
    Merge cost and table size are thus bounded by the time range, not the article count. The table is partitioned
    by day and splits bursts at midnight, so a micro-batch rewrites only the days it contains;
    :func:`read_news_bursts` merges bursts across days.
    """
    gap_seconds = gap_minutes * 60
    published_time = col("published_time")
    time_bucket = floor(
        times.seconds_between(
            times.timestamp_literal(datetime(1970, 1, 1)), published_time
        )
        / gap_seconds
    ).alias("slot")
    articles = with_row_metrics(feed.read(NEWS_STORE)).dropna(
        subset=["ticker", "published_time"]
    )
    article_spans = articles.select(
        "ticker",
        time_bucket,
        published_time.alias("first_time"),
        published_time.alias("last_time"),
        *SCORE_METRICS,
    )
    day = col("first_time").cast("date").cast("string")

    def merge_spans_by_day(spans: DataFrame) -> DataFrame:
        return _merge_spans(spans.withColumn("day", day), gap_seconds, "day")

    def process_batch(batch: MicroBatch) -> None:
        table = VersionedTable(feed.spark, table_path)
        if batch.is_new_to(table):
            new_spans = _aggregate_spans(
                batch.rows.withColumn("day", day), "day", "slot"
            )
            table.upsert(
                new_spans,
                PartitionSpec(day),
                merge_spans_by_day,
                gap_seconds=gap_seconds,
                **batch.notes,
            )

    return feed.start(article_spans, process_batch)


def read_news_bursts(
    spark: SparkSession, table_path: str, least_articles: int = 3
) -> DataFrame:
    """Read bursts with at least ``least_articles`` articles. The table retains smaller ones, since they may grow."""
    table = VersionedTable(spark, table_path)
    bursts = _merge_spans(table.read(), table.notes["gap_seconds"]).filter(
        col("article_count") >= least_articles
    )
    return bursts.select(
        "ticker",
        "first_time",
        "last_time",
        "article_count",
        mean_score_from_metrics().alias("avg_sentiment"),
    )
