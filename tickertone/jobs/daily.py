"""Incrementally maintain a table of daily sentiment per ticker.

The table stores counts and sums rather than means, so late-arriving articles can be added to their day's totals,
and only the monthly partitions affected by a batch are rewritten. It tracks inserts only: after stored rows are
deleted or rescored, rebuild it at a new location.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickertone.functions.times import timestamp_literal, format_year_month
from tickertone.operators.summary import (
    LABEL_METRICS,
    aggregate_daily_metrics,
    sum_metrics,
    mean_score_from_metrics,
)
from tickertone.scratch import materialize
from tickertone.sources.versions import PartitionSpec, VersionedTable


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("ticker", "news_day").agg(
        *sum_metrics(), F.max("last_stored_at").alias("last_stored_at")
    )


def _get_high_water_mark(table: VersionedTable) -> datetime | None:
    """Return the table's ``stored_at`` high-water mark, which is committed atomically with the data."""
    return datetime.fromisoformat(table.notes["through"]) if table.current else None


def _aggregate_pending_rows(news_df: DataFrame, table: VersionedTable) -> DataFrame:
    """Aggregate rows past the high-water mark into daily totals, separately for each ``stored_month``."""
    if high_water_mark := _get_high_water_mark(table):
        news_df = news_df.filter(col("stored_at") > timestamp_literal(high_water_mark))
    stored_month = format_year_month(col("stored_at")).alias("stored_month")
    return aggregate_daily_metrics(
        news_df, F.max("stored_at").alias("last_stored_at"), apart_by=[stored_month]
    )


def _upsert_daily_totals(
    updates_df: DataFrame, cutoff: datetime, table: VersionedTable
) -> None:
    partition_spec = PartitionSpec(format_year_month(col("news_day")))
    table.upsert(
        updates_df.drop("stored_month"),
        partition_spec,
        _merge_daily_totals,
        through=cutoff.isoformat(),
    )


def apply_daily_batch(news_df: DataFrame, cutoff: datetime, table_path: str) -> bool:
    """Apply unprocessed rows stored at or before ``cutoff``, and return whether the table was updated."""
    table = VersionedTable(news_df.sparkSession, table_path)
    if table.current and cutoff <= _get_high_water_mark(table):
        return False
    _upsert_daily_totals(
        _aggregate_pending_rows(
            news_df.filter(col("stored_at") <= timestamp_literal(cutoff)), table
        ),
        cutoff,
        table,
    )
    return True


def upsert_daily_sentiment(news_df: DataFrame, table_path: str) -> DataFrame:
    """Upsert totals for unprocessed store rows, one batch per ``stored_at`` month, and return the table.

    The store is scanned once, and each batch is filtered from the materialized aggregates.
    """
    table = VersionedTable(news_df.sparkSession, table_path)
    pending_df = materialize(_aggregate_pending_rows(news_df, table))
    for month, cutoff in sorted(
        pending_df.groupBy("stored_month").agg(F.max("last_stored_at")).collect()
    ):
        _upsert_daily_totals(
            pending_df.filter(col("stored_month") == month), cutoff, table
        )
    if not table.current:
        _upsert_daily_totals(pending_df, datetime.min, table)
    return read_daily_sentiment(news_df.sparkSession, table_path)


def read_daily_sentiment(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current version of the table and compute mean scores."""
    avg_sentiment = mean_score_from_metrics().alias("avg_sentiment")
    daily_df = VersionedTable(spark, table_path).read()
    return daily_df.select(
        "ticker",
        "news_day",
        "article_count",
        "scored_count",
        avg_sentiment,
        *LABEL_METRICS,
        "last_stored_at",
    )
