"""Queries that summarise, list and publish the stored news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickertone.jobs import daily, report
from tickertone.operators import listing, summary
from tickertone.operators.dating import with_published_time
from tickertone.plans.store import create_working_store
from tickertone.scratch import scratch_path
from tickertone.sources.tables import Tables


def parse_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``published_at`` value with its parsed UTC timestamp."""
    return with_published_time(
        Tables(spark, data_dir).store().select("ingest_seq", "published_at")
    )


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article counts and mean sentiment per ticker for the last 1, 7 and 30 days and for all time."""
    return summary.ticker_summary(Tables(spark, data_dir).store())


def trailing_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles in the summary's trailing windows."""
    recent = summary.trailing_news(Tables(spark, data_dir).store())
    time_columns = ["published_time", "anchor_time", "window_days"]
    return recent.select(
        "ingest_seq", "ticker", "title", "sentiment_score", *time_columns
    )


def all_news_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored news with its highlight colour, sorted by ticker and then newest first."""
    return listing.all_news_listing(Tables(spark, data_dir).store())


def export_news_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and return an inventory of its datasets and extracts."""
    report_path = scratch_path(spark, "report")
    report.export_report(spark, Tables(spark, data_dir).path("news_store"), report_path)
    return report.report_inventory(spark, report_path)


def update_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the store from the landed runs, write the report and return its summary."""
    tables = Tables(spark, data_dir)
    report_path = scratch_path(spark, "report")
    result = report.update_and_report(
        spark,
        tables.path("response_pages"),
        create_working_store(tables),
        report_path,
        tables.lexicon(),
        "parquet",
    )
    if not result.final_count:
        return summary.ticker_summary(result.store)
    return report.read_report(spark, report_path, report.SUMMARY)


def refresh_ticker_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts without the latest update, then refresh them and flag the rewritten rows."""
    news = Tables(spark, data_dir).store()
    extracts_path = scratch_path(spark, "extracts")
    is_latest = col("stored_at") == news.agg(F.max("stored_at")).scalar()
    report.write_extracts(news.filter(~is_latest), extracts_path)
    extracts = report.refresh_extracts(news, news.filter(is_latest), extracts_path)
    extract_rows = extracts.read(version_column="version")
    is_refreshed = col("version") == extracts.require().number
    return extract_rows.select(
        "ingest_seq",
        "ticker",
        "extract_position",
        "published_time",
        is_refreshed.alias("refreshed"),
    )


def upsert_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sentiment per ticker by upserting one batch per ingestion month."""
    return daily.upsert_daily_sentiment(
        Tables(spark, data_dir).store(), scratch_path(spark, "daily")
    )
