"""Queries on the landed search responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from tickertone.analytics import coverage, stories
from tickertone.jobs import recovery
from tickertone.operators import responses
from tickertone.operators.dedup import backfill_keys
from tickertone.plans import SEARCH_PERIOD
from tickertone.scratch import scratch_path, stage
from tickertone.sources.tables import Tables

logger = logging.getLogger(__name__)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response page as ok, rate-limited or failed."""
    classified = responses.classify_responses(Tables(spark, data_dir).pages())
    return classified.select(
        *responses.PAGE_KEY, "outcome", "error_code", "article_count"
    )


def unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages whose body is missing, truncated or not a JSON object."""
    return responses.unreadable_pages(Tables(spark, data_dir).pages())


def accept_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted pages, with a limit of five pages per search."""
    return responses.get_accepted_pages(Tables(spark, data_dir).pages(), max_pages=5)


def scan_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten response pages to one row per article, logging a warning if any pages are unreadable."""
    observation = Observation()
    articles = stage(
        responses.scan_article_pages(Tables(spark, data_dir).pages(), observation).drop(
            "fetched_at"
        )
    )
    if unreadable_count := observation.get["unreadable"]:
        logger.warning(
            "%d pages have an unreadable body; the query unreadable_pages lists them",
            unreadable_count,
        )
    return articles


def fetched_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's input batch for the merge."""
    return responses.fetched_batches(Tables(spark, data_dir).pages()).drop("page_no")


def run_ticker_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the articles retrieved or the retry reason for each run and ticker."""
    return responses.run_ticker_outcomes(Tables(spark, data_dir).pages())


def fetch_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank watchlist tickers by time since their last fetch to prevent starvation."""
    tables = Tables(spark, data_dir)
    return coverage.fetch_priorities(tables.watchlist(), tables.pages())


def recover_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a request queue for days no accepted page covers, batched to fit the request quota."""
    tables = Tables(spark, data_dir)
    queue_path = scratch_path(spark, "queue")
    inputs = (tables.watchlist(), tables.companies(), tables.path("response_pages"))
    return recovery.queue_gap_requests(
        *inputs, queue_path, SEARCH_PERIOD, landing_format="parquet"
    )


def truncated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches whose results were truncated by the page limit."""
    return coverage.truncated_intervals(Tables(spark, data_dir).pages())


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored articles whose text differs from the latest fetched version."""
    tables = Tables(spark, data_dir)
    return stories.article_revisions(
        backfill_keys(tables.store()), responses.fetched_batches(tables.pages())
    )
