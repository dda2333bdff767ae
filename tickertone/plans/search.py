"""Queries that match watchlist tickers to corpus articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.analytics import coverage, windows
from tickertone.operators import aliases, matching, search
from tickertone.plans import SEARCH_PERIOD
from tickertone.sources.tables import Tables


def company_base_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise company names and strip corporate suffixes."""
    return aliases.company_base_names(Tables(spark, data_dir).companies())


def company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol variants and company names of every watchlist ticker."""
    return Tables(spark, data_dir).aliases()


def plan_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests for one search run."""
    tables = Tables(spark, data_dir)
    return search.plan_search_requests(
        tables.watchlist(), tables.companies(), SEARCH_PERIOD
    )


def match_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each article with the tickers it mentions."""
    tables = Tables(spark, data_dir)
    return matching.match_aliases(tables.corpus(), tables.aliases())


def assign_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign English articles in the search period to the intervals that contain them."""
    articles = search.filter_language_dates(
        Tables(spark, data_dir).corpus(), SEARCH_PERIOD
    )
    article_intervals = search.assign_intervals(articles, SEARCH_PERIOD)
    return article_intervals.select(
        "article_id", "interval_idx", "from_date", "to_date", "published_time"
    )


def newest_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest articles per search interval, limited to the first result page."""
    tables = Tables(spark, data_dir)
    return search.top_n_latest_per_interval(
        tables.corpus(), tables.aliases(), SEARCH_PERIOD
    )


def news_for_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent news for each watchlist ticker, deduplicated by URL and with key columns added."""
    tables = Tables(spark, data_dir)
    return search.news_for_tickers(tables.corpus(), tables.aliases(), SEARCH_PERIOD)


def split_full_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split oversized search intervals into windows that each fit one result page."""
    tables = Tables(spark, data_dir)
    return windows.split_oversized_intervals(
        tables.corpus(), tables.aliases(), SEARCH_PERIOD
    )


def alias_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches per alias to identify unmatched, redundant and shared aliases."""
    tables = Tables(spark, data_dir)
    return coverage.alias_yield(tables.corpus(), tables.aliases())


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the watchlist with the store."""
    tables = Tables(spark, data_dir)
    return coverage.watchlist_coverage(
        tables.watchlist(), tables.companies(), tables.store()
    )


def unwatched_companies_in_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank watchlist candidates by recent news coverage."""
    tables = Tables(spark, data_dir)
    return coverage.unwatched_companies_in_news(
        tables.corpus(),
        tables.watchlist(),
        tables.companies(),
        tables.lexicon(),
        SEARCH_PERIOD,
    )


def missed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each ticker's searchable articles are missing from the store."""
    tables = Tables(spark, data_dir)
    return coverage.missed_articles(tables.corpus(), tables.aliases(), tables.store())
