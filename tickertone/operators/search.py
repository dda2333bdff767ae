"""Plan searches over a lookback period and run them against a corpus."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from tickertone.functions.keys import news_id
from tickertone.operators.aliases import search_queries
from tickertone.operators.dating import raw_time_between, with_published_time
from tickertone.operators.dedup import dedup_by_url
from tickertone.operators.matching import match_aliases
from tickertone.operators.responses import PAGE_SIZE
from tickertone.operators.scaling import (
    choose_join_strategy,
    fits_broadcast,
    top_per_key,
)
from tickertone.scratch import materialize, materialize_with_metrics
from tickertone.sources.schemas import ARTICLE_COLUMNS

# Conservative size estimate for one article ID in a broadcast table.
_ID_BYTES = 32


@dataclass(frozen=True)
class SearchPeriod:
    """A lookback period of ``days`` before ``end``, split into intervals with inclusive start and end dates.

    Adjacent intervals therefore share a boundary date. The last interval is truncated at ``end``.
    """

    end: date
    days: int = 30
    step_days: int = 5

    def __post_init__(self) -> None:
        if self.days < 1 or self.step_days < 1:
            raise ValueError("The look-back and the step must each be at least one day")

    @property
    def start(self) -> date:
        return self.end - timedelta(days=self.days)

    @property
    def last_interval(self) -> int:
        return math.ceil(self.days / self.step_days) - 1

    def expand(self, rows: DataFrame, first_idx: Column, last_idx: Column) -> DataFrame:
        """Explode each row into one row per interval from ``first_idx`` to ``last_idx``, with its index and dates."""
        from_date = date_add(lit(self.start), col("interval_idx") * self.step_days)
        to_date = least(date_add(from_date, self.step_days), lit(self.end))
        exploded = rows.withColumn(
            "interval_idx",
            explode(sequence(first_idx.cast("int"), last_idx.cast("int"))),
        )
        return exploded.withColumns({"from_date": from_date, "to_date": to_date})


def date_intervals(rows: DataFrame, period: SearchPeriod) -> DataFrame:
    """Explode each row into one row per interval of the period. Interval 0 is the oldest."""
    return period.expand(rows, lit(0), lit(period.last_interval))


def plan_search_requests(
    watchlist: DataFrame, companies: DataFrame, period: SearchPeriod
) -> DataFrame:
    """Build the requests for a search run: one query per watchlist entry and interval."""
    requests = date_intervals(search_queries(watchlist, companies), period)
    return requests.select(
        "ticker_ord", "interval_idx", "ticker", "search_query", "from_date", "to_date"
    )


def filter_by_language(corpus: DataFrame, language: str = "en") -> DataFrame:
    """Return the articles whose language code is exactly ``language``."""
    return corpus.filter(col("lang") == language)


def _period_pushdown_predicate(period: SearchPeriod) -> Column:
    """Build a coarse filter on the raw timestamp for predicate pushdown.

    The bounds are padded because a UTC offset can shift the date by up to one day.
    """
    lower_bound = period.start - timedelta(days=1)
    upper_bound = period.end + timedelta(days=2)
    return raw_time_between(lower_bound.isoformat(), upper_bound.isoformat())


def filter_language_dates(
    corpus: DataFrame, period: SearchPeriod, language: str = "en"
) -> DataFrame:
    """Return the articles in ``language`` whose UTC date falls within the period, adding ``published_time``."""
    articles = with_published_time(
        filter_by_language(corpus, language).filter(_period_pushdown_predicate(period))
    )
    return articles.filter(
        col("published_time").cast("date").between(period.start, period.end)
    )


def assign_intervals(articles: DataFrame, period: SearchPeriod) -> DataFrame:
    """Assign each article in the period to the one or two intervals that contain it, without a range join."""
    elapsed_intervals = (
        datediff(col("published_time").cast("date"), lit(period.start))
        / period.step_days
    )
    first_idx = greatest(ceil(elapsed_intervals) - 1, lit(0))
    return period.expand(
        articles, first_idx, least(floor(elapsed_intervals), lit(period.last_interval))
    )


def _search_results(
    corpus: DataFrame, aliases: DataFrame, period: SearchPeriod
) -> DataFrame:
    matches = match_aliases(
        filter_language_dates(corpus, period), aliases, keep=["published_time"]
    )
    return assign_intervals(matches, period).select(
        "ticker", "interval_idx", "article_id", "published_time"
    )


def _top_n_latest(results: DataFrame, limit: int) -> DataFrame:
    order = [desc("published_time"), "article_id"]
    return top_per_key(results, ["ticker", "interval_idx"], order, limit, "newest_rank")


def top_n_latest_per_interval(
    corpus: DataFrame, aliases: DataFrame, period: SearchPeriod, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest ``limit`` matches per ticker and interval, with the match count before the limit."""
    results = materialize(_search_results(corpus, aliases, period))
    counts = results.groupBy("ticker", "interval_idx").agg(
        count("*").alias("match_count")
    )
    return _top_n_latest(results, limit).join(counts, ["ticker", "interval_idx"])


def with_article_fields(matches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Enrich (``ticker``, ``article_id``) matches with the article columns used by the store."""
    fields = [name for name in ARTICLE_COLUMNS if name != "ticker"]
    articles = corpus.withColumnRenamed("content", "content_snippet").select(
        "article_id", *fields
    )
    return articles.join(matches, "article_id")


def news_for_tickers(
    corpus: DataFrame,
    aliases: DataFrame,
    period: SearchPeriod,
    page_size: int = PAGE_SIZE,
    max_pages: int = 1,
) -> DataFrame:
    """Simulate a search run, returning each ticker's latest matches per interval, deduplicated by URL.

    Ranking uses only IDs and timestamps; the text is joined for the selected articles only.
    """
    ranked = _top_n_latest(
        _search_results(corpus, aliases, period), page_size * max_pages
    )
    top_matches, metrics = materialize_with_metrics(
        ranked.drop("published_time"), rows=count("*")
    )
    join_strategy = choose_join_strategy(fits_broadcast(metrics["rows"] * _ID_BYTES))
    filtered_corpus = corpus.filter(_period_pushdown_predicate(period)).join(
        join_strategy(top_matches.select("article_id")), "article_id", "left_semi"
    )
    articles = with_article_fields(top_matches, filtered_corpus)
    deduplicated = dedup_by_url(articles, ["ticker"], ["interval_idx", "newest_rank"])
    return deduplicated.select(
        *ARTICLE_COLUMNS,
        news_id().alias("news_id"),
        "article_id",
        "interval_idx",
        "newest_rank",
    )
