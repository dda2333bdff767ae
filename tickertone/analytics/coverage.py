"""Measure how well the watchlist, its aliases and the searches cover the available news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    size,
    struct,
    upper,
    when,
    zeroifnull,
)

from tickertone.functions.scores import mean_score
from tickertone.functions.text import concat_non_blank, strip_to_null
from tickertone.operators.aliases import (
    NAME_FIELDS,
    explode_aliases,
    attach_company_names,
    watched_tickers,
)
from tickertone.operators.dating import in_window, with_anchor, with_published_time
from tickertone.operators.matching import alias_phrases, match_aliases, find_mentions
from tickertone.operators.responses import (
    SEARCH_KEY,
    classify_responses,
    run_outcomes,
    with_ticker_outcome,
)
from tickertone.operators.scaling import number_rows
from tickertone.operators.search import (
    SearchPeriod,
    filter_language_dates,
    filter_by_language,
)
from tickertone.operators.sentiment import Lexicon, score_sentiment
from tickertone.scratch import materialize, stage
from tickertone.sources.schemas import CORPUS_TEXT


def watchlist_coverage(
    watchlist: DataFrame, companies: DataFrame, news: DataFrame, active_days: int = 7
) -> DataFrame:
    """Classify every watched or stored ticker as ``unwatched``, ``no_news``, ``active`` or ``silent``."""
    per_ticker = with_published_time(news).groupBy("ticker")
    totals = per_ticker.agg(
        count("*").alias("article_count"),
        F.max("published_time").alias("published_time"),
    )
    stored_tickers = with_anchor(materialize(totals)).filter(col("ticker").isNotNull())
    coverage = (
        when(col("ticker_ord").isNull(), "unwatched")
        .when(col("article_count").isNull(), "no_news")
        .when(in_window(active_days), "active")
        .otherwise("silent")
    )
    return attach_company_names(
        watched_tickers(watchlist).join(stored_tickers, "ticker", "full"), companies
    ).select(
        "ticker",
        (concat_non_blank(NAME_FIELDS) != "").alias("has_name"),
        zeroifnull("article_count").alias("article_count"),
        col("published_time").alias("newest"),
        coverage.alias("coverage"),
    )


def alias_yield(corpus: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each ticker and phrase, count matched articles, exclusive matches and tickers sharing the phrase."""
    phrases = alias_phrases(aliases)
    # collect_set is bounded here: each ticker has at most nine phrases.
    matched_phrases = (
        find_mentions(corpus, phrases)
        .groupBy("ticker", "article_id")
        .agg(collect_set("phrase").alias("phrases"))
    )
    match_counts = (
        matched_phrases.select(
            "ticker",
            (size("phrases") == 1).alias("sole"),
            explode("phrases").alias("phrase"),
        )
        .groupBy("ticker", "phrase")
        .agg(count("*").alias("article_count"), count_if("sole").alias("sole_count"))
    )
    ticker_counts = phrases.groupBy("phrase").agg(count("*").alias("ticker_count"))
    phrase_stats = match_counts.join(
        phrases.join(ticker_counts, "phrase"), ["ticker", "phrase"], "right"
    ).fillna(0)
    return phrase_stats.select(
        "ticker", "phrase", "article_count", "sole_count", "ticker_count"
    )


def unwatched_companies_in_news(
    corpus: DataFrame,
    watchlist: DataFrame,
    companies: DataFrame,
    lexicon: Lexicon,
    period: SearchPeriod,
) -> DataFrame:
    """Rank known companies that are not on the watchlist by their English article count in the period."""
    known_tickers = companies.select(col("symbol").alias("ticker"))
    aliases = explode_aliases(
        known_tickers.join(watched_tickers(watchlist), "ticker", "left_anti"), companies
    )
    articles = filter_language_dates(corpus, period)
    matches = stage(match_aliases(articles, aliases, keep=["source_name"]))
    matched_articles = articles.join(matches, "article_id", "left_semi")
    scores = score_sentiment(matched_articles, lexicon, ["article_id"], CORPUS_TEXT)
    totals = (
        matches.join(scores, "article_id")
        .groupBy(col("ticker").alias("symbol"))
        .agg(
            count("*").alias("article_count"),
            count_distinct("source_name").alias("source_count"),
            mean_score(col("sentiment_score")).alias("avg_sentiment"),
        )
    )
    return number_rows(
        materialize(totals), [desc("article_count"), "symbol"], "news_rank"
    )


def missed_articles(
    corpus: DataFrame, aliases: DataFrame, news: DataFrame
) -> DataFrame:
    """Count, per ticker, the URLs searchable as of the last update and how many are missing from the store."""
    searchable = filter_by_language(corpus).filter(
        col("indexed_at") <= news.agg(F.max("stored_at")).scalar()
    )
    mentions = find_mentions(searchable, alias_phrases(aliases), keep=["url"])

    def select_ticker_urls(df: DataFrame, stored: bool) -> DataFrame:
        return df.select(
            "ticker", strip_to_null("url").alias("url"), lit(stored).alias("stored")
        ).dropna()

    urls = (
        select_ticker_urls(mentions, stored=False)
        .union(select_ticker_urls(news, stored=True))
        .groupBy("ticker", "url")
        .agg(
            bool_or(~col("stored")).alias("findable"), bool_or("stored").alias("stored")
        )
    )
    counts = (
        urls.filter("findable")
        .groupBy("ticker")
        .agg(
            count("*").alias("findable_count"),
            count_if(~col("stored")).alias("missed_count"),
        )
    )
    return counts.withColumn(
        "recall", (col("findable_count") - col("missed_count")) / col("findable_count")
    )


def fetch_priorities(
    watchlist: DataFrame, pages: DataFrame, max_pages: int = 1
) -> DataFrame:
    """Rank the watched tickers for the next run, least recently fetched first.

    If every run started at the top of the watchlist, the rate limit would always starve the same tickers.
    ``missed_runs`` counts the runs that failed to fetch a ticker since its last successful fetch.
    """
    searches = pages.groupBy("run_id", "ticker_ord", upper("symbol").alias("ticker"))
    ticker_outcomes = with_ticker_outcome(
        searches.agg(F.max("to_date").alias("to_date")), run_outcomes(pages, max_pages)
    )
    fetched_through = F.max(when(col("outcome") == "fetched", col("to_date"))).alias(
        "fetched_through"
    )
    # Each window partition holds only one row per run.
    ticker_window = Window.partitionBy("ticker")
    last_fetched_run = F.max(
        when(col("fetched_through").isNotNull(), col("run_id"))
    ).over(ticker_window)
    fetch_history = (
        ticker_outcomes.groupBy("ticker", "run_id")
        .agg(fetched_through)
        .withColumn("last_fetched_run", last_fetched_run)
        .groupBy("ticker", "last_fetched_run")
        .agg(
            F.max("fetched_through").alias("fetched_through"),
            (count("*") - count_if(col("run_id") <= col("last_fetched_run"))).alias(
                "missed_runs"
            ),
        )
    )
    tickers = (
        watched_tickers(watchlist)
        .join(fetch_history, "ticker", "left")
        .fillna({"missed_runs": 0})
    )
    sort_order = [asc_nulls_first("fetched_through"), desc("missed_runs"), "ticker_ord"]
    return number_rows(materialize(tickers), sort_order, "priority")


def truncated_intervals(pages: DataFrame) -> DataFrame:
    """Return the searches that reported more results than their pages contained."""
    search_metadata = struct(
        upper("symbol").alias("ticker"), "from_date", "to_date", "total_results"
    )
    searches = classify_responses(pages).groupBy(*SEARCH_KEY)
    return (
        searches.agg(
            F.max(when(col("page_no") == 1, search_metadata)).alias("opening"),
            F.sum("article_count").alias("landed_count"),
        )
        .select(*SEARCH_KEY, "opening.*", "landed_count")
        .withColumn("missing_count", col("total_results") - col("landed_count"))
        .filter(col("missing_count") > 0)
    )
