"""Distinct counts, quantiles and frequent terms computed from mergeable sketches and partial aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from tickertone.functions.scores import LABELS, nan_to_null
from tickertone.functions.text import strip_to_null, words
from tickertone.functions.times import seconds_between
from tickertone.operators.dating import with_anchor, with_published_time
from tickertone.operators.scaling import broadcast_if_small
from tickertone.operators.summary import WINDOW_DAYS, shortest_window

# 2 ** 13 registers give HyperLogLog a standard error of about 1.15%.
_REGISTER_BITS = 13
# Quantile estimates have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def approx_ticker_reach(
    news: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct URL, source and author counts per ticker and summary window.

    Each row is added only to the sketches of its shortest window; longer windows are unions of sketches.
    """
    count_columns = {
        "url_count": "url",
        "source_count": "source_name",
        "author_count": "author",
    }
    rows = with_anchor(with_published_time(news)).filter(col("ticker").isNotNull())
    sketches = rows.groupBy(
        "ticker", shortest_window(window_days).alias("shortest")
    ).agg(
        count("*").alias("article_count"),
        *[
            hll_sketch_agg(strip_to_null(column), _REGISTER_BITS).alias(name)
            for name, column in count_columns.items()
        ],
    )
    windows = array(
        *[when(col("shortest") <= days, f"{days}d") for days in window_days],
        lit("total"),
    )
    return (
        sketches.withColumn("window_name", explode(array_compact(windows)))
        .groupBy("ticker", "window_name")
        .agg(
            F.sum("article_count").alias("article_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in count_columns
            ],
        )
    )


def _quantile_aggregates(
    value_col: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Build aggregate expressions that read several named quantiles from one shared sketch."""
    estimates = percentile_approx(value_col, list(quantiles.values()), _RANK_ACCURACY)
    return [get(estimates, index).alias(name) for index, name in enumerate(quantiles)]


def approx_score_quantiles(
    news: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate score quantiles per ticker and overall. The overall row has a null ticker."""
    scores = news.select("ticker", nan_to_null().alias("score")).dropna()
    quantiles = _quantile_aggregates(
        "score", {f"p{percentile:02d}": percentile / 100 for percentile in percentiles}
    )
    return scores.rollup("ticker").agg(count("*").alias("scored_count"), *quantiles)


def approx_arrival_delay(
    corpus: DataFrame,
    lookback_days: int = 30,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the delay between publication and indexing, in seconds, per source."""
    delay = seconds_between(col("published_time"), col("indexed_at"))
    delays = with_published_time(corpus).select("source_name", delay.alias("delay"))
    source_stats = delays.groupBy("source_name").agg(
        count("delay").alias("article_count"),
        count_if(col("delay") > lookback_days * 24 * 60 * 60).alias(
            "beyond_lookback_count"
        ),
        *_quantile_aggregates(
            "delay",
            {f"p{percentile}_seconds": percentile / 100 for percentile in percentiles},
        ),
    )
    return source_stats.filter(col("article_count") > 0)


def frequent_headline_terms(news: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the terms that occur in at least ``min_percent`` percent of each sentiment label's headlines.

    Map-side aggregation makes the shuffle scale with vocabulary size rather than headline count.
    Despite its name, ``estimated_count`` is exact.
    """
    titles = news.filter(
        col("title").isNotNull() & col("sentiment_label").isin(*LABELS)
    )
    totals = broadcast_if_small(
        titles.groupBy("sentiment_label").agg(count("*").alias("title_count"))
    )
    terms = titles.select(
        "sentiment_label", explode(array_distinct(words("title"))).alias("term")
    )
    counts = terms.groupBy("sentiment_label", "term").agg(
        count("*").alias("estimated_count")
    )
    is_frequent = col("estimated_count") * 100 >= col("title_count") * min_percent
    return counts.join(totals, "sentiment_label").filter(is_frequent)
