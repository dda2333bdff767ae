"""Co-mention graph of tickers that appear in the same articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    try_divide,
)

from tickertone.analytics.linear import solve_symmetric
from tickertone.functions.text import strip_to_null
from tickertone.operators.scaling import broadcast_if_small
from tickertone.scratch import materialize


def shared_coverage(news: DataFrame) -> DataFrame:
    """Count the articles shared by each pair with ``ticker_a <= ticker_b``, including self-pairs.

    ``closeness`` weights an article about k tickers by 1/(k-1) to down-weight broad market roundups.

    To avoid a self-join, each article is aggregated to its ticker set, whose size is bounded by the number
    of tickers. Identical sets are grouped, and their members are repartitioned across tasks before being
    exploded into pairs.
    """
    mentions = news.select("ticker", strip_to_null("url").alias("url")).dropna()
    articles = mentions.groupBy("url").agg(
        sort_array(collect_set("ticker")).alias("tickers")
    )
    ticker_count = size("tickers")
    members = (
        articles.groupBy("tickers")
        .agg(count("*").alias("shared_count"))
        .select("*", posexplode("tickers").alias("place", "ticker_a"))
        .withColumns(
            {
                "closeness": try_divide(col("shared_count"), ticker_count - 1).cast(
                    "decimal(24, 6)"
                ),
                "tickers": F.slice("tickers", col("place") + 1, ticker_count),
            }
        )
    )
    pairs = members.repartition("tickers").withColumn("ticker_b", explode("tickers"))
    sums = [F.sum(name).alias(name) for name in ("shared_count", "closeness")]
    return materialize(pairs.groupBy("ticker_a", "ticker_b").agg(*sums))


def to_bidirectional_edges(coverage: DataFrame, weight_col: str) -> DataFrame:
    """Convert ticker pairs to edges (``node``, ``other``, ``weight``) in both directions, dropping self-loops."""
    a, b = col("ticker_a"), col("ticker_b")
    endpoints = stack(lit(2), a, b, b, a).alias("node", "other")
    return coverage.filter(a != b).select(endpoints, col(weight_col).alias("weight"))


def ticker_co_mentions(news: DataFrame) -> DataFrame:
    """Return co-mentioned ticker pairs with their shared article count and Jaccard similarity."""
    coverage = shared_coverage(news)
    is_self_pair = col("ticker_a") == col("ticker_b")
    article_counts = broadcast_if_small(
        coverage.filter(is_self_pair).select("ticker_a", "shared_count")
    )
    union_count = col("count_a") + col("count_b") - col("shared_count")
    return (
        coverage.filter(~is_self_pair)
        .join(article_counts.toDF("ticker_a", "count_a"), "ticker_a")
        .join(article_counts.toDF("ticker_b", "count_b"), "ticker_b")
        .select(
            "ticker_a",
            "ticker_b",
            "shared_count",
            (col("shared_count") / union_count).alias("overlap"),
        )
    )


def ticker_centrality(
    news: DataFrame, damping: float = 0.85, relative_error: float = 4e-5
) -> DataFrame:
    """Compute each ticker's PageRank, with edges weighted by shared article count.

    The graph is undirected, so rank divided by weighted degree satisfies a symmetric linear system, which
    converges in far fewer iterations than power iteration. Rank from isolated tickers is redistributed
    uniformly and only scales the result.
    """
    edges = to_bidirectional_edges(shared_coverage(news), "shared_count")
    tickers = news.select(col("ticker").alias("node")).dropna()
    nodes = materialize(
        edges.unionByName(tickers, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            count("other").alias("neighbor_count"),
            coalesce(F.sum("weight"), lit(1)).alias("diagonal"),
        )
    )
    # A residual tolerance of e bounds each rank's relative error by e; normalization doubles that bound.
    equations = nodes.withColumns(
        {"target": lit(1.0), "tolerance": lit(relative_error / 2)}
    )
    solution = solve_symmetric(
        equations, edges.withColumn("weight", col("weight") * -damping)
    )
    ranks = materialize(
        nodes.join(solution, "node").withColumn("rank", col("value") * col("diagonal"))
    )
    centrality = col("rank") / ranks.agg(F.sum("rank")).scalar()
    return ranks.select(
        col("node").alias("ticker"), "neighbor_count", centrality.alias("centrality")
    )
