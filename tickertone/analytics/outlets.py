"""Sentiment profiles per news source, and ticker sentiment adjusted for source bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct, try_divide

from tickertone.analytics.linear import solve_symmetric
from tickertone.functions.scores import nan_to_null
from tickertone.operators.scaling import broadcast_if_small
from tickertone.operators.summary import (
    LABEL_METRICS,
    sum_metrics,
    mean_score_from_metrics,
    with_row_metrics,
)
from tickertone.scratch import materialize, materialize_with_metrics


def source_sentiment_profile(news: DataFrame) -> DataFrame:
    """Roll up article volume and sentiment by source and ticker.

    A null ticker marks a source subtotal; a null source and ticker mark the grand total.
    ``coverage_share`` is the row's share of the ticker's articles, or of all articles for a total.
    """
    row_metrics = with_row_metrics(news.dropna(subset=["source_name", "ticker"]))
    pair_totals = row_metrics.groupBy("source_name", "ticker").agg(*sum_metrics())
    rollup = materialize(
        pair_totals.rollup("source_name", "ticker").agg(*sum_metrics())
    )
    by_ticker = rollup.filter(col("source_name").isNotNull()).groupBy(
        col("ticker").alias("covered")
    )
    base_counts = broadcast_if_small(
        by_ticker.agg(F.sum("article_count").alias("base_count"))
    )
    return rollup.join(base_counts, col("ticker").eqNullSafe(col("covered"))).select(
        "source_name",
        "ticker",
        "article_count",
        mean_score_from_metrics().alias("avg_sentiment"),
        *LABEL_METRICS,
        (col("article_count") / col("base_count")).alias("coverage_share"),
    )


def _entity_struct(kind: str, entity_col: str) -> Column:
    return struct(lit(kind).alias("entity_kind"), col(entity_col).alias("entity"))


def source_adjusted_sentiment(
    news: DataFrame, shrinkage: float = 10.0, tolerance: float = 1e-5
) -> DataFrame:
    """Decompose scores into an overall mean, a ticker effect and a source effect.

    Fits a ridge regression in which ``shrinkage`` acts as that many zero-effect pseudo-observations per
    entity. The fit uses sums per ticker and source, so the input is scanned only once.
    """
    scores = news.select("ticker", "source_name", nan_to_null().alias("score")).dropna()
    totals, metrics = materialize_with_metrics(
        scores.groupBy("ticker", "source_name").agg(
            count("*").alias("weight"), F.sum("score").alias("total")
        ),
        mean=try_divide(F.sum("total"), F.sum("weight")),
    )
    mean = lit(metrics["mean"]).cast("double")
    ticker = _entity_struct("ticker", "ticker")
    source = _entity_struct("source", "source_name")
    edges = totals.select(
        stack(lit(2), ticker, source, source, ticker).alias("node", "other"),
        "weight",
        "total",
    )

    entities = edges.groupBy("node").agg(
        F.sum("weight").alias("row_count"), F.sum("total").alias("total")
    )
    diagonal = col("row_count") + shrinkage
    equations = entities.withColumns(
        {
            "diagonal": diagonal,
            "target": col("total") - mean * col("row_count"),
            "tolerance": diagonal * tolerance,
        }
    )
    effects = entities.join(solve_symmetric(equations, edges), "node")
    return effects.select(
        "node.*", "row_count", mean.alias("overall_mean"), col("value").alias("effect")
    )
