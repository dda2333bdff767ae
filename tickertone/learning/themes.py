"""Discover themes in stored news with unsupervised clustering.

Articles are clustered by their topical terms. A term is topical if it co-occurs in title and body more often than
by chance (unlike boilerplate and stop words) and is not dominated by a single ticker (unlike a company name).
"""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    unwrap_udt,
    xxhash64,
)

from tickertone.functions.scores import nan_to_null, mean_score
from tickertone.operators.scaling import (
    broadcast_if_small,
    lookup_join,
    repartition_if_small,
    top_per_key,
)
from tickertone.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

NO_THEME = -1

_MIN_COOCCURRENCES = 2
_MIN_LIFT = 2.5
# A ticker dominates a term if its excess count tops this fraction of other tickers' expected count, by row share.
_TICKER_DOMINANCE_THRESHOLD = 0.45
_TERMS_PER_THEME_NAME = 6
_NUM_KMEANS_INITS = 5


def _distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}{3,}"), 0))


def _select_topical_terms(articles: DataFrame, article_count: int) -> DataFrame:
    """Return each ``term`` that has high title-body co-occurrence lift and is not dominated by one ticker."""
    cooccurring_terms = array_intersect("title_terms", "body_terms")
    term_sets = {
        "uses": "terms",
        "titles": "title_terms",
        "bodies": "body_terms",
        "echoes": cooccurring_terms,
    }
    ticker_shares = articles.groupBy("ticker").agg(
        (count("*") / max(article_count, 1)).alias("share")
    )
    term_stats = (
        articles.select(
            "ticker", posexplode(array(*term_sets.values())).alias("set_no", "members")
        )
        .withColumn("term", explode("members"))
        .groupBy("term", "ticker")
        .agg(
            *[
                count_if(col("set_no") == index).alias(name)
                for index, name in enumerate(term_sets)
            ]
        )
        .join(broadcast_if_small(ticker_shares), "ticker", "left")
        .groupBy("term")
        .agg(
            *[F.sum(name).alias(name) for name in term_sets],
            F.max(struct("uses", "share")).alias("top"),
        )
    )
    share = coalesce("top.share", lit(1.0))
    excess_count = col("top.uses") - col("uses") * share
    expected_other_count = col("uses") * (1 - share)
    is_ticker_dominated = excess_count > greatest(
        expected_other_count * _TICKER_DOMINANCE_THRESHOLD,
        2 * sqrt(expected_other_count * share),
    )
    expected_cooccurrences = col("titles") * (col("bodies") / max(article_count, 1))
    has_high_lift = col("echoes") >= greatest(
        expected_cooccurrences * _MIN_LIFT, lit(_MIN_COOCCURRENCES)
    )
    return term_stats.filter(has_high_lift & ~is_ticker_dominated).select("term")


def _theme_names(assignments: DataFrame) -> DataFrame:
    """Name each theme after its most frequent terms."""
    counts = (
        assignments.select("theme_id", explode("terms").alias("term"))
        .groupBy("theme_id", "term")
        .count()
    )
    top_terms = top_per_key(
        counts, ["theme_id"], [desc("count"), "term"], _TERMS_PER_THEME_NAME, "rank"
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return top_terms.groupBy("theme_id").agg(
        array_join(sorted_terms, ", ").alias("theme_terms")
    )


def _cluster_with_kmeans(
    vectors: DataFrame, themes: int, seed: int, max_iter: int
) -> DataFrame:
    """Assign a ``theme_id`` with k-means, using the lowest-cost seed from a few short trials for the full fit."""
    feature_hash = xxhash64(unwrap_udt("features"))
    vectors, metrics = materialize_with_metrics(
        vectors, differ=F.min(feature_hash) != F.max(feature_hash)
    )
    if not metrics["differ"]:
        return vectors.withColumn("theme_id", lit(0))

    def fit(init_seed: int, iterations: int) -> KMeansModel:
        return KMeans(
            k=themes,
            seed=init_seed,
            maxIter=iterations,
            tol=1e-3,
            predictionCol="theme_id",
        ).fit(vectors)

    best_seed = min(
        range(seed, seed + _NUM_KMEANS_INITS),
        key=lambda init_seed: fit(init_seed, 2).summary.trainingCost,
    )
    model = fit(best_seed, max_iter)
    if model.summary.numIter >= max_iter:
        logger.warning("The themes had not settled after %d steps", max_iter)
    return model.transform(vectors)


def assign_themes(
    news: DataFrame,
    themes: int = 12,
    seed: int = 1,
    num_features: int = 1 << 16,
    max_iter: int = 300,
) -> DataFrame:
    """Return each row's ``ingest_seq``, ``ticker`` and score with its assigned ``theme_id`` and ``theme_terms``.

    All topical terms are hashed into ``num_features`` features. Rows with no topical terms get :data:`NO_THEME`.
    Clustering runs until the centroids converge; a warning is logged if they do not within ``max_iter`` iterations.
    """
    tokenized = repartition_if_small(news, "ingest_seq").select(
        "ingest_seq",
        "ticker",
        nan_to_null().alias("sentiment_score"),
        _distinct_terms(coalesce("title", lit(""))).alias("title_terms"),
        _distinct_terms(concat_ws(" ", "description", "content_snippet")).alias(
            "body_terms"
        ),
    )
    with_terms = tokenized.withColumn("terms", array_union("title_terms", "body_terms"))
    articles, metrics = materialize_with_metrics(with_terms, rows=count("*"))
    article_scores = articles.select("ingest_seq", "ticker", "sentiment_score")
    article_terms = articles.select("ingest_seq", explode("terms").alias("term"))
    topical_terms = lookup_join(
        article_terms,
        _select_topical_terms(articles, metrics["rows"]),
        ["term"],
        "ingest_seq",
        "left_semi",
    )
    term_lists = topical_terms.groupBy("ingest_seq").agg(
        sort_array(collect_list("term")).alias("terms")
    )
    term_frequencies = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=num_features
    ).transform(term_lists)
    vectors = (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(term_frequencies)
        .drop("counts")
    )
    clustered = _cluster_with_kmeans(
        vectors.sortWithinPartitions("ingest_seq"), themes, seed, max_iter
    )
    assignments = materialize(clustered.drop("features"))
    named_assignments = assignments.drop("terms").join(
        broadcast_if_small(_theme_names(assignments)), "theme_id"
    )
    return article_scores.join(named_assignments, "ingest_seq", "left").fillna(
        {"theme_id": NO_THEME, "theme_terms": ""}
    )


def news_themes(news: DataFrame, themes: int = 12) -> DataFrame:
    """Compute the article count and mean score per ticker and discovered theme."""
    assignments = assign_themes(news.filter(col("ticker").isNotNull()), themes)
    return assignments.groupBy("ticker", "theme_id", "theme_terms").agg(
        count("*").alias("article_count"),
        mean_score(col("sentiment_score")).alias("avg_sentiment"),
    )
