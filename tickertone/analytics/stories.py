"""Detect article revisions and syndicated copies, and cluster related rows into stories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    sha2,
    stack,
    struct,
    unhex,
    when,
)

from tickertone.functions.scores import nan_to_null
from tickertone.functions.text import normalize_title, is_blank, strip_to_null
from tickertone.operators.dating import with_published_time
from tickertone.operators.dedup import dedup_by_news_id
from tickertone.operators.responses import FETCH_ORDER
from tickertone.operators.scaling import first_per_key, salted_join, with_group_totals
from tickertone.operators.summary import ticker_summary
from tickertone.scratch import materialize, materialize_with_metrics, stage
from tickertone.sources.schemas import SENTIMENT_TYPES, STORE_TEXT


def article_revisions(keyed_news: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the text fields that differ between each article's first stored row and its latest fetch."""
    stored = dedup_by_news_id(keyed_news).select(
        "news_id", "ingest_seq", struct(*STORE_TEXT).alias("stored")
    )
    latest = dedup_by_news_id(batches, [desc("run_id"), *FETCH_ORDER])
    fetched = latest.select("news_id", "run_id", struct(*STORE_TEXT).alias("fetched"))
    fields = [
        struct(
            lit(name).alias("field_name"),
            col("stored")[name].alias("stored_text"),
            col("fetched")[name].alias("fetched_text"),
        )
        for name in STORE_TEXT
    ]
    return (
        stored.join(fetched, "news_id")
        .select("news_id", "ingest_seq", "run_id", inline(array(*fields)))
        .filter(~col("stored_text").eqNullSafe(col("fetched_text")))
        .select(
            "news_id",
            "field_name",
            "ingest_seq",
            "run_id",
            "stored_text",
            "fetched_text",
        )
    )


def syndicated_stories(keyed_news: DataFrame) -> DataFrame:
    """Return article keys with multiple URLs, with their first stored row and row, URL and source counts."""
    row_struct = struct("first_seq", "ticker", "title", "first_source")
    stories = (
        keyed_news.filter(~is_blank("title"))
        .withColumns(
            {"first_seq": col("ingest_seq"), "first_source": col("source_name")}
        )
        .groupBy("article_key")
        .agg(
            F.min(row_struct).alias("first"),
            count("*").alias("row_count"),
            count_distinct(strip_to_null("url")).alias("url_count"),
            count_distinct("source_name").alias("source_count"),
        )
    )
    first_row_columns = [
        f"first.{name}" for name in ("ticker", "title", "first_seq", "first_source")
    ]
    syndicated = stories.filter(col("url_count") > 1)
    return syndicated.select(
        "article_key", *first_row_columns, "row_count", "url_count", "source_count"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``'s root, the minimum node ID. Roots themselves are omitted.

    ``edges`` has ``node`` and ``other``, with no self-loops. Alternates the large-star and small-star steps of
    Kiveris et al. (2014) until every component is a star, in a polylogarithmic number of iterations.
    """
    node = col("node")
    other = col("other")
    min_neighbor = col("least")
    edges = edges.select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    while True:
        # Stage to a table: checkpoints preserve size estimates, which would grow with every self-join.
        bidirectional = stage(edges.distinct()).select(
            stack(lit(2), node, other, other, node).alias("node", "other")
        )
        adjacency, metrics = materialize_with_metrics(
            with_group_totals(
                bidirectional,
                ["node"],
                "other",
                least=(F.min, other),
                degree=(F.sum, lit(1)),
            ),
            unsettled=count_if((min_neighbor < node) & (col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return adjacency.filter(other < node).select(node, other.alias("component"))
        large_star = adjacency.filter(other > node).select(
            other.alias("node"), least(min_neighbor, node).alias("other")
        )
        edges = with_group_totals(
            large_star, ["node"], "other", least=(F.min, other)
        ).select(
            when(other == min_neighbor, node).otherwise(other).alias("node"),
            min_neighbor.alias("other"),
        )


def _sha256_bytes(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _replace_link_with_first_row_id(rows: DataFrame, key_col: str) -> DataFrame:
    """Replace ``key_col`` with the key's minimum ``ingest_seq``, or the row's own if the key is null."""
    seq = col("ingest_seq")
    with_first_seq = with_group_totals(
        rows, [key_col], "ingest_seq", first_seq=(F.min, seq)
    )
    representative_id = when(col(key_col).isNull(), seq).otherwise(col("first_seq"))
    return materialize(
        with_first_seq.withColumn(key_col, representative_id).drop("first_seq")
    )


def story_clusters(news: DataFrame) -> DataFrame:
    """Cluster rows transitively connected by a shared URL, or by a shared title on the same UTC day.

    To avoid pairwise comparisons, each URL and each title is represented by its first row. A row contributes
    at most one edge, between its two representatives.
    """
    title_key = concat(
        col("published_time").cast("date").cast("string"),
        lit(" "),
        normalize_title("title"),
    )
    match_keys = with_published_time(news).select(
        "ingest_seq",
        _sha256_bytes(strip_to_null("url")).alias("node"),
        _sha256_bytes(title_key).alias("other"),
    )
    edges = _replace_link_with_first_row_id(
        _replace_link_with_first_row_id(materialize(match_keys), "node"), "other"
    )
    components = connected_components(edges.filter(col("node") != col("other")))
    clustered = salted_join(edges, components, ["node"], "ingest_seq", "left").select(
        "ingest_seq", coalesce("component", "node").alias("story_id")
    )
    return with_group_totals(
        materialize(clustered), ["story_id"], "ingest_seq", story_size=(F.sum, lit(1))
    )


def story_summary(news: DataFrame) -> DataFrame:
    """Compute the ticker summary, deduplicated by ticker and story so that reprints do not bias sentiment.

    A story is represented by its first scored row, or by its first row if none is scored.
    """
    clustered = news.join(story_clusters(news), "ingest_seq")
    representatives = first_per_key(
        clustered, ["ticker", "story_id"], [nan_to_null().isNull(), "ingest_seq"]
    )
    return ticker_summary(
        materialize(representatives.select("ticker", "published_at", *SENTIMENT_TYPES))
    )
