"""Streaming news ingestion: store updates and a live feed of tagged and scored articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.keys import news_id
from tickertone.jobs.update import apply_runs
from tickertone.operators.dating import with_published_time
from tickertone.operators.matching import alias_phrases, tag_articles
from tickertone.operators.scaling import materialize_lookup
from tickertone.operators.search import filter_by_language
from tickertone.operators.sentiment import Lexicon, score_sentiment
from tickertone.sources import schemas
from tickertone.sources.versions import MAX_SMALL_FOLDERS, VersionedTable
from tickertone.streaming.runtime import Feed, MicroBatch


def stream_update_store(
    feed: Feed,
    store_path: str,
    lexicon: Lexicon,
    max_pages: int = 1,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Run the update job on each micro-batch of responses. Runs must arrive complete and in order.

    The store is the only state. Replaying a micro-batch is idempotent because its runs are already in the ledger.
    If ``keep_versions`` is set, the stream deletes older store versions, but only those it wrote itself.
    """

    def process_batch(batch: MicroBatch) -> None:
        apply_runs(batch.rows, store_path, lexicon, max_pages)
        if (
            keep_versions is not None
            and (table := VersionedTable(feed.spark, store_path)).current
        ):
            table.reclaim(keep_versions)

    return feed.start(feed.read(schemas.RESPONSE_PAGES), process_batch)


def tag_and_score(
    articles: DataFrame, phrases: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Return one row per article and mentioned ticker. Only matched articles are scored, once each."""
    tags, join_hint = materialize_lookup(tag_articles(articles, phrases))
    matched_articles = articles.join(
        join_hint(tags.select("article_id")), "article_id", "left_semi"
    )
    scores = score_sentiment(
        matched_articles, lexicon, ["article_id"], schemas.CORPUS_TEXT
    )
    tagged = (
        with_published_time(articles)
        .join(join_hint(tags), "article_id")
        .join(scores, "article_id")
    )
    return tagged.select(
        "ticker",
        "article_id",
        news_id().alias("news_id"),
        "published_time",
        *schemas.SENTIMENT_TYPES,
    )


def stream_tag_and_score(
    feed: Feed, aliases: DataFrame, lexicon: Lexicon, table_path: str
) -> StreamingQuery:
    """Apply :func:`tag_and_score` to incoming English articles and append the results to a table."""
    phrases = alias_phrases(aliases)

    def process_batch(batch: MicroBatch) -> None:
        table = VersionedTable(feed.spark, table_path)
        if batch.is_new_to(table):
            table.append(tag_and_score(batch.rows, phrases, lexicon), **batch.notes)
            table.compact(MAX_SMALL_FOLDERS)

    return feed.start(
        filter_by_language(feed.read(schemas.ARTICLE_CORPUS)), process_batch
    )
