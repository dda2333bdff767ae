"""Queries that replay a table as a stream, restarting from the checkpoint halfway through."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tickertone.plans.store import with_origin, create_working_store
from tickertone.scratch import materialize, scratch_path
from tickertone.sources.store import read_store
from tickertone.sources.tables import Tables
from tickertone.sources.versions import VersionedTable
from tickertone.streaming import ingest, news, responses
from tickertone.streaming.runtime import Feed

# Gzipped JSON is not splittable (one task per file), so cap the records per file.
_LANDING_OPTIONS = {"json": {"compression": "gzip", "maxRecordsPerFile": "10000"}}


def replay(
    rows: DataFrame,
    arrival_col: str,
    start: Callable[[Feed], StreamingQuery],
    file_format: str = "parquet",
) -> None:
    """Write ``rows`` to a landing directory in two batches, running the stream from its checkpoint after each.

    The batches are split at the approximate median of ``arrival_col``.
    """
    stream_dir = scratch_path(rows.sparkSession, "stream")
    source = Feed(
        rows.sparkSession,
        f"{stream_dir}/landing",
        f"{stream_dir}/checkpoint",
        file_format,
    )
    is_early = (
        col(arrival_col)
        <= materialize(rows.agg(percentile_approx(arrival_col, 0.5, 100))).scalar()
    )
    options = _LANDING_OPTIONS.get(file_format, {})
    for batch_name, predicate in {"early": is_early, "late": ~is_early}.items():
        rows.filter(predicate).write.save(
            f"{source.landing_path}/{batch_name}", file_format, **options
        )
        start(source).awaitTermination()


def _replay_into_table(
    rows: DataFrame, arrival_col: str, start: Callable[[Feed, str], StreamingQuery]
) -> VersionedTable:
    table_path = scratch_path(rows.sparkSession, "table")
    replay(rows, arrival_col, lambda source: start(source, table_path))
    return VersionedTable(rows.sparkSession, table_path)


def stream_update_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all search runs as JSON through the streaming update and return the resulting store."""
    tables = Tables(spark, data_dir)
    store_path = create_working_store(tables)
    lexicon = tables.lexicon()
    replay(
        tables.pages(),
        "run_id",
        lambda source: ingest.stream_update_store(source, store_path, lexicon),
        "json",
    )
    return with_origin(read_store(spark, store_path), "run_id")


def stream_tag_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corpus and return its English articles with ticker tags and sentiment scores."""
    tables = Tables(spark, data_dir)
    aliases = tables.aliases()
    lexicon = tables.lexicon()

    def start_query(source: Feed, table_path: str) -> StreamingQuery:
        return ingest.stream_tag_and_score(source, aliases, lexicon, table_path)

    return _replay_into_table(tables.corpus(), "indexed_at", start_query).read()


def stream_ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the store and return the ticker summary after the final micro-batch."""
    return _replay_into_table(
        Tables(spark, data_dir).store(), "stored_at", news.stream_ticker_summary
    ).read()


def stream_negative_news_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour windows in which most of a ticker's news is negative."""
    return _replay_into_table(
        Tables(spark, data_dir).store(), "stored_at", news.stream_negative_news_alerts
    ).read()


def stream_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts of closely spaced articles for each ticker."""
    table = _replay_into_table(
        Tables(spark, data_dir).store(), "stored_at", news.stream_news_bursts
    )
    return news.read_news_bursts(spark, table.path)


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response counts by hour and outcome."""
    return _replay_into_table(
        Tables(spark, data_dir).pages(), "fetched_at", responses.stream_response_health
    ).read()


def stream_article_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when and how often each article appeared in search results."""
    table = _replay_into_table(
        Tables(spark, data_dir).pages(),
        "fetched_at",
        responses.stream_article_sightings,
    )
    return table.read().drop("published_day")
