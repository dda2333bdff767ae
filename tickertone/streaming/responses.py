"""Streaming aggregations over search responses. Duplicate pages are dropped regardless of how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions import times
from tickertone.functions.keys import key_day, news_id
from tickertone.operators.responses import (
    PAGE_KEY,
    PAGE_SIZE,
    describe_pages,
    flatten_articles,
)
from tickertone.operators.scaling import shuffled
from tickertone.scratch import materialize_with_metrics
from tickertone.sources.schemas import RESPONSE_PAGES
from tickertone.sources.versions import MAX_SMALL_FOLDERS, PartitionSpec, VersionedTable
from tickertone.streaming.runtime import Feed, MicroBatch


def stream_response_health(feed: Feed, table_path: str) -> StreamingQuery:
    """Maintain a table of hourly counts of successes, rate limits, errors, returned articles and full pages."""
    metrics = {
        **{
            f"{outcome}_count": count_if(col("outcome") == outcome)
            for outcome in ("ok", "rate_limited", "error")
        },
        "article_count": zeroifnull(F.sum("article_count")),
        "full_count": count_if(col("article_count") >= PAGE_SIZE),
    }
    pages = describe_pages(feed.read(RESPONSE_PAGES)).select(
        *PAGE_KEY, "fetched_at", "outcome", "article_count"
    )
    pages_by_hour = pages.dropDuplicates(PAGE_KEY).groupBy(
        times.start_of_hour(col("fetched_at")).alias("hour_start")
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        # Counts never decrease, so the maximum is the latest value.
        return df.groupBy("hour_start").agg(
            *[F.max(name).alias(name) for name in metrics]
        )

    def process_batch(batch: MicroBatch) -> None:
        table = VersionedTable(feed.spark, table_path)
        if batch.is_new_to(table):
            table.upsert(
                batch.rows,
                PartitionSpec(times.format_year_month(col("hour_start"))),
                get_latest_counts,
                **batch.notes,
            )

    return feed.start_stateful(
        pages_by_hour.agg(*[metric.alias(name) for name, metric in metrics.items()]),
        process_batch,
    )


def _aggregate_observations(sightings: DataFrame, *apart_by: str) -> DataFrame:
    count_aggs = [
        F.sum(name).alias(name)
        for name in ("sighting_count", "run_count")
        if name in sightings.columns
    ]
    timestamp_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    return sightings.groupBy("news_id", "published_day", *apart_by).agg(
        *timestamp_aggs, *count_aggs
    )


def stream_article_sightings(feed: Feed, table_path: str) -> StreamingQuery:
    """Maintain a table of when, how often and in how many runs each article was returned by a search.

    The table is partitioned by ``published_day``, which is part of the article key, so a micro-batch rewrites
    only the partitions containing its articles. New ``(run_id, news_id)`` pairs are appended to the ``runs``
    table under ``table_path``, and lookups in it are limited to the micro-batch's run ID range.
    """
    observations = flatten_articles(
        feed.read(RESPONSE_PAGES).dropDuplicates(PAGE_KEY)
    ).select(
        key_day().alias("published_day"),
        news_id().alias("news_id"),
        "run_id",
        col("fetched_at").alias("first_seen"),
        col("fetched_at").alias("last_seen"),
        lit(1).alias("sighting_count"),
    )
    join_keys = ["run_id", "news_id"]

    def process_batch(batch: MicroBatch) -> None:
        runs_table = VersionedTable(feed.spark, f"{table_path}/runs")
        observations_table = VersionedTable(feed.spark, table_path)
        # The runs table is committed last, so until then it reflects the state before this micro-batch.
        if not batch.is_new_to(runs_table):
            return
        updates, run_id_bounds = materialize_with_metrics(
            _aggregate_observations(batch.rows, "run_id"),
            low=F.min("run_id"),
            high=F.max("run_id"),
        )
        existing_pairs = (
            runs_table.read()
            if runs_table.current
            else updates.select(*join_keys).limit(0)
        )
        existing_pairs = existing_pairs.filter(
            col("run_id").between(run_id_bounds["low"], run_id_bounds["high"])
        ).withColumn("run_count", lit(0))
        updates_with_run_count = updates.join(
            shuffled(existing_pairs), join_keys, "left"
        ).fillna(1, "run_count")
        if batch.is_new_to(observations_table):
            partition_spec = PartitionSpec(col("published_day"))
            observations_table.upsert(
                _aggregate_observations(updates_with_run_count),
                partition_spec,
                _aggregate_observations,
                **batch.notes,
            )
        runs_table.append(
            updates_with_run_count.filter(col("run_count") == 1).select(*join_keys),
            **batch.notes,
        )
        runs_table.compact(MAX_SMALL_FOLDERS)

    return feed.start_stateful(observations, process_batch)
