"""Insert-only merge of fetched runs into the store.

Runs are applied sequentially: an article is inserted unless its ``news_id`` or ``article_key`` already exists
at that point, and a rejected article reserves neither key. Instead of launching one job per run, the merge
resolves all runs together using only their keys, and reads the article text only to select the inserted rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tickertone.functions.keys import packed_key
from tickertone.functions.scores import nan_to_null, mean_score
from tickertone.operators.columns import union_batches
from tickertone.operators.scaling import (
    JoinStrategy,
    choose_join_strategy,
    fits_broadcast,
    shuffled,
    with_running_total,
)
from tickertone.scratch import materialize, materialize_with_metrics
from tickertone.sources.schemas import KEY_COLUMNS

# Conservative size estimate for one 64-digit key in a broadcast table.
_KEY_BYTES = 128


@dataclass(frozen=True)
class MergeResult:
    """Result of a merge. ``added`` holds the batch rows to insert into the store.

    ``fates`` holds every batch row with its merge status in ``fate``: ``known`` if its ``news_id`` was stored
    before its run, ``added`` if the row is inserted, and ``copy`` otherwise. ``lookup`` is the join strategy
    for tables of the batch's keys.
    """

    added: DataFrame
    added_count: int
    fates: DataFrame
    lookup: JoinStrategy

    @property
    def counts(self) -> DataFrame:
        """Fetched, new (not ``known``) and added row counts for each run that has articles."""
        return self.fates.groupBy("run_id").agg(
            count("*").alias("fetched_count"),
            count_if(col("fate") != "known").alias("new_count"),
            count_if(col("fate") == "added").alias("added_count"),
        )


def filter_new_articles(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the batch rows whose ``news_id`` is not in the store. The store may contain duplicates."""
    return batch.join(
        shuffled(stored.select("news_id").distinct()), "news_id", "left_anti"
    )


def _resolve_key_conflicts(
    candidates: DataFrame, join_strategy: JoinStrategy
) -> tuple[DataFrame, int]:
    """Return the candidates whose keys would both be unused if inserted in ``turn`` order, and their count.

    The earliest candidate for an ``article_key`` is accepted if it is also the earliest for its ``news_id``.
    Otherwise that key is deferred to the next iteration. Each iteration resolves at least the earliest
    unresolved run, and in practice nearly all candidates.
    """
    # A news_id has at most one candidate per run.
    is_first_for_id = col("turn") == F.min("turn").over(Window.partitionBy("news_id"))
    accepted_dfs = []
    accepted_count = 0
    unresolved = candidates
    while True:
        by_article_key = unresolved.withColumn("wins", is_first_for_id).groupBy(
            "article_key"
        )
        earliest, metrics = materialize_with_metrics(
            by_article_key.agg(
                F.min(struct("turn", "news_id", "wins")).alias("claim")
            ).select("article_key", "claim.*"),
            won=count_if("wins"),
            waiting=count_if(~col("wins")),
        )
        accepted_dfs.append(earliest.filter("wins").select("news_id", "turn"))
        accepted_count += metrics["won"]
        if not metrics["waiting"]:
            return union_batches(*accepted_dfs), accepted_count
        deferred_keys = choose_join_strategy(
            fits_broadcast(metrics["waiting"] * _KEY_BYTES)
        )(earliest.filter(~col("wins")))
        deferred = candidates.join(deferred_keys, "article_key", "left_semi")
        unresolved = deferred.join(
            join_strategy(union_batches(*accepted_dfs)), "news_id", "left_anti"
        )


def merge_runs(
    stored: DataFrame,
    batch: DataFrame,
    order: Sequence[str],
    batch_row_count: int | None = None,
) -> MergeResult:
    """Determine which rows of ``batch`` to insert, given the existing keys in ``stored``.

    Runs are applied in ``run_id`` order, and the ``order`` columns must order the rows of each run without ties.
    ``batch`` is scanned several times, mostly for a few columns, so it should be a staged table.
    Pass ``batch_row_count`` if known to avoid a count.
    """
    is_small_batch = fits_broadcast(
        (batch.count() if batch_row_count is None else batch_row_count) * _KEY_BYTES
    )
    join_strategy = choose_join_strategy(is_small_batch)
    batch_keys = batch.select("run_id", *order, *map(packed_key, KEY_COLUMNS))

    def get_existing_keys(key: str) -> DataFrame:
        """Return the distinct stored values of ``key``, prefiltered for a small batch to avoid shuffling the store."""
        existing = (
            stored.join(join_strategy(batch.select(key)), key, "left_semi")
            if is_small_batch
            else stored
        )
        return join_strategy(
            existing.select(packed_key(key)).distinct().withColumn("taken", lit(True))
        )

    first_row = F.min(
        struct(struct("run_id", *order).alias("turn"), "article_key")
    ).alias("first")
    # Join before grouping so the aggregation can reuse the join's shuffle.
    flagged = batch_keys.join(get_existing_keys("news_id"), "news_id", "left")
    candidates = materialize(
        flagged.groupBy("run_id", "news_id", "taken")
        .agg(first_row)
        .select("news_id", "first.*", "taken")
    )
    new_candidates = candidates.filter(col("taken").isNull()).drop("taken")
    accepted, accepted_count = _resolve_key_conflicts(
        materialize(
            new_candidates.join(
                get_existing_keys("article_key"), "article_key", "left_anti"
            )
        ),
        join_strategy,
    )

    existing_ids = candidates.filter("taken").select("news_id", "taken").distinct()
    id_lookup = union_batches(
        existing_ids.toDF("_id", "_taken"), accepted.toDF("_id", "_entry")
    )
    merge_status = (
        when(col("_taken") | (col("_entry.run_id") < col("run_id")), "known")
        .when(col("_entry") == struct("run_id", *order), "added")
        .otherwise("copy")
    )
    joined = batch.withColumn("_id", packed_key("news_id")).join(
        join_strategy(id_lookup), "_id", "left"
    )
    classified = joined.select(*batch.columns, merge_status.alias("fate"))
    added = batch.join(
        join_strategy(accepted.select("turn.*")), ["run_id", *order], "left_semi"
    )
    return MergeResult(added, accepted_count, classified, join_strategy)


def build_ledger_rows(
    entries: DataFrame, merge_result: MergeResult, scored: DataFrame | None = None
) -> DataFrame:
    """Build one row per run and watchlist entry with its ``outcome``, retrieved count and counts by merge status.

    If ``scored`` (the added rows with their scores) is given, also include the mean sentiment score.
    """
    group_keys = ["run_id", "ticker_ord", "ticker"]
    input_dfs = [
        entries.select(*group_keys, "outcome"),
        merge_result.fates.select(*group_keys, "fate"),
    ]
    aggregations = [
        F.max("outcome").alias("outcome"),
        count("fate").alias("retrieved_count"),
    ]
    aggregations += [
        count_if(col("fate") == status).alias(f"{status}_count")
        for status in ("known", "copy", "added")
    ]
    if scored is not None:
        input_dfs.append(scored.select(*group_keys, "sentiment_score"))
        aggregations.append(mean_score(nan_to_null()).alias("added_avg_sentiment"))
    return union_batches(*input_dfs).groupBy(*group_keys).agg(*aggregations)


def aggregate_run_counts(tickers: DataFrame) -> DataFrame:
    """Aggregate :func:`build_ledger_rows` output by run. A row is new if its ``news_id`` was unknown before the run."""
    failure_outcome = F.max(
        when(col("outcome").isin("failed", "rate_limited"), col("outcome"))
    )
    return tickers.groupBy("run_id").agg(
        coalesce(failure_outcome, lit("complete")).alias("run_outcome"),
        F.sum("retrieved_count").alias("fetched_count"),
        F.sum(col("copy_count") + col("added_count")).alias("new_count"),
        F.sum("added_count").alias("added_count"),
    )


def ingest_stats(run_counts: DataFrame, stored_count: int) -> DataFrame:
    """Build the audit table from :func:`aggregate_run_counts` output.

    Each row has a run's outcome and its existing, fetched, new and final row counts.
    """
    final_count = col("added_so_far") + stored_count
    return with_running_total(
        run_counts, ["run_id"], "added_count", "added_so_far"
    ).select(
        "run_id",
        col("run_outcome").alias("outcome"),
        (final_count - col("added_count")).alias("existing_count"),
        "fetched_count",
        "new_count",
        final_count.alias("final_count"),
    )
