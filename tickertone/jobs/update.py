"""The update job: merge fetched articles into the store, score them and save.

A store is rewritten only on the first update, to convert it to the maintained layout. Later updates are
incremental: they read the runs not yet in the store's ledger and the dedup keys for the fetched months, then
append the new rows. Rows and ledger are committed atomically, so an interrupted job is safe to rerun. Each run
is applied only once, so it must have fully landed before the update starts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    lit,
    size,
    when,
    zeroifnull,
)

from tickertone.concurrency import run_concurrently
from tickertone.functions.keys import key_month
from tickertone.functions.times import current_timestamp_literal
from tickertone.jobs.maintenance import maintain_store
from tickertone.operators.aliases import company_aliases, watched_tickers
from tickertone.operators.columns import order_columns, with_missing_columns
from tickertone.operators.dedup import dedup_by_url, deduplicate, with_keys
from tickertone.operators.matching import match_aliases
from tickertone.operators.merge import (
    MergeResult,
    ingest_stats,
    build_ledger_rows,
    merge_runs,
    aggregate_run_counts,
)
from tickertone.operators.responses import FETCH_ORDER, ParsedRuns
from tickertone.operators.scaling import (
    broadcast_if_small,
    choose_join_strategy,
    fits_broadcast,
    number_rows,
    semi_join_by_id,
)
from tickertone.operators.search import (
    SearchPeriod,
    filter_by_language,
    news_for_tickers,
    with_article_fields,
)
from tickertone.operators.sentiment import Lexicon, score_sentiment
from tickertone.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_staged,
    stage,
)
from tickertone.sources.schemas import (
    KEY_COLUMNS,
    INGEST_AUDIT,
    SENTIMENT_TYPES,
    STORE_TYPES,
)
from tickertone.sources.store import NewsStore, empty_store
from tickertone.sources.tables import read_pages
from tickertone.sources.versions import MIN_ROWS_PER_FILE

logger = logging.getLogger(__name__)

# Conservative per-row size estimates for broadcast tables: a run ID, and a sequence number with its score.
_ID_BYTES = 32
_SCORE_BYTES = 128


@dataclass(frozen=True)
class UpdateResult:
    """Result of an update: the ``saved`` store, the ledger rows per run and ticker (``tickers``), and totals."""

    saved: NewsStore
    tickers: DataFrame
    existing_count: int
    final_count: int
    fetched_count: int
    new_count: int
    failed_runs: int
    first_failed_run: int | None
    rate_limited_runs: int

    @property
    def store(self) -> DataFrame:
        """Read all saved rows. This lists the files of every month partition, which the update itself avoids."""
        return self.saved.read(must_exist=False)

    def audit(self) -> DataFrame:
        """Return each run's outcome and the store's row count before and after it."""
        return ingest_stats(aggregate_run_counts(self.tickers), self.existing_count)


@dataclass(frozen=True)
class _FetchedBatch:
    """Fetched runs: their watchlist ``entries``, a ``batch`` with dedup keys, and its sort ``order`` within a run.

    The batch may omit the article text; ``whole_rows`` returns the full rows for the articles a merge adds.
    """

    entries: DataFrame
    batch: DataFrame
    order: Sequence[str]
    whole_rows: Callable[[MergeResult], DataFrame]


def update_store(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    lexicon: Lexicon,
    landing_format: str = "json",
    max_pages: int = 1,
) -> UpdateResult:
    """Merge every search run landed at ``landing_path`` into the store, creating the store if needed."""
    return apply_runs(
        read_pages(spark, landing_path, landing_format), store_path, lexicon, max_pages
    )


def read_ledger(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the outcome and the retrieved, already stored, duplicate and added counts per applied run and ticker."""
    ledger = NewsStore(spark, store_path).ledger()
    return (
        spark.createDataFrame([], INGEST_AUDIT).limit(0) if ledger is None else ledger
    )


def _filter_unapplied_runs(pages: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return the pages of runs not yet in the ledger, using the lowest pending run ID to prune the scan."""
    if ledger is None:
        return pages
    pending_runs = (
        pages.select("run_id")
        .distinct()
        .join(ledger.select("run_id").distinct(), "run_id", "left_anti")
    )
    pending_runs, metrics = materialize_with_metrics(
        pending_runs, first=F.min("run_id"), runs=count("*")
    )
    join_hint = choose_join_strategy(fits_broadcast(metrics["runs"] * _ID_BYTES))
    return pages.filter(col("run_id") >= metrics["first"]).join(
        join_hint(pending_runs), "run_id", "left_semi"
    )


def apply_runs(
    pages: DataFrame, store_path: str, lexicon: Lexicon, max_pages: int = 1
) -> UpdateResult:
    """Merge the unapplied runs in ``pages``, which must be complete. Each added row records its ``run_id``."""
    spark = pages.sparkSession
    ledger = NewsStore(spark, store_path).ledger()

    def fetch() -> _FetchedBatch:
        parsed = ParsedRuns.of(_filter_unapplied_runs(pages, ledger), max_pages)
        keys = parsed.batch.select(
            "run_id", *FETCH_ORDER, "row_id", "ticker", "published_at", *KEY_COLUMNS
        )

        def get_full_rows(merge_result: MergeResult) -> DataFrame:
            return semi_join_by_id(parsed.articles, merge_result.added, "row_id").drop(
                "row_id"
            )

        return _FetchedBatch(parsed.entries, keys, FETCH_ORDER, get_full_rows)

    with releasing_staged(spark):
        return _merge_and_save(spark, fetch, store_path, lexicon, in_ledger=True)


def update_store_from_corpus(
    corpus: DataFrame,
    watchlist: DataFrame,
    companies: DataFrame,
    store_path: str,
    lexicon: Lexicon,
    period: SearchPeriod,
    max_pages: int = 1,
) -> UpdateResult:
    """Search the corpus for every watched ticker and merge the results into the store.

    The search is a single run whose ID is the period's end date. Each added row records its ``article_id``. The
    run is not recorded in the ledger, so it can be rerun after the corpus grows.
    """

    def fetch() -> _FetchedBatch:
        run_id = lit(int(f"{period.end:%Y%m%d}")).cast("bigint")
        entries = watched_tickers(watchlist).withColumns(
            {"run_id": run_id, "outcome": lit("fetched")}
        )
        search_results = news_for_tickers(
            corpus, company_aliases(watchlist, companies), period, max_pages=max_pages
        )
        batch = with_keys(search_results.join(entries.drop("outcome"), "ticker"))
        return _FetchedBatch(
            entries,
            batch,
            ["ticker_ord", "interval_idx", "newest_rank"],
            lambda result: result.added,
        )

    with releasing_staged(corpus.sparkSession):
        return _merge_and_save(
            corpus.sparkSession, fetch, store_path, lexicon, in_ledger=False
        )


def _merge_and_save(
    spark: SparkSession,
    fetch: Callable[[], _FetchedBatch],
    store_path: str,
    lexicon: Lexicon,
    in_ledger: bool,
) -> UpdateResult:
    """Stage the fetched batch concurrently with any required store maintenance, then append the new rows."""

    def stage_batch() -> tuple[_FetchedBatch, DataFrame, dict]:
        fetched = fetch()
        return fetched, *materialize_with_metrics(
            fetched.batch, stage, months=collect_set(key_month()), rows=count("*")
        )

    def open_store() -> NewsStore:
        store = NewsStore(spark, store_path)
        return (
            store if store.is_maintained else maintain_store(spark, store_path, lexicon)
        )

    (fetched, batch, metrics), store = run_concurrently(spark, stage_batch, open_store)
    existing_count, next_seq = store.extent()
    merge_result = merge_runs(
        store.keys_around(metrics["months"]), batch, fetched.order, metrics["rows"]
    )
    final_count = existing_count + merge_result.added_count
    new_rows = with_missing_columns(
        empty_store(spark), {"run_id": "bigint", "ticker_ord": "bigint"}
    )
    if merge_result.added_count:
        new_rows = _build_new_store_rows(fetched, merge_result, lexicon, next_seq)

    ledger_rows, totals = materialize_with_metrics(
        build_ledger_rows(fetched.entries, merge_result, new_rows),
        entries=count("*"),
        **_update_metric_aggregates(),
    )
    if totals.pop("entries") and (
        merge_result.added_count or (in_ledger and store.exists)
    ):
        output_rows = order_columns(new_rows.drop(*fetched.order), list(STORE_TYPES))
        extent = (final_count, next_seq + merge_result.added_count)
        store.append_merged(
            output_rows,
            extent,
            ledger_rows if in_ledger else None,
            fitted=merge_result.added_count >= MIN_ROWS_PER_FILE,
        )
    result = UpdateResult(store, ledger_rows, existing_count, final_count, **totals)
    _log_update(result, store_path)
    return result


def _build_new_store_rows(
    fetched: _FetchedBatch, merge_result: MergeResult, lexicon: Lexicon, next_seq: int
) -> DataFrame:
    """Build the rows to append. Only the scores are sorted to assign ``ingest_seq``; dedup keys are added last."""
    order_cols = ["run_id", *fetched.order]
    added = stage(fetched.whole_rows(merge_result).drop(*KEY_COLUMNS))
    scores = number_rows(
        score_sentiment(added, lexicon, order_cols), order_cols, "ingest_seq", next_seq
    )
    join_hint = choose_join_strategy(
        fits_broadcast(merge_result.added_count * _SCORE_BYTES)
    )
    scored = added.join(join_hint(scores), order_cols).select(
        *added.columns, "ingest_seq", *SENTIMENT_TYPES
    )
    return with_keys(scored).withColumn("stored_at", current_timestamp_literal())


def _update_metric_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that compute :class:`UpdateResult` metrics from ledger rows."""

    def run_ids_with_outcome(outcome: str) -> Column:
        return collect_set(when(col("outcome") == outcome, col("run_id")))

    return {
        "fetched_count": zeroifnull(F.sum("retrieved_count")),
        "new_count": zeroifnull(F.sum(col("copy_count") + col("added_count"))),
        "failed_runs": size(run_ids_with_outcome("failed")),
        "first_failed_run": array_min(run_ids_with_outcome("failed")),
        "rate_limited_runs": size(run_ids_with_outcome("rate_limited")),
    }


def _log_update(result: UpdateResult, store_path: str) -> None:
    counts = (
        result.existing_count,
        result.fetched_count,
        result.new_count,
        result.final_count,
    )
    logger.info(
        "%s: %d existing, %d fetched, %d new, %d final rows", store_path, *counts
    )
    if result.rate_limited_runs:
        logger.warning(
            "%d runs were rate-limited; only their earlier tickers count",
            result.rate_limited_runs,
        )
    if result.failed_runs:
        logger.warning(
            "%d runs failed and added nothing, first run %d",
            result.failed_runs,
            result.first_failed_run,
        )


def backfill_history(
    corpus: DataFrame, aliases: DataFrame, store_path: str, lexicon: Lexicon
) -> DataFrame:
    """Build a store partitioned by publication month from all English articles, with no age or count limit.

    Rows are deduplicated on the identifying fields before the text is joined, and each remaining article
    is scored once. The result overwrites any store at ``store_path``.
    """
    order_cols = ["article_id", "ticker"]
    english_articles = filter_by_language(corpus)
    matches = with_article_fields(
        match_aliases(english_articles, aliases), english_articles
    )
    deduplicated = deduplicate(
        with_keys(dedup_by_url(matches, ["ticker"], order_cols)), order_cols
    )
    keys = number_rows(
        materialize(deduplicated.select(*order_cols, *KEY_COLUMNS)),
        order_cols,
        "ingest_seq",
    )

    unique_articles = english_articles.join(
        broadcast_if_small(keys.select("article_id").distinct()),
        "article_id",
        "left_semi",
    )
    articles = unique_articles.withColumnRenamed("content", "content_snippet")
    scored_keys = keys.join(
        score_sentiment(articles, lexicon, ["article_id"]), "article_id"
    )
    store_rows = articles.join(scored_keys, "article_id").withColumn(
        "stored_at", current_timestamp_literal()
    )
    store = NewsStore(corpus.sparkSession, store_path)
    store.replace(
        store_rows.select(*STORE_TYPES, "article_id"),
        maintained=True,
        keep_ledger=False,
    )
    return store.read()
