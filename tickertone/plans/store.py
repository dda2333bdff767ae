"""Queries that build, update, validate, import and export the news store."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    trunc,
    when,
)

from tickertone.functions.scores import nan_to_null
from tickertone.functions.times import parse_timestamp
from tickertone.jobs import interchange, maintenance, update
from tickertone.operators import dedup, merge, responses, sentiment
from tickertone.operators.columns import with_missing_columns
from tickertone.plans import SEARCH_PERIOD
from tickertone.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    stage,
)
from tickertone.sources.schemas import (
    ARTICLE_COLUMNS,
    KEY_COLUMNS,
    SENTIMENT_TYPES,
    STORE_TYPES,
)
from tickertone.sources.store import NewsStore, adopt_store, read_store
from tickertone.sources.tables import Tables

STORED_COLUMNS = (*ARTICLE_COLUMNS, *KEY_COLUMNS, *SENTIMENT_TYPES)

_APPEND_COUNT = 20


def create_working_store(tables: Tables) -> str:
    """Create a scratch store initialised from the ``news_store`` input table and return its path."""
    store_path = scratch_path(tables.spark, "store")
    adopt_store(tables.spark, tables.path("news_store"), store_path)
    return store_path


def with_origin(store: DataFrame, origin_column: str) -> DataFrame:
    """Select the stored columns and the lineage ID in ``origin_column``, which is null for pre-existing rows."""
    return with_missing_columns(store, {origin_column: "bigint"}).select(
        *STORED_COLUMNS, origin_column
    )


def update_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed search runs into the store and return the updated store."""
    tables = Tables(spark, data_dir)
    result = update.update_store(
        spark,
        tables.path("response_pages"),
        create_working_store(tables),
        tables.lexicon(),
        "parquet",
    )
    return with_origin(result.store, "run_id")


def create_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an initial store from only the landed search runs."""
    tables = Tables(spark, data_dir)
    store_path = scratch_path(spark, "store")
    result = update.update_store(
        spark, tables.path("response_pages"), store_path, tables.lexicon(), "parquet"
    )
    return with_origin(result.store, "run_id")


def update_store_from_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corpus articles for the watchlist tickers into the store and return the updated store."""
    tables = Tables(spark, data_dir)
    result = update.update_store_from_corpus(
        tables.corpus(),
        tables.watchlist(),
        tables.companies(),
        create_working_store(tables),
        tables.lexicon(),
        SEARCH_PERIOD,
    )
    return with_origin(result.store, "article_id")


def maintain_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill keys, deduplicate and score the store without ingesting new articles."""
    tables = Tables(spark, data_dir)
    store = maintenance.maintain_store(
        spark, create_working_store(tables), tables.lexicon()
    )
    return store.read().select("ingest_seq", *STORED_COLUMNS)


def backfill_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store from the entire English corpus, without the limits of a search run."""
    tables = Tables(spark, data_dir)
    backfilled = update.backfill_history(
        tables.corpus(),
        tables.aliases(),
        scratch_path(spark, "store"),
        tables.lexicon(),
    )
    month = trunc(parse_timestamp("published_at").cast("date"), "month").alias(
        "published_month"
    )
    return backfilled.select(
        "ticker", "article_id", *KEY_COLUMNS, month, *SENTIMENT_TYPES
    )


def rescore_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the store with the current lexicon and return the rows whose label changed."""
    tables = Tables(spark, data_dir)
    return maintenance.rescore_store(
        spark, create_working_store(tables), tables.lexicon()
    )


def validate_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the store and return one row per validation error in the quarantined records."""
    result = maintenance.validate_store(
        Tables(spark, data_dir).store(), scratch_path(spark, "validation")
    )
    return result.quarantine.select(
        "ingest_seq", explode("problems").alias("problem"), "ticker"
    )


def fill_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing sentiment and return every stored row's score and label."""
    tables = Tables(spark, data_dir)
    flagged = tables.store().withColumn("was_missing", nan_to_null().isNull())
    filled = sentiment.fill_sentiment(flagged, tables.lexicon())
    return filled.select("ingest_seq", "ticker", *SENTIMENT_TYPES, "was_missing")


def backfill_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both keys for every stored row and flag rows whose ``news_id`` was replaced."""
    keyed = dedup.backfill_keys(
        Tables(spark, data_dir).store().withColumn("stored_id", col("news_id"))
    )
    is_replaced = ~col("news_id").eqNullSafe(col("stored_id"))
    return keyed.select("ingest_seq", *KEY_COLUMNS, is_replaced.alias("replaced"))


def dedup_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether deduplication keeps each stored row and, if not, which row it duplicates."""
    return dedup.explain_dedup(dedup.backfill_keys(Tables(spark, data_dir).store()))


def new_articles_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an update by returning the fetched articles whose ``news_id`` is not in the store."""
    tables = Tables(spark, data_dir)
    new_articles = merge.filter_new_articles(
        responses.fetched_batches(tables.pages()), dedup.backfill_keys(tables.store())
    )
    return new_articles.select(
        *responses.SEARCH_KEY,
        "pos",
        "ticker",
        "title",
        "url",
        "published_at",
        "news_id",
    )


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an update on the key columns and return its audit table, without writing to the store."""
    tables = Tables(spark, data_dir)
    keys = dedup.deduplicate(dedup.backfill_keys(tables.store())).select(*KEY_COLUMNS)
    stored_keys, metrics = materialize_with_metrics(keys, rows=count("*"))
    parsed = responses.ParsedRuns.of(tables.pages())
    batch = stage(
        parsed.batch.select("run_id", *responses.FETCH_ORDER, "ticker", *KEY_COLUMNS)
    )
    ledger_rows = merge.build_ledger_rows(
        parsed.entries, merge.merge_runs(stored_keys, batch, responses.FETCH_ORDER)
    )
    return merge.ingest_stats(
        materialize(merge.aggregate_run_counts(ledger_rows)), metrics["rows"]
    )


def audit_update_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an update and return its ledger of retrieved, existing, duplicate and added articles per run and ticker."""
    tables = Tables(spark, data_dir)
    store_path = create_working_store(tables)
    update.update_store(
        spark, tables.path("response_pages"), store_path, tables.lexicon(), "parquet"
    )
    return update.read_ledger(spark, store_path)


def compact_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill keys, build a store from twenty appends, then compact it and remove superseded versions."""
    news = dedup.backfill_keys(Tables(spark, data_dir).store()).withColumn(
        "sentiment_score", nan_to_null()
    )
    store = NewsStore(spark, scratch_path(spark, "store"))
    seq = col("ingest_seq")
    percentiles = [batch_idx / _APPEND_COUNT for batch_idx in range(1, _APPEND_COUNT)]
    boundaries = news.agg(percentile_approx(seq, percentiles)).first()[0] or []
    for low, high in pairwise([None, *boundaries, None]):
        in_batch = coalesce(seq > low, lit(True)) & coalesce(seq <= high, lit(True))
        store.append(news.filter(in_batch).select(*STORE_TYPES))
    maintenance.compact_location(spark, store.table.path, keep_versions=1)
    return read_store(spark, store.table.path)


def import_csv_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the records from all CSV stores into one typed table."""
    return interchange.import_csv_stores(
        Tables(spark, data_dir).csv_exports(), scratch_path(spark, "import")
    )


def export_store_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to CSV and read it back."""
    export_path = scratch_path(spark, "export")
    columns = ["ingest_seq", *ARTICLE_COLUMNS, "news_id", *SENTIMENT_TYPES]
    interchange.export_csv(
        Tables(spark, data_dir).store().select(*columns), export_path
    )
    return interchange.read_export(spark, export_path)


def consolidate_csv_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all CSV stores into the store and return each row with its original position in the store or a file."""
    tables = Tables(spark, data_dir)
    merged = interchange.consolidate_csv_stores(
        tables.csv_exports(), create_working_store(tables)
    )
    original_seq = when(col("file_id").isNull(), col("ingest_seq")).alias("ingest_seq")
    return merged.select(*STORED_COLUMNS, "notes", original_seq, "file_id", "record_no")
