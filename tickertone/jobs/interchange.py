"""CSV import and export jobs for the news store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.scores import nan_to_null
from tickertone.functions.times import current_timestamp_literal
from tickertone.operators.columns import union_batches
from tickertone.operators.dedup import backfill_keys, deduplicate
from tickertone.operators.scaling import number_rows
from tickertone.scratch import stage
from tickertone.sources.csv_files import parse_csv_texts, read_csv, write_csv
from tickertone.sources.store import NewsStore
from tickertone.sources.versions import VersionedFolder, VersionedTable


def export_csv(news_df: DataFrame, export_path: str) -> str:
    """Publish the rows as CSV, replacing any previous export, and return the output folder."""
    with VersionedFolder(news_df.sparkSession, export_path).publishing() as new_version:
        write_csv(news_df, new_version.path)
    return new_version.path


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the current export, preserving string values exactly as written."""
    return read_csv(spark, VersionedFolder(spark, export_path).require().path)


def import_csv_stores(files_df: DataFrame, table_path: str) -> DataFrame:
    """Parse whole CSV files, publish their records as one typed table, and return it."""
    table = VersionedTable(files_df.sparkSession, table_path)
    table.replace(parse_csv_texts(files_df))
    return table.read()


def consolidate_csv_stores(files_df: DataFrame, store_path: str) -> DataFrame:
    """Merge whole CSV files into the store and return it.

    Deduplication prefers existing rows, then earlier files and records. Imported rows keep their ``file_id`` and
    ``record_no``. Scoring is deferred to the next update.
    """
    store = NewsStore(files_df.sparkSession, store_path)
    _, next_seq = store.extent()
    records_df = stage(parse_csv_texts(files_df)).withColumn(
        "stored_at", current_timestamp_literal()
    )
    imported_df = number_rows(
        records_df, ["file_id", "record_no"], "ingest_seq", next_seq
    )
    merged_df = deduplicate(
        union_batches(
            backfill_keys(store.read(must_exist=False)), backfill_keys(imported_df)
        )
    )
    store.replace(
        merged_df.withColumn("sentiment_score", nan_to_null()), maintained=False
    )
    return store.read()
