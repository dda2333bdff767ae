"""Report job that writes a summary, the full news listing and one extract per ticker."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from tickertone.concurrency import run_concurrently
from tickertone.jobs.update import UpdateResult, update_store
from tickertone.operators.columns import union_batches, with_missing_columns
from tickertone.operators.listing import (
    all_news_listing,
    extract_folder_name,
    ticker_extracts,
)
from tickertone.operators.scaling import broadcast_if_small
from tickertone.operators.sentiment import Lexicon
from tickertone.operators.summary import ticker_summary
from tickertone.sources import csv_files
from tickertone.sources.files import PARQUET_CODEC
from tickertone.sources.store import read_store
from tickertone.sources.versions import PartitionSpec, VersionedFolder, VersionedTable

logger = logging.getLogger(__name__)

SUMMARY = "Summary"
ALL_NEWS = "All_News"
BY_TICKER = "By_Ticker"

_FORMAT_OPTIONS = {
    "parquet": {"compression": PARQUET_CODEC},
    "csv": {**csv_files.WRITE_OPTIONS, "multiLine": "true"},
}
_INVENTORY_SCHEMA = (
    "dataset string, ticker string, row_count bigint, oldest timestamp_ntz, newest timestamp_ntz, "
    "green_count bigint, red_count bigint"
)


def _ticker_partitioning() -> PartitionSpec:
    return PartitionSpec(extract_folder_name(), in_order=True)


def export_report(
    spark: SparkSession,
    store_path: str,
    report_path: str,
    include_all: bool = True,
    file_format: str = "parquet",
) -> str | None:
    """Generate a report from the store at ``store_path``, which must exist. See :func:`write_report`."""
    return write_report(
        read_store(spark, store_path), report_path, include_all, file_format
    )


def write_report(
    news_df: DataFrame,
    report_path: str,
    include_all: bool = True,
    file_format: str = "parquet",
) -> str | None:
    """Publish the three datasets as one version, replacing any previous report, and return the output folder.

    Nothing is written for an empty store. A dataset is skipped if its required columns are missing. The news
    is sorted once for both listings, and reading a dataset's files in filename order preserves the sort order.
    """
    options = _FORMAT_OPTIONS[file_format]
    if news_df.isEmpty():
        logger.warning("The store is empty; no report was written to %s", report_path)
        return None

    spark, schemas = news_df.sparkSession, {}

    def write_dataset(name: str, df: DataFrame) -> None:
        if name == BY_TICKER:
            _ticker_partitioning().write(
                df.filter(col("ticker").isNotNull()),
                f"{new_version.path}/{name}",
                file_format,
                **options,
            )
        else:
            df.write.save(f"{new_version.path}/{name}", file_format, **options)
        schemas[name] = df.schema.jsonValue()

    def write_summary() -> None:
        if {"ticker", "published_at", "sentiment_score"} <= set(news_df.columns):
            write_dataset(SUMMARY, ticker_summary(news_df))

    def write_listings() -> None:
        listing_df = all_news_listing(news_df)
        enabled = {BY_TICKER: "ticker" in news_df.columns, ALL_NEWS: include_all}
        run_concurrently(
            spark,
            *[
                partial(write_dataset, name, listing_df)
                for name in enabled
                if enabled[name]
            ],
        )

    with VersionedFolder(spark, report_path).publishing() as new_version:
        run_concurrently(spark, write_summary, write_listings)
        datasets = {
            name: schemas[name]
            for name in (SUMMARY, ALL_NEWS, BY_TICKER)
            if name in schemas
        }
        new_version.manifest.update(format=file_format, datasets=datasets)
    logger.info("Wrote %s to %s", ", ".join(datasets), new_version.path)
    return new_version.path


def read_report(spark: SparkSession, report_path: str, dataset: str) -> DataFrame:
    """Read one dataset from the current report."""
    report = VersionedFolder(spark, report_path).require()
    file_format = report.manifest["format"]
    schema = StructType.fromJson(report.manifest["datasets"][dataset])
    reader = spark.read.options(
        recursiveFileLookup="true", **_FORMAT_OPTIONS[file_format]
    )
    return reader.load(f"{report.path}/{dataset}", file_format, schema)


def report_inventory(spark: SparkSession, report_path: str) -> DataFrame:
    """Return the row count, time range and highlight counts for each dataset and extract in the current report."""
    report = VersionedFolder(spark, report_path).current
    inventory_dfs = [spark.createDataFrame([], _INVENTORY_SCHEMA).limit(0)]
    for name in report.manifest["datasets"] if report else ():
        df = read_report(spark, report_path, name)
        agg_exprs = [count("*").alias("row_count")]
        if name != SUMMARY:
            df = with_missing_columns(
                df, {"published_time": "timestamp_ntz", "highlight": "string"}
            )
            agg_exprs += [
                F.min("published_time").alias("oldest"),
                F.max("published_time").alias("newest"),
            ]
            agg_exprs += [
                count_if(col("highlight") == color).alias(f"{color}_count")
                for color in ("green", "red")
            ]
        grouped = df.groupBy("ticker") if name == BY_TICKER else df.groupBy()
        inventory_dfs.append(grouped.agg(*agg_exprs).withColumn("dataset", lit(name)))
    return union_batches(*inventory_dfs)


def update_and_report(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    report_path: str,
    lexicon: Lexicon,
    landing_format: str = "json",
    max_pages: int = 1,
    include_all: bool = True,
    file_format: str = "parquet",
) -> UpdateResult:
    """Run the update, then generate a report from the saved store if it exists."""
    result = update_store(
        spark, landing_path, store_path, lexicon, landing_format, max_pages
    )
    write_report(
        read_store(spark, store_path, must_exist=False),
        report_path,
        include_all,
        file_format,
    )
    return result


def write_extracts(news_df: DataFrame, extracts_path: str) -> VersionedTable:
    """Publish a table partitioned by ticker and sorted newest first. Use :func:`refresh_extracts` to update it."""
    extracts_table = VersionedTable(news_df.sparkSession, extracts_path)
    extracts_table.replace(ticker_extracts(news_df), _ticker_partitioning())
    return extracts_table


def refresh_extracts(
    news_df: DataFrame, added_df: DataFrame, extracts_path: str
) -> VersionedTable:
    """Rebuild only the partitions for tickers in ``added_df``, using the store rows in ``news_df``."""
    tickers_df = broadcast_if_small(added_df.select("ticker").distinct())
    extracts_table = VersionedTable(news_df.sparkSession, extracts_path)
    extracts_table.replace_parts(
        ticker_extracts(news_df.join(tickers_df, "ticker", "left_semi")),
        _ticker_partitioning(),
    )
    return extracts_table
