"""Maintenance jobs for an existing store: cleanup, compaction, rescoring and validation."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size

from tickertone.functions.keys import packed_key
from tickertone.functions.scores import nan_to_null
from tickertone.operators.columns import with_missing_columns
from tickertone.operators.dedup import backfill_keys, deduplicate
from tickertone.operators.scaling import broadcast_if_small, shuffled
from tickertone.operators.sentiment import Lexicon, fill_sentiment, with_sentiment
from tickertone.operators.validation import with_validation_errors
from tickertone.sources.files import StorageUsage
from tickertone.sources.schemas import KEY_COLUMNS, SENTIMENT_TYPES
from tickertone.sources.store import NewsStore
from tickertone.sources.versions import VersionedFolder, VersionedTable

logger = logging.getLogger(__name__)


def maintained(news_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Backfill both keys, deduplicate the rows and fill in missing scores.

    Deduplication runs on the key columns only, and only the retained rows are scored.
    """
    keyed_df = backfill_keys(news_df)
    retained_ids_df = shuffled(
        deduplicate(
            keyed_df.select("ingest_seq", *map(packed_key, KEY_COLUMNS))
        ).select("ingest_seq")
    )
    duplicate_ids_df = broadcast_if_small(
        news_df.select("ingest_seq")
        .join(retained_ids_df, "ingest_seq", "left_anti")
        .toDF("_loser")
    )
    return fill_sentiment(
        keyed_df.join(
            duplicate_ids_df, col("ingest_seq") == col("_loser"), "left_anti"
        ),
        lexicon,
    )


def maintain_store(spark: SparkSession, store_path: str, lexicon: Lexicon) -> NewsStore:
    """Apply :func:`maintained` to the store and publish a new version, which also compacts its files."""
    store = NewsStore(spark, store_path)
    store.replace(maintained(store.read(), lexicon), maintained=True, fitted=True)
    return store


@dataclass(frozen=True)
class CompactionResult:
    """Storage usage ``before`` and ``after`` compaction, ``rewritten`` partitions and remaining ``obsolete`` folders."""

    before: StorageUsage
    after: StorageUsage
    rewritten: list[str]
    obsolete: list[str]


def compact_location(
    spark: SparkSession, location: str, keep_versions: int | None = None
) -> CompactionResult:
    """Compact small files in a store or other table without changing any rows.

    If ``keep_versions`` is set, also delete data not referenced by the latest ``keep_versions`` versions. This cleanup
    applies to reports and CSV exports too. Only data written by this process is deleted; the rest is reported as
    obsolete for its owner to delete.
    """
    table = VersionedTable(spark, location)
    is_table = "parts" in table.require().manifest
    usage_before = table.files.usage(table.path)
    rewritten_partitions = table.compact() if is_table else []
    if keep_versions is not None:
        table.reclaim(keep_versions)
    result = CompactionResult(
        usage_before,
        table.files.usage(table.path),
        rewritten_partitions,
        table.obsolete_folders(keep_versions or 1),
    )
    logger.info(
        "%s: %d files of %d bytes before, %d files of %d bytes after",
        location,
        *result.before,
        *result.after,
    )
    return result


def rescore_store(spark: SparkSession, store_path: str, lexicon: Lexicon) -> DataFrame:
    """Rescore every row, publish a new store version, and return the rows whose label changed."""
    store = NewsStore(spark, store_path)
    original_df = with_missing_columns(store.read(), SENTIMENT_TYPES)
    store.replace(
        with_sentiment(original_df, lexicon, ["ingest_seq"]), store.is_maintained
    )
    old_df = original_df.withColumns(
        {"old_score": nan_to_null(), "old_label": col("sentiment_label")}
    )
    new_df = (
        store.read()
        .select("ingest_seq", *SENTIMENT_TYPES)
        .toDF("ingest_seq", "new_score", "new_label")
    )
    changed_df = old_df.join(new_df, "ingest_seq").filter(
        ~col("old_label").eqNullSafe(col("new_label"))
    )
    return changed_df.select(
        "ingest_seq", "ticker", "old_score", "new_score", "old_label", "new_label"
    )


@dataclass(frozen=True)
class ValidationResult:
    """The valid and quarantined datasets written by validation. Quarantined rows include a ``problems`` column."""

    sound: DataFrame
    quarantine: DataFrame

    def problem_counts(self) -> DataFrame:
        """Count quarantined rows per validation error."""
        return (
            self.quarantine.select(explode("problems").alias("problem"))
            .groupBy("problem")
            .count()
        )


def validate_store(news_df: DataFrame, output_path: str) -> ValidationResult:
    """Publish valid rows unchanged and invalid rows with their validation errors, in a single version."""
    validated_df = with_validation_errors(news_df)
    is_valid = size("problems") == 0
    datasets = {
        "sound": validated_df.filter(is_valid).drop("problems"),
        "quarantine": validated_df.filter(~is_valid),
    }
    with VersionedFolder(news_df.sparkSession, output_path).publishing() as new_version:
        for name, df in datasets.items():
            df.write.parquet(f"{new_version.path}/{name}")
    reader = news_df.sparkSession.read
    return ValidationResult(
        *[
            reader.schema(df.schema).parquet(f"{new_version.path}/{name}")
            for name, df in datasets.items()
        ]
    )
