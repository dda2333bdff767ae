"""The news store: one row per ticker and article, ordered by ``ingest_seq``.

Both article keys hash the publication time, so rows that share a key share a publication month. The store is
partitioned by that month, so an update scans only the months in its batch, regardless of history size.
Legacy keys from older releases may not map to a single month, so they are also indexed in a narrow side table.
A second side table, the ledger, records each applied search run and is committed atomically with that run's rows.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tickertone.functions.keys import article_key, key_month, news_id
from tickertone.functions.times import (
    format_year_month,
    current_timestamp_literal,
    parse_timestamp,
)
from tickertone.operators.dating import find_anchor, with_published_time
from tickertone.operators.scaling import number_in_file_order
from tickertone.sources import schemas
from tickertone.sources.csv_files import read_csv
from tickertone.sources.versions import (
    MAX_SMALL_FOLDERS,
    DEFAULT_PARTITION,
    PartitionSpec,
    VersionedTable,
)

_LEDGER, _OLD_KEYS = "ledger", "old_keys"


class StoreNotFoundError(FileNotFoundError):
    """Raised when no news store exists at the given path."""


def empty_store(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the news store schema."""
    return spark.createDataFrame([], schemas.NEWS_STORE).limit(0)


class NewsStore:
    """A writable news store, which may not exist yet. Import plain files with :func:`adopt_store` first."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)
        if not self.exists and self.table.holds_other_files():
            raise FileExistsError(
                f"{path} holds plain files; adopt them into a new store location first"
            )

    @property
    def exists(self) -> bool:
        return self.table.current is not None

    @property
    def is_maintained(self) -> bool:
        """Whether both keys are known to be populated and unique, and all text is known to be scored."""
        return self.table.notes.get("maintained", not self.exists)

    def read(self, must_exist: bool = True) -> DataFrame:
        """Read all rows. If the store is missing, raise, or return an empty DataFrame when ``must_exist`` is False."""
        if must_exist and not self.exists:
            raise StoreNotFoundError(f"No news store at {self.table.path}")
        return self.table.read() if self.exists else empty_store(self.table.spark)

    def read_around(self, months: Collection[str]) -> DataFrame:
        """Read the given month partitions and the default partition."""
        return (
            self.table.read([*months, DEFAULT_PARTITION])
            if self.exists
            else empty_store(self.table.spark)
        )

    def keys_around(self, months: Collection[str]) -> DataFrame:
        """Return all stored keys that could match an article from the given months. May contain duplicates."""
        keys_df = self.read_around(months).select(*schemas.KEY_COLUMNS)
        legacy_keys_df = self.table.read_side(_OLD_KEYS)
        return keys_df if legacy_keys_df is None else keys_df.union(legacy_keys_df)

    def read_recent(self, days: int) -> DataFrame:
        """Read the month partitions that overlap a lookback of ``days`` days from the latest article."""
        self.table.require()
        months = sorted(name for name in self.table.part_names if name[0].isdigit())
        anchor = find_anchor(with_published_time(self.read_around(months[-1:])))
        return self.read_around(
            [month for month in months if month >= anchor.first_date(days)[:7]]
        )

    def read_month(self, month: str) -> DataFrame:
        """Read the rows published in a ``yyyy-MM`` month. Pass ``undated`` for rows without a valid date."""
        return self.read_around([month]).filter(
            format_year_month(parse_timestamp("published_at")) == month
        )

    def ledger(self) -> DataFrame | None:
        """Return the audit records per applied search run and ticker, or None before the first run."""
        return self.table.read_side(_LEDGER)

    def extent(self) -> tuple[int, int]:
        """Return the row count and the next ``ingest_seq``."""
        if "extent" in self.table.notes:
            return tuple(self.table.notes["extent"])
        row_count, max_seq = (
            self.read(must_exist=False).agg(count("*"), F.max("ingest_seq")).first()
        )
        return row_count, (max_seq or 0) + 1

    def replace(
        self,
        rows: DataFrame,
        maintained: bool,
        keep_ledger: bool = True,
        fitted: bool = False,
    ) -> None:
        """Overwrite the store with ``rows``, partitioning by month if they are ``maintained``.

        Set ``fitted`` to avoid a shuffle when ``rows`` is cheap to rescan; see :meth:`PartitionSpec.fitted_to`.
        """
        retained_side_tables = [_LEDGER] if keep_ledger else []
        if not maintained:
            self.table.replace(rows, kept_sides=retained_side_tables)
            return

        def select_legacy_keys(written_df: DataFrame) -> DataFrame:
            has_legacy_key = (col("news_id") != news_id()) | (
                col("article_key") != article_key()
            )
            return written_df.filter(has_legacy_key).select(*schemas.KEY_COLUMNS)

        partition_spec = (
            _month_partition_spec().fitted_to(rows)
            if fitted
            else _month_partition_spec()
        )
        self.table.replace(
            rows,
            partition_spec,
            {_OLD_KEYS: select_legacy_keys},
            retained_side_tables,
            maintained=True,
        )

    def append(self, rows: DataFrame) -> None:
        """Append keyed rows as is. The next update runs store maintenance first."""
        self.table.append(rows, _month_partition_spec())

    def append_merged(
        self,
        rows: DataFrame,
        new_extent: tuple[int, int],
        ledger_df: DataFrame | None,
        fitted: bool = False,
    ) -> None:
        """Append scored rows with new keys, and their ledger records, to a maintained store.

        ``new_extent`` is the store's row count and next ``ingest_seq`` after the append.
        """
        side_tables = {} if ledger_df is None else {_LEDGER: ledger_df}
        partition_spec = (
            _month_partition_spec().fitted_to(rows)
            if fitted
            else _month_partition_spec()
        )
        self.table.append(
            rows, partition_spec, side_tables, maintained=True, extent=new_extent
        )
        self.table.compact(MAX_SMALL_FOLDERS)


def _month_partition_spec() -> PartitionSpec:
    """Return the spec for partitioning by publication month.

    Rows with ``|`` in ``published_at`` go to the default partition, as their keys could imply a different month.
    """
    return PartitionSpec(
        when(col("published_at").contains("|"), DEFAULT_PARTITION).otherwise(
            key_month()
        )
    )


def read_store(spark: SparkSession, path: str, must_exist: bool = True) -> DataFrame:
    """Read a :class:`NewsStore`, or a store saved as plain Parquet or CSV files."""
    table = VersionedTable(spark, path)
    if not table.current and table.holds_other_files():
        return read_csv(spark, path) if _is_csv(table) else spark.read.parquet(path)
    return NewsStore(spark, path).read(must_exist)


def adopt_store(spark: SparkSession, source_path: str, path: str) -> NewsStore:
    """Create a store at ``path`` from plain Parquet or CSV files without modifying them.

    ``ingest_seq`` and ``stored_at`` are added if missing. Parquet files that have both are referenced in place.
    """
    store = NewsStore(spark, path)
    source_table = VersionedTable(spark, source_path)
    if store.exists:
        raise FileExistsError(f"There is already a store at {path}")
    news_df = read_store(spark, source_path)
    store_df = (
        news_df
        if "ingest_seq" in news_df.columns
        else number_in_file_order(news_df, "ingest_seq")
    )
    store_df = (
        store_df
        if "stored_at" in news_df.columns
        else store_df.withColumn("stored_at", current_timestamp_literal())
    )
    if store_df is not news_df or source_table.current or _is_csv(source_table):
        store.replace(store_df, maintained=False)
    else:
        store.table.adopt(source_path, news_df.schema)
    return store


def _is_csv(table: VersionedTable) -> bool:
    return any(
        name.lower().endswith(".csv") for name in table.files.names_in(table.path)
    )
