"""Article keys and deduplication. Spark rows are unordered, so "first" always refers to an explicit ordering."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, when

from tickertone.functions.keys import article_key, news_id
from tickertone.operators.columns import with_missing_columns
from tickertone.operators.scaling import Ordering, first_per_key, with_group_totals
from tickertone.scratch import materialize
from tickertone.sources.schemas import ARTICLE_TYPES, KEY_COLUMNS

_KEY_BUILDERS = {"news_id": news_id, "article_key": article_key}
_HASHED_COLUMNS = {"ticker", "url", "title", "published_at"}
STORED_ORDER = ("ingest_seq",)


def with_keys(news: DataFrame) -> DataFrame:
    """Compute ``news_id`` and ``article_key`` for every row."""
    return news.withColumns(
        {name: build_key() for name, build_key in _KEY_BUILDERS.items()}
    )


def backfill_keys(news: DataFrame) -> DataFrame:
    """Recompute a key column for all rows if it is missing or contains nulls; otherwise leave it unchanged.

    Nulls indicate that the column comes from an older release, and different key schemes must not be mixed.
    """
    complete_keys = {
        name
        for name in _KEY_BUILDERS
        if name in news.columns and news.filter(col(name).isNull()).isEmpty()
    }
    recomputed = {
        name: build_key()
        for name, build_key in _KEY_BUILDERS.items()
        if name not in complete_keys
    }
    return with_missing_columns(news, ARTICLE_TYPES).withColumns(recomputed)


def shuffle_without_keys(
    news: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which may shuffle rows and add columns, with recomputable keys temporarily nulled.

    Hashes do not compress, so they account for much of the shuffle write. Keys that are null or use a different
    scheme stay with their rows, and every key is restored to its original value.
    """
    string_columns = {name for name, dtype in news.dtypes if dtype == "string"}
    computed = {
        name: build_key()
        for name, build_key in _KEY_BUILDERS.items()
        if {name, *_HASHED_COLUMNS} <= string_columns
    }
    preserved = {
        name: when(~key.eqNullSafe(col(name)), array(name))
        for name, key in computed.items()
    }
    restored = {
        name: when(col(name).isNull(), key).otherwise(get(name, 0))
        for name, key in computed.items()
    }
    return (
        transform(news.withColumns(preserved)).withColumns(restored)
        if computed
        else transform(news)
    )


def dedup_by_url(
    news: DataFrame, group_columns: Sequence[str], order: Ordering
) -> DataFrame:
    """Keep the first row per ``group_columns`` and raw URL. Null URLs are treated as equal."""
    return first_per_key(news, [*group_columns, "url"], order)


def dedup_by_news_id(news: DataFrame, order: Ordering = STORED_ORDER) -> DataFrame:
    """Keep the first row per ``news_id``, dropping repeated fetches."""
    return first_per_key(news, ["news_id"], order)


def dedup_by_article_key(news: DataFrame, order: Ordering = STORED_ORDER) -> DataFrame:
    """Keep the first row per ``article_key``, dropping syndicated copies."""
    return first_per_key(news, ["article_key"], order)


def deduplicate(news: DataFrame, order: Ordering = STORED_ORDER) -> DataFrame:
    """Deduplicate by ``news_id``, then ``article_key``. Step order matters: dropped rows cannot displace others."""
    return dedup_by_article_key(dedup_by_news_id(news, order), order)


def explain_dedup(news: DataFrame) -> DataFrame:
    """Return each row's ``verdict`` under :func:`deduplicate` and the row it duplicates, if any."""
    seq = col("ingest_seq")
    candidates = materialize(news.select(seq, *KEY_COLUMNS))
    by_id = with_group_totals(
        candidates, ["news_id"], "ingest_seq", id_winner=(F.min, seq)
    )
    is_first_for_id = seq == col("id_winner")
    by_article_key = with_group_totals(
        materialize(by_id.drop("news_id")),
        ["article_key"],
        "ingest_seq",
        key_winner=(F.min, when(is_first_for_id, seq)),
    )
    first_seq = when(is_first_for_id, col("key_winner")).otherwise(col("id_winner"))
    verdict = (
        when(~is_first_for_id, "same_news_id")
        .when(first_seq != seq, "same_article_key")
        .otherwise("kept")
    )
    return by_article_key.select(
        seq,
        verdict.alias("verdict"),
        when(first_seq != seq, first_seq).alias("duplicate_of"),
    )
