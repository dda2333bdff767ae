"""The two deterministic hash keys that identify an article for a ticker.

Both hash the raw publication timestamp string, so they must be computed before it is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    sha2,
    substring_index,
    unhex,
    upper,
    when,
)

from tickertone.functions.text import strip
from tickertone.functions.times import format_year_month, parse_timestamp

_DIGEST_BYTES = 32


def _hash_columns(*columns: Column) -> Column:
    return sha2(concat_ws("|", *[coalesce(column, lit("")) for column in columns]), 256)


def news_id() -> Column:
    """Hash ``ticker``, ``url`` and ``published_at`` into a key that is stable across fetches of an article."""
    return _hash_columns(upper("ticker"), strip("url"), strip("published_at"))


def article_key() -> Column:
    """Hash ``ticker``, ``title`` and ``published_at`` into a key shared by syndicated copies."""
    return _hash_columns(
        strip(upper("ticker")), lower(strip("title")), strip("published_at")
    )


def packed_key(name: str) -> Column:
    """Pack a hex key column into binary, halving its size for shuffles.

    Packed keys are equal if and only if the original keys are. A key that is not a digest keeps its text,
    with a prefix that makes it longer than any packed digest to avoid collisions.
    """
    key = col(name).cast("string")
    is_digest = (octet_length(key) == 2 * _DIGEST_BYTES) & (lower(key) == key)
    prefixed_key = concat(lit(bytes(_DIGEST_BYTES + 1)), key.cast("binary"))
    return coalesce(when(is_digest, unhex(key)), prefixed_key).alias(name)


def _key_timestamp() -> Column:
    """Parse the timestamp at the end of the hash input. Rows with the same key have the same timestamp."""
    return parse_timestamp(substring_index("published_at", "|", -1))


def key_month() -> Column:
    """Return the month of the timestamp hashed into a row's keys, or ``undated``."""
    return format_year_month(_key_timestamp())


def key_day() -> Column:
    """Return the date of the timestamp hashed into a row's keys, or ``undated``."""
    return coalesce(_key_timestamp().cast("date").cast("string"), lit("undated"))
