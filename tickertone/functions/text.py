"""Unicode-aware text expressions. Spark's built-in ``trim`` and ``\\s`` miss many whitespace characters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# Whitespace control characters and Unicode category Z, as literal characters and as a regex character class.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return coalesce(strip(text), lit("")) == ""


def normalize_title(text: Column | str) -> Column:
    """Strip and lowercase a title for comparison, returning null if it is blank."""
    return lower(strip_to_null(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE_CLASS}]+", " "))


def split_on_whitespace(text: Column | str) -> Column:
    """Split the text on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE_CLASS}]+"), 0)


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def concat_non_blank(columns: Iterable[Column | str]) -> Column:
    """Join the stripped, non-blank values with single spaces, returning an empty string if there are none."""
    return concat_ws(" ", *[strip_to_null(column) for column in columns])
