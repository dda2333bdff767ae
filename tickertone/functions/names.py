"""Column expressions for the ticker and company name variants that may appear in news."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    format_string,
    lit,
    nullif,
    regexp_replace,
    size,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from tickertone.functions.text import collapse_whitespace, strip

# Corporate suffixes, lowercase and without leading or trailing dots.
CORPORATE_SUFFIXES = (
    "inc",
    "corp",
    "corporation",
    "co",
    "ltd",
    "s.a",
    "sa",
    "plc",
    "ag",
    "nv",
)

_ANY_SUFFIX = "|".join(map(re.escape, CORPORATE_SUFFIXES))
_TRAILING_SUFFIXES_PATTERN = rf"(?i)(?:(?:^| )\.*(?:{_ANY_SUFFIX})\.*)+$"


def symbol_variants(ticker: Column | str) -> Column:
    """Return an array of the ticker, the ticker without dots, and the part before its first dot."""
    return array(ticker, translate(ticker, ".", ""), substring_index(ticker, ".", 1))


def clean_name(name: Column | str) -> Column:
    """Normalize whitespace in a name, returning null if it is blank."""
    return nullif(collapse_whitespace(name), lit(""))


def base_name(cleaned_name: Column | str) -> Column:
    """Truncate a cleaned name at its first comma and remove trailing corporate suffixes."""
    return regexp_replace(
        trim(substring_index(cleaned_name, ",", 1)), _TRAILING_SUFFIXES_PATTERN, ""
    )


def name_variants(name: Column | str) -> Column:
    """Return an array of the cleaned name, base name and base name without spaces (all null for a blank name)."""
    cleaned_name = clean_name(name)
    base = base_name(cleaned_name)
    return array(cleaned_name, base, translate(base, " ", ""))


def build_or_query(aliases: Column | str) -> Column:
    """Join aliases into an OR query with phrases quoted, returning null if all are blank."""
    terms = array_remove(transform(aliases, strip), "")
    quoted_terms = transform(
        terms,
        lambda term: when(term.contains(" "), format_string('"%s"', term)).otherwise(
            term
        ),
    )
    return when(size(terms) > 0, array_join(quoted_terms, " OR "))
