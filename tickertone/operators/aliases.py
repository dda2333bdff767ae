"""Build the aliases used to find news mentions of each watchlist ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    posexplode_outer,
    sort_array,
    upper,
)

from tickertone.functions.names import (
    base_name,
    clean_name,
    name_variants,
    build_or_query,
    symbol_variants,
)

NAME_FIELDS = ("long_name", "short_name")


def normalize_names(companies: DataFrame) -> DataFrame:
    """Return one row per company and non-blank name, with whitespace normalised."""
    names = companies.unpivot("symbol", list(NAME_FIELDS), "name_field", "name")
    cleaned = names.select(
        "symbol", "name_field", clean_name("name").alias("clean_name")
    )
    return cleaned.filter(col("clean_name").isNotNull())


def company_base_names(companies: DataFrame) -> DataFrame:
    """Return each normalised name with its ``base_name``, which has corporate suffixes removed."""
    return normalize_names(companies).withColumn("base_name", base_name("clean_name"))


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """Return the distinct upper-cased symbols, each with its first position in the watchlist."""
    return watchlist.groupBy(upper("symbol").alias("ticker")).agg(
        F.min("ticker_ord").alias("ticker_ord")
    )


def attach_company_names(tickers: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join the long and short company names on ``ticker``; unmatched tickers get nulls."""
    return tickers.join(
        companies.select(col("symbol").alias("ticker"), *NAME_FIELDS), "ticker", "left"
    )


def _with_alias_list(tickers: DataFrame, companies: DataFrame) -> DataFrame:
    variants = concat(
        symbol_variants("ticker"), *[name_variants(field) for field in NAME_FIELDS]
    )
    aliases = sort_array(array_distinct(F.filter(variants, lambda alias: alias != "")))
    return (
        attach_company_names(tickers, companies)
        .withColumn("aliases", aliases)
        .drop(*NAME_FIELDS)
    )


def explode_aliases(tickers: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per ticker and alias, numbered in code-point order. ``tickers`` must be unique by ticker."""
    with_aliases = _with_alias_list(tickers, companies)
    exploded = with_aliases.select(
        "ticker", posexplode_outer("aliases").alias("place", "alias")
    )
    return exploded.filter(col("alias").isNotNull()).select(
        "ticker", "alias", (col("place") + 1).alias("alias_no")
    )


def company_aliases(watchlist: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the symbol variants and company names of every watchlist ticker."""
    return explode_aliases(watched_tickers(watchlist), companies)


def search_queries(watchlist: DataFrame, companies: DataFrame) -> DataFrame:
    """Build an OR query for each watchlist entry, falling back to the ticker itself."""
    entries = watchlist.select("ticker_ord", upper("symbol").alias("ticker"))
    query = coalesce(build_or_query("aliases"), "ticker")
    return _with_alias_list(entries, companies).select(
        "ticker_ord", "ticker", query.alias("search_query")
    )
