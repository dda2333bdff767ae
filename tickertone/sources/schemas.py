"""Explicit schemas for the input tables, to avoid schema inference on read."""

from __future__ import annotations

from collections.abc import Mapping


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


# Article columns in store schema order. The publication time is stored as an unparsed string.
ARTICLE_COLUMNS = (
    "ticker",
    "source_name",
    "author",
    "title",
    "description",
    "url",
    "published_at",
    "content_snippet",
)
ARTICLE_TYPES = dict.fromkeys(ARTICLE_COLUMNS, "string")
KEY_COLUMNS = ("news_id", "article_key")
SENTIMENT_TYPES = {"sentiment_score": "double", "sentiment_label": "string"}

# Required columns of a maintained store; extra columns are allowed.
STORE_TYPES = {
    "ingest_seq": "bigint",
    **ARTICLE_TYPES,
    **dict.fromkeys(KEY_COLUMNS, "string"),
    **SENTIMENT_TYPES,
    "stored_at": "timestamp_ntz",
}

STORE_TEXT = ("title", "description", "content_snippet")
CORPUS_TEXT = ("title", "description", "content")

WATCHLIST = "ticker_ord bigint, symbol string"
COMPANIES = "symbol string, long_name string, short_name string"
SENTIMENT_LEXICON = "token string, valence double"
MODIFIER_WORDS = "token string, effect string"
SENTIMENT_IDIOMS = "phrase string, valence double"
EMOJI_DESCRIPTIONS = "emoji string, description string"
OPINION_PIECES = "article_id bigint, title string, description string, content string"
ARTICLE_CORPUS = (
    "article_id bigint, source_name string, author string, title string, description string, url string, "
    "published_at string, content string, lang string, indexed_at timestamp_ntz"
)
RESPONSE_PAGES = (
    "run_id bigint, ticker_ord bigint, symbol string, interval_idx int, from_date date, to_date date, "
    "page_no int, http_status int, fetched_at timestamp_ntz, body string"
)
NEWS_STORE = to_ddl(STORE_TYPES)
INGEST_AUDIT = (
    "run_id bigint, ticker_ord bigint, ticker string, outcome string, retrieved_count bigint, known_count bigint, "
    "copy_count bigint, added_count bigint, added_avg_sentiment double"
)
CSV_EXPORTS = "file_id bigint, file_name string, csv_text string"
ARTICLE_REVIEWS = (
    "review_id bigint, article_id bigint, symbol string, tone string, relevant boolean, "
    "reviewed_at timestamp_ntz"
)
