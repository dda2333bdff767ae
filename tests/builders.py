"""Test data builders. All articles, publishers and API responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.sources import schemas

# Store schema from an older release, without article_key.
LEGACY_STORE_SCHEMA = schemas.to_ddl(
    {
        name: data_type
        for name, data_type in schemas.STORE_TYPES.items()
        if name != "article_key"
    }
)

TABLE_SCHEMAS = {
    "watchlist": schemas.WATCHLIST,
    "companies": schemas.COMPANIES,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
    "modifier_words": schemas.MODIFIER_WORDS,
    "article_corpus": schemas.ARTICLE_CORPUS,
    "response_pages": schemas.RESPONSE_PAGES,
    "news_store": LEGACY_STORE_SCHEMA,
    "csv_exports": schemas.CSV_EXPORTS,
    "article_reviews": schemas.ARTICLE_REVIEWS,
    "opinion_pieces": schemas.OPINION_PIECES,
}
NOON = "2025-03-04T12:00:00Z"

Rows = Iterable[tuple | dict]


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def _to_arrow_table(schema: str, rows: Rows) -> pa.Table:
    column_names = _parse_schema(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(_parse_schema(schema)))


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), _parse_schema(schema))


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over column ``x`` for each input value."""
    return column(
        create_df(spark, f"x {data_type}", [(value,) for value in values]).select(
            expression.alias("y")
        ),
        "y",
    )


def column(df: DataFrame, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]


def write_parquet_file(path: Path, schema: str, rows: Rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def make_store_row(ingest_seq: int, **overrides) -> dict:
    """Build a valid store row that is unique per ``ingest_seq``, then apply ``overrides``."""
    return {
        "ingest_seq": ingest_seq,
        "ticker": "AAA",
        "title": f"Stored story {ingest_seq}",
        "url": f"https://stored.example/{ingest_seq}",
        "published_at": NOON,
        "sentiment_score": 0.5,
        "sentiment_label": "positive",
        "stored_at": datetime(2025, 3, 24),
    } | overrides


def create_store_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, LEGACY_STORE_SCHEMA, rows)


def make_api_article(
    url: str | None, title: str | None, published_at: str | None = NOON
) -> dict:
    """Build an article in the search API response format."""
    return {
        "source": {"name": "Daily Example"},
        "title": title,
        "url": url,
        "publishedAt": published_at,
    }


def make_response_page(run_id: int, articles: Iterable = (), **overrides) -> dict:
    """Build the first page of a successful API response, then apply ``overrides``."""
    articles = list(articles)
    return {
        "run_id": run_id,
        "ticker_ord": 1,
        "symbol": "aaa",
        "interval_idx": 0,
        "from_date": date(2025, 3, 1),
        "to_date": date(2025, 3, 6),
        "page_no": 1,
        "http_status": 200,
        "fetched_at": datetime(2025, 3, 25, 9, 30),
        "body": json.dumps(
            {"status": "ok", "totalResults": len(articles), "articles": articles}
        ),
    } | overrides


RATE_LIMITED = {
    "http_status": 429,
    "body": '{"status": "error", "code": "rateLimited"}',
}
SERVER_ERROR = {"http_status": 502, "body": "<html>Bad gateway</html>"}


def write_landing_json(landing_dir: Path, name: str, *pages: dict) -> str:
    """Write pages to a single JSON Lines file and return the landing directory."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / f"{name}.json").write_text(
        "".join(json.dumps(page, default=str) + "\n" for page in pages)
    )
    return str(landing_dir)
