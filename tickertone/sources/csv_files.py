"""CSV import and export of news stores, for use with spreadsheets and desktop tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from tickertone.functions.scores import nan_to_null
from tickertone.operators.columns import quoted
from tickertone.operators.scaling import (
    number_in_file_order,
    number_rows,
    repartition_if_small,
)

# Maps store column names to CSV header names, in header order.
HEADER_NAMES = {
    "ticker": "Ticker",
    "source_name": "source",
    "author": "author",
    "title": "title",
    "description": "description",
    "url": "url",
    "published_at": "publishedAt",
    "content_snippet": "content_snippet",
    "news_id": "NewsID",
    "article_key": "ArticleKey",
    "sentiment_score": "sentiment_score",
    "sentiment_label": "sentiment_label",
    "notes": "notes",
}

# All other columns are read as strings, so numeric tickers keep their leading zeros.
_TYPED_COLUMNS = {
    "ingest_seq": "bigint",
    "run_id": "bigint",
    "article_id": "bigint",
    "stored_at": "timestamp_ntz",
}

# RFC 4180 without trimming. By default, Spark escapes with backslashes and trims surrounding whitespace.
WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\ufeff)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_NUMBER_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def _parse_finite_number(text: Column) -> Column:
    number = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def write_csv(news_df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files, each with a header. Nulls, empty strings and NaN become empty fields."""
    if "sentiment_score" in news_df.columns:
        news_df = news_df.withColumn("sentiment_score", nan_to_null())
    news_df.withColumnsRenamed(HEADER_NAMES).write.options(**WRITE_OPTIONS).csv(path)


def _strip_carriage_returns(raw_df: DataFrame) -> DataFrame:
    """Remove the trailing CRs and blank rows left by splitting CRLF records on LF."""
    fields = [
        nullif(regexp_replace(quoted(name), r"\r\z", ""), lit(""))
        for name in raw_df.columns
    ]
    return (
        raw_df.select(*fields)
        .toDF(*[name.removesuffix("\r") for name in raw_df.columns])
        .dropna("all")
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with identical headers, applying the store's column names and types.

    If ``ingest_seq`` is missing, it is assigned by file name and then by record order.
    """
    # With lineSep set to CRLF or auto-detected, the reader would also normalize line endings inside fields.
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False, lineSep="\n"
    )
    header_row = spark.read.text(path, lineSep="\n").first()
    if header_row and header_row.value.endswith("\r"):
        raw_df = _strip_carriage_returns(raw_df)
    if "ingest_seq" not in raw_df.columns:
        raw_df = number_in_file_order(raw_df, "ingest_seq")
    news_df = raw_df.withColumnsRenamed(
        {header: name for name, header in HEADER_NAMES.items()}
    )
    casts = {
        name: col(name).cast(dtype)
        for name, dtype in _TYPED_COLUMNS.items()
        if name in news_df.columns
    }
    if "sentiment_score" in news_df.columns:
        casts["sentiment_score"] = _parse_finite_number(col("sentiment_score"))
    return news_df.withColumns(casts)


def read_csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read small CSV files as one row per file, numbered in file name order, for :func:`parse_csv_texts`."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.csv").select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("csv_text")
    )
    return number_rows(files_df, ["file_name"], "file_id")


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def parse_csv_texts(files_df: DataFrame) -> DataFrame:
    """Parse whole CSV files (``file_id``, ``csv_text``) into typed rows, using each file's own header.

    Spark's CSV reader applies one header to all files, so stores written by different releases are parsed
    with column expressions instead. Missing columns and empty fields become null. ``article_key`` is
    omitted because it is derived from the other columns.
    """
    column_map = {
        name: header for name, header in HEADER_NAMES.items() if name != "article_key"
    }
    lines = array_remove(regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 1), "")
    indices = [
        (array_position("header", header) - 1).cast("int").alias(name)
        for name, header in column_map.items()
    ]
    records_df = (
        repartition_if_small(files_df, "file_id")
        .select("file_id", lines.alias("lines"))
        .withColumn("header", transform(_fields(get("lines", 0)), _unquote_field))
        .withColumn("place", struct(*indices))
        .select(
            "file_id", "place", posexplode_outer("lines").alias("record_no", "record")
        )
        .filter(col("record_no") > 0)
        .withColumn("fields", _fields(col("record")))
    )
    value_cols = [
        _unquote_field(get("fields", col("place")[name])).alias(name)
        for name in column_map
    ]
    parsed_df = records_df.select(
        "file_id", col("record_no").cast("bigint"), *value_cols
    )
    return parsed_df.withColumn(
        "sentiment_score", _parse_finite_number(col("sentiment_score"))
    )
