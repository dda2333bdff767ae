"""Parse raw search responses, determine which pages to accept and extract their articles.

A run searches the watchlist in order, interval by interval and page by page. Rows with the same
:data:`PAGE_KEY` are duplicates of one page.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    upper,
    when,
    zeroifnull,
)

from tickertone.operators.dedup import dedup_by_url, with_keys
from tickertone.operators.scaling import (
    broadcast_if_small,
    first_per_key,
    repartition_if_small,
)
from tickertone.scratch import materialize, stage

PAGE_SIZE = 100
SEARCH_KEY = ["run_id", "ticker_ord", "interval_idx"]
PAGE_KEY = [*SEARCH_KEY, "page_no"]
FETCH_ORDER = ["ticker_ord", "interval_idx", "page_no", "pos"]

# HTTP status and error code that the search API returns when the rate limit is exceeded.
_RATE_LIMIT_STATUS = 429
_RATE_LIMIT_CODE = "rateLimited"

# Maps each store column to its source field in a response article.
_ARTICLE_FIELDS = {
    "source_name": "source.name",
    "author": "author",
    "title": "title",
    "description": "description",
    "url": "url",
    "published_at": "publishedAt",
    "content_snippet": "content",
}
_FULL_RESPONSE_SCHEMA = (
    "articles: array<struct<source: struct<name: string>, author: string, title: string, "
    "description: string, url: string, publishedAt: string, content: string>>"
)
# Minimal schema needed to classify a page and count its articles.
_STATUS_FIELDS = "code: variant, message: variant, totalResults: variant"
_SUMMARY_RESPONSE_SCHEMA = f"{_STATUS_FIELDS}, articles: array<struct<>>"

# Marks the end of the JSON envelope around a body. Random, so a response cannot spoof it.
_SENTINEL = uuid.uuid4().hex


def _parse_response(pages: DataFrame, schema_fields: str) -> DataFrame:
    """Replace ``body`` with the parsed ``reply``, which is null unless the body is one complete JSON object.

    ``from_json`` tolerates some syntax errors, so the body is parsed strictly as a variant and then cast to
    ``schema_fields``. The parser ignores trailing content, so the body is wrapped in an array whose second
    element is the sentinel only if there is none. Sets the session to allow duplicate JSON keys, in which case
    the last value is used. The ``explode`` prevents Spark from reparsing the body for every filter.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope = try_parse_json(
        concat(lit("["), "body", lit(f',{{"seal":"{_SENTINEL}"}}]'))
    )
    parsed = try_variant_get(
        envelope, "$", f"array<struct<{schema_fields}, seal: string>>"
    )
    parsed_pages = pages.select("*", explode(array(parsed)).alias("reply"))
    return parsed_pages.withColumn(
        "reply", when(get("reply", 1)["seal"] == _SENTINEL, get("reply", 0))
    ).drop("body")


def _response_field(name: str, data_type: str) -> Column:
    """Return a field of ``reply``, or null if its type is not exactly ``data_type``."""
    field = col("reply")[name]
    return when(schema_of_variant(field) == data_type, field.cast(data_type))


def _page_status_columns() -> dict[str, Column]:
    """Derive a page's status columns from ``http_status`` and ``reply``."""
    status = col("http_status")
    is_readable = col("reply").isNotNull()
    code = _response_field("code", "STRING")
    message = _response_field("message", "STRING")
    is_ok = is_readable & status.eqNullSafe(200)
    is_rate_limited = (
        (status == _RATE_LIMIT_STATUS)
        | code.contains(_RATE_LIMIT_CODE)
        | message.contains(_RATE_LIMIT_CODE)
    )
    return {
        "readable": is_readable,
        "outcome": when(is_ok, "ok")
        .when(is_readable & status.isNotNull() & is_rate_limited, "rate_limited")
        .otherwise("error"),
        "error_code": when(~is_ok, code),
        "article_count": when(is_ok, coalesce(array_size("reply.articles"), lit(0))),
        "total_results": when(is_ok, _response_field("totalResults", "BIGINT")),
    }


def describe_pages(pages: DataFrame) -> DataFrame:
    """Replace each row's body with ``outcome``, ``error_code``, ``article_count`` and ``total_results``.

    Stateless, so it also supports streaming input. ``readable`` is true if the body is a complete JSON object.
    """
    return (
        _parse_response(pages, _SUMMARY_RESPONSE_SCHEMA)
        .withColumns(_page_status_columns())
        .drop("reply")
    )


def classify_responses(pages: DataFrame) -> DataFrame:
    """Apply :func:`describe_pages` and deduplicate by page key."""
    return describe_pages(repartition_if_small(pages, *SEARCH_KEY)).dropDuplicates(
        PAGE_KEY
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages whose body is missing, truncated or not a JSON object."""
    return (
        classify_responses(pages)
        .filter(~col("readable"))
        .select(*PAGE_KEY, "symbol", "http_status")
    )


def _filter_expected_pages(
    pages: DataFrame, classified: DataFrame, max_pages: int
) -> DataFrame:
    """Keep the pages a client would request: page 1, and later pages whose predecessors are all present and full."""
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    page_no = col("page_no")
    first_pages = pages.filter(page_no == 1)
    if max_pages == 1:
        return first_pages
    next_page_keys = (
        classified.filter(
            page_no.between(1, max_pages - 1) & (col("article_count") >= PAGE_SIZE)
        )
        .withColumn(
            "full_so_far",
            row_number().over(Window.partitionBy(*SEARCH_KEY).orderBy(page_no)),
        )
        .filter(col("full_so_far") == page_no)
        .select(*SEARCH_KEY, (page_no + 1).alias("page_no"))
    )
    return first_pages.unionByName(
        pages.filter(page_no > 1).join(next_page_keys, PAGE_KEY, "left_semi")
    )


def _compute_run_outcomes(
    pages: DataFrame, classified: DataFrame, max_pages: int
) -> DataFrame:
    failed_pages = _filter_expected_pages(classified, classified, max_pages).filter(
        col("outcome") != "ok"
    )
    failures = failed_pages.select(
        "run_id",
        struct("ticker_ord", "interval_idx", "page_no", "outcome").alias("stop"),
    )
    all_runs = failures.unionByName(pages.select("run_id"), allowMissingColumns=True)
    stop_reason = col("stop.outcome")
    outcome = (
        when(stop_reason.isNull(), "complete")
        .when(stop_reason == "error", "failed")
        .otherwise(stop_reason)
    )
    runs = all_runs.groupBy("run_id").agg(F.min("stop").alias("stop"))
    return broadcast_if_small(
        runs.select(
            "run_id",
            outcome.alias("run_outcome"),
            col("stop.ticker_ord").alias("stop_ord"),
        )
    )


def run_outcomes(pages: DataFrame, max_pages: int = 1) -> DataFrame:
    """Determine each run's outcome from its first expected page that is not ``ok``.

    ``run_outcome`` is ``complete``, ``rate_limited`` or ``failed``; ``stop_ord`` is that page's ``ticker_ord``.
    """
    return _compute_run_outcomes(pages, classify_responses(pages), max_pages)


def _ticker_outcome() -> Column:
    """Derive a ticker's outcome from its run's outcome.

    A rate-limited run keeps the tickers completed before the limit; any other failure discards the whole run.
    """
    run_outcome = col("run_outcome")
    ticker_ord = col("ticker_ord")
    stop_ord = col("stop_ord")
    return (
        when(run_outcome == "failed", "failed")
        .when((run_outcome == "complete") | (ticker_ord < stop_ord), "fetched")
        .when(ticker_ord == stop_ord, "rate_limited")
        .otherwise("skipped")
    )


def with_ticker_outcome(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``outcome`` for each ``run_id`` and ``ticker_ord``, derived from :func:`run_outcomes`."""
    return (
        entries.join(runs, "run_id")
        .withColumn("outcome", _ticker_outcome())
        .drop("run_outcome", "stop_ord")
    )


def _filter_accepted(rows: DataFrame, runs: DataFrame) -> DataFrame:
    return (
        rows.join(runs, "run_id")
        .filter(_ticker_outcome() == "fetched")
        .drop("run_outcome", "stop_ord")
    )


def get_accepted_pages(pages: DataFrame, max_pages: int = 1) -> DataFrame:
    """Return the pages accepted under the pagination, rate-limit and failure rules, including empty pages."""
    classified = materialize(
        classify_responses(pages.filter(col("page_no") <= max_pages))
    )
    accepted = _filter_accepted(
        _filter_expected_pages(classified, classified, max_pages),
        _compute_run_outcomes(classified, classified, max_pages),
    )
    return accepted.select(*PAGE_KEY, upper("symbol").alias("ticker"), "article_count")


def get_accepted_first_pages(pages: DataFrame) -> DataFrame:
    """Return the raw rows, including duplicates, of the pages accepted when searches are limited to one page."""
    return _filter_accepted(pages.filter(col("page_no") == 1), run_outcomes(pages))


def _article_columns() -> list[Column]:
    fields = [
        col(f"article.{field}").alias(name) for name, field in _ARTICLE_FIELDS.items()
    ]
    return [upper("symbol").alias("ticker"), *fields]


def _explode_articles(responses: DataFrame) -> DataFrame:
    successful = responses.filter(col("http_status") == 200)
    exploded = successful.select(
        "*", posexplode("reply.articles").alias("pos", "article")
    )
    return exploded.select(*PAGE_KEY, "pos", *_article_columns(), "fetched_at")


def flatten_articles(pages: DataFrame) -> DataFrame:
    """Flatten each ``ok`` response into one row per article, with its position ``pos``. Supports streaming input."""
    return _explode_articles(_parse_response(pages, _FULL_RESPONSE_SCHEMA))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep the earliest fetch of each page. Duplicates are detected by key, so only their bodies need a shuffle."""
    duplicate_keys = broadcast_if_small(
        pages.groupBy(*PAGE_KEY).count().filter(col("count") > 1).drop("count")
    )
    deduplicated = first_per_key(
        pages.join(duplicate_keys, PAGE_KEY, "left_semi"), PAGE_KEY, ["fetched_at"]
    )
    return pages.join(duplicate_keys, PAGE_KEY, "left_anti").unionByName(deduplicated)


def scan_article_pages(
    pages: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Deduplicate pages and return the articles of every ``ok`` page, regardless of its run's outcome.

    After an action runs on the result, ``observation`` holds the number of ``unreadable`` pages.
    """
    responses = _parse_response(deduplicate_pages(pages), _FULL_RESPONSE_SCHEMA)
    if observation is not None:
        responses = responses.observe(
            observation, count_if(col("reply").isNull()).alias("unreadable")
        )
    return _explode_articles(responses)


@dataclass(frozen=True)
class ParsedRuns:
    """Search runs with each response body parsed only once.

    ``entries`` holds each page's ticker and that ticker's ``outcome``.
    ``batch`` is as in :func:`fetched_batches`; only the selected columns are read, and ``row_id`` is the join
    key to the full row in ``articles``.
    """

    entries: DataFrame
    batch: DataFrame
    articles: DataFrame

    @classmethod
    def of(cls, pages: DataFrame, max_pages: int = 1) -> ParsedRuns:
        body = when(col("page_no").between(1, max_pages), col("body"))
        responses = _parse_response(
            repartition_if_small(pages.withColumn("body", body), *SEARCH_KEY),
            f"{_STATUS_FIELDS}, {_FULL_RESPONSE_SCHEMA}",
        )
        explode_expr = posexplode_outer(
            when(col("outcome") == "ok", col("reply.articles"))
        ).alias("pos", "article")
        exploded = responses.withColumns(_page_status_columns()).select(
            "*", explode_expr
        )
        flattened = exploded.select(
            *PAGE_KEY, "outcome", "article_count", "pos", *_article_columns()
        )
        staged = stage(flattened.withColumn("row_id", monotonically_increasing_id()))

        page_summaries = staged.filter(zeroifnull("pos") == 0).select(
            *PAGE_KEY, "ticker", "outcome", "article_count"
        )
        classified = (
            page_summaries
            if max_pages == 1
            else page_summaries.dropDuplicates(PAGE_KEY)
        )
        runs = _compute_run_outcomes(page_summaries, classified, max_pages)
        entries = with_ticker_outcome(
            page_summaries.select("run_id", "ticker_ord", "ticker"), runs
        )
        articles = staged.filter(col("pos").isNotNull()).drop(
            "outcome", "article_count"
        )
        accepted = _filter_accepted(
            _filter_expected_pages(articles, classified, max_pages), runs
        )
        return cls(
            entries,
            with_keys(dedup_by_url(accepted, ["run_id", "ticker_ord"], FETCH_ORDER)),
            articles,
        )


def fetched_batches(
    pages: DataFrame, max_pages: int = 1, runs: DataFrame | None = None
) -> DataFrame:
    """Return each run's accepted articles, deduplicated by URL per watchlist entry, with both key columns.

    Pass ``runs`` to reuse an existing :func:`run_outcomes` result. Duplicate pages need no separate step,
    because deduplicating by URL also removes their articles.
    """
    runs = run_outcomes(pages, max_pages) if runs is None else runs
    expected_pages = repartition_if_small(
        _filter_expected_pages(pages, classify_responses(pages), max_pages), *SEARCH_KEY
    )
    articles = flatten_articles(_filter_accepted(expected_pages, runs)).drop(
        "fetched_at"
    )
    return with_keys(dedup_by_url(articles, ["run_id", "ticker_ord"], FETCH_ORDER))


def run_ticker_outcomes(pages: DataFrame, max_pages: int = 1) -> DataFrame:
    """Per run and watch-list entry, how many articles were retrieved or why it must be fetched again."""
    group_keys = ["run_id", "ticker_ord", "ticker"]
    runs = run_outcomes(pages, max_pages)
    searched = pages.withColumn("ticker", upper("symbol")).select(
        *group_keys, lit(0).alias("found")
    )
    retrieved = fetched_batches(pages, max_pages, runs).select(
        *group_keys, lit(1).alias("found")
    )
    counts = (
        searched.union(retrieved)
        .groupBy(*group_keys)
        .agg(F.sum("found").alias("retrieved_count"))
    )
    return with_ticker_outcome(counts, runs).select(
        *group_keys, "outcome", "retrieved_count"
    )
