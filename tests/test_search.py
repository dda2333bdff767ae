"""Tests for alias matching, request planning and corpus search."""

from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest

from tests.builders import NOON, column, create_df
from tests.comparing import assert_same_rows
from tickertone.analytics.windows import split_windows
from tickertone.operators.aliases import search_queries
from tickertone.operators.matching import match_aliases
from tickertone.operators.search import (
    SearchPeriod,
    assign_intervals,
    date_intervals,
    filter_language_dates,
    news_for_tickers,
)
from tickertone.sources import schemas

END_DATE = date(2025, 3, 31)
ALIASES_SCHEMA = "ticker string, alias string"


def test_search_queries(spark):
    watchlist_df = create_df(
        spark, schemas.WATCHLIST, enumerate(["zrvx", "BRN.B", "", "PAD "])
    )
    companies_df = create_df(
        spark,
        schemas.COMPANIES,
        [("ZRVX", "Zorvex Corporation", " "), ("PAD", "Padded", None)],
    )
    queries = column(
        search_queries(watchlist_df, companies_df).orderBy("ticker_ord"), "search_query"
    )
    assert queries == [
        'ZRVX OR Zorvex OR "Zorvex Corporation"',
        "BRN OR BRN.B OR BRNB",
        "",
        "PAD",
    ]


def test_aliases_match_whole_consecutive_words_within_one_field(spark):
    aliases_df = create_df(
        spark,
        ALIASES_SCHEMA,
        [("A", "Alpha Works"), ("B", "alpha-works, Inc."), ("C", "&"), ("D", "Ñu")],
    )
    articles = [
        {"article_id": 1, "title": "ALPHA\n(works) inc"},
        {"article_id": 2, "title": "alpha", "description": "works"},
        {
            "article_id": 3,
            "title": "Alpha workshop & nu",
            "content": "Ñu's alpha works",
        },
        {"article_id": 4},
        {"article_id": 5, "description": "alpha " * 50_000 + "works"},
    ]
    expected = [
        ("A", 1, True),
        ("B", 1, True),
        ("A", 3, False),
        ("D", 3, False),
        ("A", 5, False),
    ]
    assert_same_rows(
        match_aliases(create_df(spark, schemas.ARTICLE_CORPUS, articles), aliases_df),
        expected,
    )


@pytest.mark.parametrize(("days", "step"), [(30, 5), (30, 7), (3, 1), (3, 10)])
def test_assigns_articles_to_enclosing_intervals(spark, days, step):
    period = SearchPeriod(END_DATE, days, step)
    intervals = date_intervals(spark.range(1), period).drop("id").collect()
    assert (intervals[0].from_date, intervals[-1].to_date) == (period.start, END_DATE)
    for left, right in pairwise(intervals):
        assert left.to_date == right.from_date == left.from_date + timedelta(step)

    timestamps = [
        datetime(2025, 3, 31, 23, 59) - timedelta(days=days_ago)
        for days_ago in range(days + 1)
    ]
    expected = [
        (ts, *interval)
        for ts in timestamps
        for interval in intervals
        if interval.from_date <= ts.date() <= interval.to_date
    ]
    assert_same_rows(
        assign_intervals(
            create_df(spark, "published_time timestamp_ntz", zip(timestamps)), period
        ),
        expected,
    )


def test_period_filter_uses_utc_dates_regardless_of_timestamp_format(spark):
    in_period = [
        "2025-02-28T06:00:00-18:00",
        "2025-04-01T17:59:59+18:00",
        "\t2025-03-05",
        " 2025-03-05",
        "\x852025-03-05",
    ]
    out_of_period = [
        "2025-03-01T00:00:00+00:01",
        "2025-03-31T23:59:00-00:01",
        " 2024-03-05",
        None,
    ]
    corpus_df = create_df(
        spark,
        "lang string, published_at string",
        [("en", ts) for ts in in_period + out_of_period],
    )
    assert (
        column(filter_language_dates(corpus_df, SearchPeriod(END_DATE)), "published_at")
        == in_period
    )


def test_search_period_rejects_zero_day_step():
    with pytest.raises(ValueError, match="at least one day"):
        SearchPeriod(END_DATE, step_days=0)


def test_page_limit_applies_before_url_deduplication(spark):
    common_fields = {"title": "Alpha", "lang": "en", "published_at": NOON}
    articles = [
        common_fields | {"article_id": article_id, "url": url}
        for article_id, url in enumerate("aabcd")
    ]
    corpus_df = create_df(spark, schemas.ARTICLE_CORPUS, articles)
    aliases_df = create_df(spark, ALIASES_SCHEMA, [("A", "Alpha")])
    for max_pages, expected in {1: [0], 2: [0, 2, 3]}.items():
        news_df = news_for_tickers(
            corpus_df,
            aliases_df,
            SearchPeriod(END_DATE),
            page_size=2,
            max_pages=max_pages,
        )
        assert sorted(column(news_df, "article_id")) == expected


def test_windows_over_limit_are_bisected_recursively(spark):
    start, limit = datetime(2025, 3, 28), 3
    offsets = [0, 1, 2, 2, 3, 86_399, 86_400, *[200_001] * 5, 259_199]

    def bisect_window(low, high, depth=0):
        count = sum(low <= offset < high for offset in offsets)
        if count <= limit or high - low == 1:
            return [
                (
                    "A",
                    start + timedelta(seconds=low),
                    start + timedelta(seconds=high),
                    depth,
                    count,
                )
            ]
        return bisect_window(low, (low + high) // 2, depth + 1) + bisect_window(
            (low + high) // 2, high, depth + 1
        )

    match_rows = [
        ("A", start + timedelta(seconds=offset + 0.5))
        for offset in [-1, *offsets, 259_200]
    ]
    matches_df = create_df(
        spark, "ticker string, published_time timestamp_ntz", match_rows
    )
    expected = bisect_window(0, 172_800) + bisect_window(172_800, 259_200)
    assert_same_rows(
        split_windows(matches_df, SearchPeriod(END_DATE, 3, 2), limit), expected
    )
