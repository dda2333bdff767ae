"""Boundary tests for the analytics queries, using small inputs and hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.builders import (
    RATE_LIMITED,
    SERVER_ERROR,
    make_response_page,
    make_api_article,
    make_store_row,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.odd_data import MODIFIERS, VALENCES
from tickertone.plans.catalog import all_queries

NAN = float("nan")
WATCHLIST_TABLES = {
    "watchlist": [(1, "aaa"), (2, "bbb")],
    "companies": [("AAA", "Alpha Inc.", None), ("ZZZ", "Zeta", None)],
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares selected columns with the expected rows."""

    def assert_query_result(query_name, columns, expected, **tables):
        lexicon_tables = {
            "sentiment_lexicon": VALENCES.items(),
            "modifier_words": MODIFIERS.items(),
        }
        result = all_queries()[query_name](
            spark, write_tables(tmp_path, lexicon_tables | tables)
        )
        assert_same_rows(result.select(*columns.split()), expected)

    return assert_query_result


def march_date(day):
    return date(2025, 3, day)


def at(time, score=0.5, **fields):
    """Build the fields of a row published in 2025 at ``time``, which omits the year."""
    return {"published_at": time and f"2025-{time}", "sentiment_score": score, **fields}


def store(*rows):
    return [make_store_row(seq, **row) for seq, row in enumerate(rows)]


def corpus(*rows):
    defaults = {
        "lang": "en",
        "published_at": "2025-03-04",
        "indexed_at": datetime(2025, 3, 4),
    }
    return [
        {"article_id": article_id, **defaults, **row}
        for article_id, row in enumerate(rows)
    ]


def test_rolling_windows_count_calendar_days(check):
    rows = store(
        at("03-01", 0.1),
        at("03-01", 0.2),
        at("03-07", 0.6),
        at("03-08", NAN),
        at("03-31", -0.2),
        at(None),
    )
    expected = [
        (1, 2, 2, 2, 0.15),
        (7, 1, 3, 3, 0.3),
        (8, 1, 2, 4, 0.6),
        (31, 1, 1, 3, -0.2),
    ]
    columns = (
        "news_day article_count_1d article_count_7d article_count_30d avg_sentiment_7d"
    )
    check(
        "rolling_ticker_sentiment",
        columns,
        [(march_date(day), *metrics) for day, *metrics in expected],
        news_store=rows,
    )


def test_late_row_does_not_change_earlier_summaries(check):
    rows = store(
        at("03-10", 0.4, stored_at=datetime(2025, 3, 10)),
        at("03-09", -0.2, stored_at=datetime(2025, 3, 12)),
        at("03-12", ticker=None, stored_at=datetime(2025, 3, 13)),
    )
    expected = [
        (march_date(10), 1, 1, 0.4),
        (march_date(12), 2, 2, 0.1),
        (march_date(13), None, 2, 0.1),
    ]
    columns = "as_of article_count_1d article_count_7d avg_sentiment_total"
    check("point_in_time_summary", columns, expected, news_store=rows)


def test_movers_split_periods_at_exactly_seven_days(check):
    rising = [
        at("03-31", 0.3),
        at("03-24", 0.3),
        at("03-24", 0.6),
        at("03-23T23:59:59Z", 0.3),
        *[at("03-01", 0.0)] * 2,
    ]
    falling = [
        at(time, score, ticker="BBB")
        for time, score in [("03-30", -0.5), ("03-02", 0.0)] * 3
    ]
    below_min_count = [
        at(time, ticker="CCC")
        for time in ["03-30"] * 3 + ["03-02"] * 2 + ["02-28T23:59:59Z"]
    ]
    expected = [("BBB", -0.5, 0.0, -0.5, 1), ("AAA", 0.4, 0.1, 0.3, 2)]
    rows = store(*rising, *falling, *below_min_count)
    check(
        "sentiment_movers",
        "ticker recent_avg earlier_avg shift mover_rank",
        expected,
        news_store=rows,
    )


def test_volume_at_exactly_three_stddevs_is_not_a_spike(check):
    # Four articles on each of 15 days out of 30 give a mean of 2 and a standard deviation of 2.
    baseline_dates = [f"03-{day:02d}" for day in range(1, 16)] * 4
    rows = [
        at(time, ticker=ticker)
        for ticker, count in (("AT", 8), ("OVER", 9))
        for time in baseline_dates + ["03-31"] * count
    ]
    columns = "ticker news_day article_count baseline_mean baseline_stddev"
    check(
        "news_volume_spikes",
        columns,
        [("OVER", march_date(31), 9, 2.0, 2.0)],
        news_store=store(*rows),
    )


def test_neutral_days_do_not_break_a_streak(check):
    rows = store(
        at("03-01", 0.05),
        at("03-02", 0.049),
        at("03-04", 0.3),
        at("03-09", -0.05),
        at("03-10", 0.2),
    )
    expected = [
        (march_date(9), "negative", march_date(4), 2),
        (march_date(10), "positive", march_date(9), 1),
    ]
    check(
        "sentiment_reversals",
        "news_day new_label previous_day streak_days",
        expected,
        news_store=rows,
    )


def test_trailing_window_start_is_inclusive_with_utc_offsets_and_whitespace(check):
    times = [
        "03-31T12:00:00Z",
        "03-30T12:00:00Z",
        "03-30T11:59:59Z",
        "02-28T18:00:00-18:00",
        "03-02T05:59:59+18:00",
    ]
    padded_rows = [
        {"published_at": f"{whitespace}2025-03-24T12:00:00Z "}
        for whitespace in ("\t", "\N{IDEOGRAPHIC SPACE}")
    ]
    expected = [(0, 1), (1, 1), (2, 7), (3, 30), (5, 7), (6, 7)]
    check(
        "trailing_news",
        "ingest_seq window_days",
        expected,
        news_store=store(*map(at, times), *padded_rows, at(None)),
    )


def test_top_headlines_are_deduplicated_and_break_ties_by_recency(check):
    positive_rows = [at("03-30", 0.9, title="Up"), at("03-31", 0.8, title=" UP")]
    positive_rows += [at("03-24", 0.7), at("03-25", 0.7), at("03-31")]
    rows = store(
        *positive_rows,
        at("03-31", -0.05),
        at("03-31", -0.04),
        at("03-23", -0.9),
        at("03-31", -0.9, title=" "),
    )
    expected = [
        ("positive", 1, 0),
        ("positive", 2, 3),
        ("positive", 3, 2),
        ("negative", 1, 5),
    ]
    check("top_headlines", "side headline_rank ingest_seq", expected, news_store=rows)


def test_drivers_sum_valences_after_applying_modifiers(check):
    rows = store(
        {"title": "good and very good!"},
        {"title": "not good"},
        {"title": "weak but great"},
    )
    expected = [
        ("great", 1, 1, 4.5, 1),
        ("good", 3, 2, 2.813, 2),
        ("weak", 1, 1, -1.0, 3),
    ]
    check(
        "sentiment_drivers",
        "token occurrences article_count contribution driver_rank",
        expected,
        news_store=rows,
    )


def test_headline_and_body_are_scored_independently(check):
    rows = corpus(
        {"title": "good or not", "description": "weak"},
        {"title": "good", "content": "great"},
        {"title": "good", "description": " "},
        {"title": "good", "content": "weak", "lang": "EN"},
    )
    check(
        "headline_body_conflicts",
        "article_id title_score body_score",
        [(0, 0.4588, -0.4588)],
        article_corpus=rows,
    )


def test_term_in_one_percent_of_headlines_is_frequent(check):
    titles = ["Up, up"] * 396 + ["rare-2"] * 3 + ["rare once", None]
    rows = store(
        *[{"title": title} for title in titles],
        {"title": "up", "sentiment_label": "Positive"},
    )
    expected = [("positive", "up", 396, 400), ("positive", "rare", 4, 400)]
    check(
        "frequent_headline_terms",
        "sentiment_label term estimated_count title_count",
        expected,
        news_store=rows,
    )


def test_source_profiles_include_rollup_totals(check):
    source_scores = [
        ("X", "AAA", 0.2),
        ("X", "BBB", 0.4),
        ("Y", "AAA", NAN),
        ("Y", "AAA", 0.9),
        (None, "AAA", 0.0),
    ]
    rows = store(
        *[
            at(None, score, source_name=source, ticker=ticker)
            for source, ticker, score in source_scores
        ]
    )
    expected = [
        ("X", "AAA", 1, 0.2, 1 / 3),
        ("X", "BBB", 1, 0.4, 1.0),
        ("Y", "AAA", 2, 0.9, 2 / 3),
    ]
    expected += [
        ("X", None, 2, 0.3, 0.5),
        ("Y", None, 2, 0.9, 0.5),
        (None, None, 4, 0.5, 1.0),
    ]
    columns = "source_name ticker article_count avg_sentiment coverage_share"
    check("source_sentiment_profile", columns, expected, news_store=rows)


def test_syndication_requires_at_least_two_distinct_urls(check):
    articles = [
        ("Deal", "u", None),
        (" DEAL", " u ", "X"),
        ("deal", "U", "X"),
        ("Solo", "s", "X"),
        ("Solo", " ", "Y"),
    ]
    rows = store(
        *[
            {"title": title, "url": url, "source_name": source}
            for title, url, source in articles
        ]
    )
    columns = "title first_seq first_source row_count url_count source_count"
    check("syndicated_stories", columns, [("Deal", 0, None, 3, 2, 1)], news_store=rows)


def test_revisions_use_only_the_latest_fetch(check):
    rows = store(
        {"url": "a", "title": "First"}, {"url": "b", "title": "Same", "description": ""}
    )
    pages = [
        make_response_page(
            1, [make_api_article("a", "Second"), make_api_article("b", "Undone")]
        )
    ]
    pages += [
        make_response_page(
            2, [make_api_article("a", "first"), make_api_article("b", "Same")]
        )
    ]
    expected = [("title", 0, 2, "First", "first"), ("description", 1, 2, "", None)]
    columns = "field_name ingest_seq run_id stored_text fetched_text"
    check("article_revisions", columns, expected, news_store=rows, response_pages=pages)


def test_co_mentions_count_each_article_once(check):
    ticker_urls = zip(
        "AABCABBAC", ["u", "u", " u", "u", "v", "v", "V", "", ""], strict=True
    )
    rows = store(*[{"ticker": ticker, "url": url} for ticker, url in ticker_urls])
    expected = [("A", "B", 2, 2 / 3), ("A", "C", 1, 1 / 2), ("B", "C", 1, 1 / 3)]
    check(
        "ticker_co_mentions",
        "ticker_a ticker_b shared_count overlap",
        expected,
        news_store=rows,
    )


def test_alias_containing_another_alias_has_no_exclusive_matches(check):
    rows = corpus(
        {"title": "Alpha Inc. up"},
        {"title": "alpha", "lang": "es"},
        {"title": "$AAA", "content": "Alphas"},
    )
    expected = [
        ("AAA", "aaa", 1, 1),
        ("AAA", "alpha", 2, 1),
        ("AAA", "alpha inc", 1, 0),
        ("BBB", "bbb", 0, 0),
    ]
    check(
        "alias_yield",
        "ticker phrase article_count sole_count",
        expected,
        article_corpus=rows,
        **WATCHLIST_TABLES,
    )


def test_ticker_is_silent_after_more_than_seven_days_without_news(check):
    rows = store(
        at("03-24"), at("03-23T23:59:59Z", ticker="BBB"), at("03-31", ticker="ZZZ")
    )
    expected = [
        ("AAA", True, 1, "active"),
        ("BBB", False, 1, "silent"),
        ("ZZZ", True, 1, "unwatched"),
    ]
    tables = WATCHLIST_TABLES | {
        "watchlist": [*WATCHLIST_TABLES["watchlist"], (3, "ccc")],
        "news_store": rows,
    }
    expected.append(("CCC", False, 0, "no_news"))
    check(
        "watchlist_coverage",
        "ticker has_name article_count coverage",
        expected,
        **tables,
    )


def test_unwatched_companies_match_only_english_articles_in_period(check):
    rows = corpus(
        {"title": "Zeta is good", "source_name": "X"},
        {
            "title": "ZZZ and Alpha",
            "source_name": "X",
            "published_at": "2025-03-31T23:59:59Z",
        },
        {"title": "Zeta", "published_at": "2025-02-28"},
        {"title": "Zeta", "lang": "de"},
    )
    columns = "symbol article_count source_count avg_sentiment news_rank"
    check(
        "unwatched_companies_in_news",
        columns,
        [("ZZZ", 2, 1, 0.229, 1)],
        article_corpus=rows,
        **WATCHLIST_TABLES,
    )


def test_article_indexed_after_last_update_is_not_counted_as_missed(check):
    findable_rows = [
        {"url": " a"},
        {"url": "b"},
        {"url": "b", "indexed_at": datetime(2025, 3, 24)},
        {"url": ""},
    ]
    rows = corpus(
        *[
            {"title": "Alpha"} | row
            for row in [
                *findable_rows,
                {"url": "c", "indexed_at": datetime(2025, 3, 24, 1)},
            ]
        ]
    )
    tables = WATCHLIST_TABLES | {
        "article_corpus": rows,
        "news_store": store({"url": "a "}, {"url": "b", "ticker": "BBB"}),
    }
    check(
        "missed_articles",
        "ticker findable_count missed_count recall",
        [("AAA", 2, 1, 0.5)],
        **tables,
    )


def test_search_is_truncated_when_article_count_is_below_total_results(check):
    first_page = make_response_page(1, body='{"totalResults": 5, "articles": [{}, {}]}')
    pages = [
        first_page,
        first_page,
        make_response_page(1, [{}], page_no=2),
        make_response_page(1, page_no=3, **SERVER_ERROR),
        make_response_page(2, [{}]),
    ]
    columns = "run_id total_results landed_count missing_count"
    check("truncated_intervals", columns, [(1, 5, 3, 2)], response_pages=pages)


def test_outcomes_and_priorities_after_a_rate_limit(check):
    pages = [
        make_response_page(
            1,
            [
                make_api_article("u", "x"),
                make_api_article("u", "y"),
                make_api_article("v", "x"),
            ],
        )
    ]
    pages += [
        make_response_page(1, ticker_ord=2, symbol="bbb", **RATE_LIMITED),
        make_response_page(1, [{}], ticker_ord=3, symbol="ccc"),
    ]
    pages += [
        make_response_page(2, [{}]),
        make_response_page(2, ticker_ord=2, symbol="bbb", **SERVER_ERROR),
    ]
    expected = [
        (1, "AAA", "fetched", 2),
        (1, "BBB", "rate_limited", 0),
        (1, "CCC", "skipped", 0),
    ]
    expected += [(2, "AAA", "failed", 0), (2, "BBB", "failed", 0)]
    check(
        "run_ticker_outcomes",
        "run_id ticker outcome retrieved_count",
        expected,
        response_pages=pages,
    )
    expected_priorities = [("BBB", None, 2, 1), ("AAA", march_date(6), 1, 2)]
    check(
        "fetch_priorities",
        "ticker fetched_through missed_runs priority",
        expected_priorities,
        response_pages=pages,
        **WATCHLIST_TABLES,
    )


def reviews(*annotations):
    reviewed_at = datetime(2025, 4, 1)
    return [
        (review_id, article_id, "AAA", tone, True, reviewed_at)
        for review_id, (article_id, tone) in enumerate(annotations)
    ]


def test_scorer_agreement_uses_latest_valid_review(check):
    review_rows = reviews(
        (0, "negative"),
        (0, "positive"),
        (0, "mixed"),
        (1, "positive"),
        (2, "neutral"),
        (9, "negative"),
    )
    counts = {
        ("positive", "positive"): (1, 0.5),
        ("positive", "negative"): (1, 0.5),
        ("neutral", "unscored"): (1, 1.0),
    }
    expected = [
        (
            tone,
            label,
            *counts.get((tone, label), (0, None if tone == "negative" else 0.0)),
        )
        for tone in ("positive", "neutral", "negative")
        for label in ("positive", "neutral", "negative", "unscored")
    ]
    tables = {
        "article_corpus": corpus({"title": "good"}, {"title": "bad"}, {}),
        "article_reviews": review_rows,
    }
    check(
        "scorer_agreement",
        "human_tone scored_label article_count tone_share",
        expected,
        **tables,
    )


def test_threshold_tuning_breaks_ties_by_lowest_thresholds(check):
    # The scores are 0.4588, 0.6124, -0.3612 and -0.5423.
    rows = corpus(*[{"title": title} for title in ("good", "great", "loss", "bad")])
    review_rows = reviews(*enumerate(["neutral", "positive", "neutral", "negative"]))
    expected = [
        (
            pos_cut,
            neg_cut,
            (pos_cut > 45) + (pos_cut <= 60) + (neg_cut > 35) + (neg_cut <= 50),
            (pos_cut, neg_cut) == (50, 40),
        )
        for pos_cut in range(5, 100, 5)
        for neg_cut in range(5, 100, 5)
    ]
    columns = "positive_cut negative_cut train_correct chosen"
    check(
        "tune_label_thresholds",
        columns,
        expected,
        article_corpus=rows,
        article_reviews=review_rows,
    )


LATE_ARRIVAL = {"stored_at": datetime(2025, 3, 25)}


def test_late_rows_retract_an_alert(check):
    on_time_rows = [at("03-04T06:00:00Z", -0.05)] * 3 + [at("03-04T06:00:00Z", NAN)]
    rows = store(*on_time_rows, *[at("03-04T18:00:00Z", -0.04, **LATE_ARRIVAL)] * 3)
    expected = [(datetime(2025, 3, 3, 12), 3, 3), (datetime(2025, 3, 3, 18), 3, 3)]
    check(
        "stream_negative_news_alerts",
        "window_start scored_count negative_count",
        expected,
        news_store=rows,
    )


def test_late_row_merges_bursts_at_a_gap_of_exactly_sixty_minutes(check):
    on_time_rows = map(
        at, ["03-04T23:00:00Z", "03-05T01:00:00Z", "03-05T02:00:01Z", "03-05T02:00:01Z"]
    )
    rows = store(*on_time_rows, at("03-05T00:00:00Z", 0.2, **LATE_ARRIVAL))
    expected = [(datetime(2025, 3, 4, 23), datetime(2025, 3, 5, 1), 3, 0.4)]
    check(
        "stream_news_bursts",
        "first_time last_time article_count avg_sentiment",
        expected,
        news_store=rows,
    )


def test_health_and_sightings_deduplicate_pages(check):
    before_ten_am = datetime(2025, 3, 25, 9, 59, 59)
    ten_am = datetime(2025, 3, 25, 10)
    full_page = make_response_page(
        1, [make_api_article("u", "x")] * 100, fetched_at=before_ten_am
    )
    pages = [
        full_page,
        full_page,
        make_response_page(1, ticker_ord=2, fetched_at=before_ten_am, **RATE_LIMITED),
    ]
    pages += [
        make_response_page(3, fetched_at=before_ten_am, **SERVER_ERROR),
        make_response_page(2, [make_api_article("u", "x")], fetched_at=ten_am),
    ]
    pages += [
        make_response_page(
            1, [make_api_article(" u", "y")], interval_idx=1, fetched_at=ten_am
        )
    ]
    expected_health = [
        (datetime(2025, 3, 25, 9), 1, 1, 1, 100, 1),
        (ten_am, 2, 0, 0, 2, 0),
    ]
    columns = (
        "hour_start ok_count rate_limited_count error_count article_count full_count"
    )
    check("stream_response_health", columns, expected_health, response_pages=pages)
    columns = "first_seen last_seen sighting_count run_count"
    check(
        "stream_article_sightings",
        columns,
        [(before_ten_am, ten_am, 102, 2)],
        response_pages=pages,
    )
