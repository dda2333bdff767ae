"""Tests for classifying landed API response pages. The malformed bodies are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import Observation

from tests.builders import (
    RATE_LIMITED,
    SERVER_ERROR,
    create_df,
    make_response_page,
    make_api_article,
)
from tests.comparing import assert_same_rows
from tickertone.operators.responses import (
    get_accepted_pages,
    classify_responses,
    fetched_batches,
    scan_article_pages,
)
from tickertone.sources.schemas import RESPONSE_PAGES


def articles(count, prefix="u"):
    return [make_api_article(f"{prefix}{i}", "Title") for i in range(count)]


def test_classifies_response_outcomes(spark):
    error = ("error", None, None)
    cases = {
        (200, ' {"articles": [{}, null], "other": [1]}\n'): ("ok", None, 2),
        (200, '{"articles": "none", "totalResults": "x", "code": "rateLimited"}'): (
            "ok",
            None,
            0,
        ),
        (
            200,
            '{"articles": [], "articles": [{"url": "w", "zz": 1, "zz": {"a": 1, "a": 2}}]}',
        ): ("ok", None, 1),
        (429, '{"code": "a", "code": "b"}'): ("rate_limited", "b", None),
        **{
            (200, f'{{"articles": [{{}}]}}{suffix}'): error
            for suffix in (',"x":1', ",{}", "]", ',{"seal":""}]', ",")
        },
        (429, "{}"): ("rate_limited", None, None),
        (400, '{"code": 7, "message": "you are rateLimited"}'): (
            "rate_limited",
            None,
            None,
        ),
        (401, '{"code": "ratelimited"}'): ("error", "ratelimited", None),
        (None, '{"code": "rateLimited"}'): ("error", "rateLimited", None),
        (429, "<html>rateLimited</html>"): error,
        **{
            (200, body): error
            for body in (
                None,
                "",
                "null",
                "[{}]",
                "{} x",
                "{}{}",
                "{}}",
                "{'a': 1}",
                '{"a": []',
            )
        },
    }
    pages = [
        make_response_page(run_id, http_status=status, body=body)
        for run_id, (status, body) in enumerate(cases)
    ]
    classified_df = classify_responses(create_df(spark, RESPONSE_PAGES, pages * 2))
    expected = [
        (run_id, *classification)
        for run_id, classification in enumerate(cases.values())
    ]
    assert_same_rows(
        classified_df.select("run_id", "outcome", "error_code", "article_count"),
        expected,
    )


def test_corrupted_body_is_parsed_iff_it_is_valid_json(spark):
    rng = Random(1)
    valid_body = make_response_page(
        1, [make_api_article("u\\1", 'a "b" é\n'), None, {"other": [1, {"deep": 2.5}]}]
    )["body"]
    bodies = [valid_body[:length] for length in range(len(valid_body) + 1)]
    for pos in rng.choices(range(len(valid_body)), k=3000):
        bodies.append(
            valid_body[:pos]
            + rng.choice(["", *'{}[]",:\\ \n0x/'])
            + valid_body[pos + rng.randrange(2) :]
        )

    def count_articles(body):
        try:
            return len(json.loads(body).get("articles", []))
        except ValueError:
            return None

    pages_df = create_df(
        spark,
        RESPONSE_PAGES,
        [make_response_page(run_id, body=body) for run_id, body in enumerate(bodies)],
    )
    expected_counts = list(enumerate(map(count_articles, bodies)))
    assert_same_rows(
        classify_responses(pages_df).select("run_id", "article_count"), expected_counts
    )
    assert_same_rows(
        scan_article_pages(pages_df).groupBy("run_id").count(),
        [row for row in expected_counts if row[1]],
    )


@pytest.mark.parametrize(
    ("max_pages", "accepted"), [(1, [1]), (2, [1, 2]), (5, [1, 2, 3])]
)
def test_pagination_stops_after_first_partial_page(spark, max_pages, accepted):
    page_sizes = {1: 100, 2: 100, 3: 40, 4: 100}
    pages = [
        make_response_page(1, articles(size, f"p{page_no}-"), page_no=page_no)
        for page_no, size in page_sizes.items()
    ]
    pages_df = create_df(
        spark,
        RESPONSE_PAGES,
        [*pages, pages[0], make_response_page(1, page_no=5, **SERVER_ERROR)],
    )
    assert_same_rows(
        get_accepted_pages(pages_df, max_pages).select("page_no"), zip(accepted)
    )
    assert fetched_batches(pages_df, max_pages).count() == sum(
        page_sizes[page_no] for page_no in accepted
    )


def test_rate_limit_keeps_earlier_tickers_and_error_discards_run(spark):
    def make_run_pages(run_id, first_failure, second_failure):
        ok_pages = [
            make_response_page(run_id, ticker_ord=ticker_ord)
            for ticker_ord in (1, 2, 4)
        ]
        first_failed_page = make_response_page(
            run_id, ticker_ord=2, interval_idx=1, **first_failure
        )
        return [
            *ok_pages,
            first_failed_page,
            make_response_page(run_id, ticker_ord=3, **second_failure),
        ]

    pages_df = create_df(
        spark,
        RESPONSE_PAGES,
        make_run_pages(1, RATE_LIMITED, SERVER_ERROR)
        + make_run_pages(2, SERVER_ERROR, RATE_LIMITED),
    )
    assert_same_rows(
        get_accepted_pages(pages_df).select("run_id", "ticker_ord"), [(1, 1)]
    )


def test_scan_counts_each_unreadable_page_once(spark):
    pages = [
        make_response_page(1, articles(2)),
        make_response_page(2, **SERVER_ERROR),
        make_response_page(3, **RATE_LIMITED),
    ]
    observation = Observation()
    pages_df = create_df(
        spark, RESPONSE_PAGES, pages * 2 + [make_response_page(4, body="{")]
    )
    assert len(scan_article_pages(pages_df, observation).collect()) == 2
    assert observation.get == {"unreadable": 2}


def test_scan_preserves_null_articles_and_sources(spark):
    page = make_response_page(
        1,
        [
            make_api_article("", 'A "quoted"\nline'),
            None,
            {"source": None, "title": "B"},
        ],
        symbol="aaa ",
    )
    articles_df = scan_article_pages(create_df(spark, RESPONSE_PAGES, [page, page]))
    expected = [
        (0, "AAA ", "Daily Example", 'A "quoted"\nline', ""),
        (1, "AAA ", None, None, None),
        (2, "AAA ", None, "B", None),
    ]
    assert_same_rows(
        articles_df.select("pos", "ticker", "source_name", "title", "url"), expected
    )
