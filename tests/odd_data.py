"""Generate random tables from small pools of edge-case values, so duplicates, ties and boundary values are common.

All data is synthetic, including the intentionally malformed response bodies and timestamps.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import RATE_LIMITED, SERVER_ERROR, make_response_page

VALENCES = {
    "good": 2.0,
    "great": 3.0,
    "bad": -2.5,
    "weak": -2.0,
    "loss": -1.5,
    "no": -0.7,
    ":)": 1.7,
    "naïve": -0.8,
}
MODIFIERS = {
    "very": "booster",
    "slightly": "dampener",
    "not": "negator",
    "no": "negator",
    "never": "negator",
}

_WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
_SYMBOLS = ["aaa", "AAA", "bb.b", "CC ", "007", "NA", "", ".", "ñu"]
_COMPANIES = [
    ("AAA", "Alpha  Works, Inc.", "Alpha Works Co. Ltd."),
    ("BB.B", f"{_WIDE_SPACE}Beta & Co.", " "),
    ("CC", "Alpha Works", None),
    ("NA", "Inc.", "Good"),
    ("ÑU", "Ñandú S.A.", "Tulip N.V."),
    ("zz", "Zeta Alpha Works plc", "Zeta"),
]
_TICKERS = [
    "AAA",
    "AAA",
    "AAA",
    "aaa",
    " AAA",
    "BB.B",
    "CC ",
    "007",
    "7",
    "NA",
    "",
    "a/b=c",
    "ÑU",
    None,
]
_WORDS = [
    *VALENCES,
    *MODIFIERS,
    *[
        "GOOD",
        "(bad)",
        "but",
        "BUT,",
        "butter",
        "no,",
        "great!!",
        "why??",
        "?",
        "\N{ROCKET}",
        "\r\n",
        _WIDE_SPACE,
    ],
    *[
        "Alpha",
        "works",
        "alpha-works",
        "$AAA",
        "Beta",
        "bb.b",
        "Zeta",
        "ñandú",
        "007",
        '"a,b"',
        "back\\slash",
    ],
]
_BLANK_VALUES = [None, "", " ", f"\t{_WIDE_SPACE}", "NA", "null"]
_EDGE_CASE_TIMESTAMPS = [
    *[
        None,
        "",
        "yesterday",
        "12:00:00",
        "2025-02-30",
        "2025-03-04T24:00:00Z",
        "1970-01-01T00:00:00Z",
    ],
    *[
        "1969-12-31T23:59:59.5Z",
        "2025-03-06",
        " 2025-03-09T02:30:00Z\n",
        "2025-03-10 23:30:00-03:00",
    ],
    *[
        "2025-03-01T00:00:00+00:30",
        "2025-03-30T23:59:59.999999999Z",
        "2025-03-31T00:00:00Z",
    ],
]
_EDGE_CASE_RESPONSES = [
    RATE_LIMITED,
    RATE_LIMITED,
    SERVER_ERROR,
    {"http_status": 403, "body": '{"message": "Paused after rateLimited replies"}'},
    {"http_status": 429, "body": "[]"},
    {"http_status": None, "body": '{"code": "rateLimited"}'},
    {"body": '{"articles": [{"title": "cut off'},
    {"body": '{"articles": null}'},
    {"body": "{\n}"},
    {"body": None},
]
_CSV_COLUMNS = [
    "Ticker",
    "source",
    "title",
    "description",
    "url",
    "publishedAt",
    "NewsID",
    "sentiment_score",
    "notes",
]


def _generate_text(rng: Random, max_words: int) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(_BLANK_VALUES)
    return " ".join(rng.choices(_WORDS, k=rng.randint(1, max_words)))


def _generate_article(rng: Random, day: int) -> dict:
    """Generate article fields, usually with an on-the-hour publication time shortly before ``day`` in March 2025."""
    published_at = datetime(2025, 3, day) - timedelta(
        hours=rng.choice([0, 0, 1, 2, 6, 24, 168, 720, -24])
    )
    return {
        "source_name": rng.choice(
            ["Daily", "daily", " Daily", "Wire", "Post", "", None]
        ),
        "author": rng.choice(["Kim", "Kim ", "Lee", *_BLANK_VALUES]),
        "title": rng.choice(
            [
                _generate_text(rng, 6),
                "Alpha Works looks good",
                " ALPHA WORKS LOOKS GOOD",
            ]
        ),
        "description": _generate_text(rng, 14),
        "url": rng.choice(
            [f"u{rng.randrange(150)}"] * 6 + ["u1", " u1", "U1", "", None]
        ),
        "published_at": (
            rng.choice(_EDGE_CASE_TIMESTAMPS[: 8 + day // 4])
            if rng.random() < 0.2
            else f"{published_at:%FT%TZ}"
        ),
        "content": _generate_text(rng, 14),
    }


def _generate_store_row(rng: Random, seq: int) -> dict:
    day = rng.choice([1, 2, 3, 8, 9, 9, 10, 11, 16, 24, 30, 31])
    article = _generate_article(rng, day)
    scores = [None, float("nan"), 0.05, -0.05, 0.0499, 0.0005, -0.0015, 1.5, -0.6, -0.6]
    return article | {
        "ingest_seq": seq,
        "ticker": rng.choice(_TICKERS),
        "content_snippet": article["content"],
        "news_id": rng.choice([None, f"{seq:064x}"]),
        "sentiment_score": rng.choice([*scores, rng.randint(-9999, 9999) / 10000]),
        "sentiment_label": rng.choice(
            ["positive", "neutral", "negative", "Positive", "", None]
        ),
        "stored_at": datetime(2025, 3, day) - timedelta(hours=rng.choice([6, 21.5])),
    }


def _generate_api_article(rng: Random) -> dict | None:
    article = _generate_article(rng, rng.choice([9, 10]))
    api_article = article | {
        "source": {"name": article["source_name"]},
        "publishedAt": article["published_at"],
    }
    return rng.choice(
        [api_article] * 12 + [api_article | {"source": None}, {"url": "u1"}, None]
    )


def _generate_response_pages(rng: Random) -> list[dict]:
    pages = []
    for run_id in range(1, 11):
        for ticker_ord in rng.sample(range(len(_SYMBOLS)), 4):
            for interval_idx, page_no in [
                (0, 1),
                (1, 1),
                (1, 2),
                (1, rng.choice([3, 4])),
            ]:
                articles = [
                    _generate_api_article(rng)
                    for _ in range(rng.choice([0, 3, 9, 100]))
                ]
                ok_response = {
                    "body": json.dumps(
                        {
                            "totalResults": rng.choice([0, 150, "9", None]),
                            "articles": articles,
                        }
                    )
                }
                page_key = {
                    "ticker_ord": ticker_ord,
                    "interval_idx": interval_idx,
                    "page_no": page_no,
                }
                fetched_at = datetime(2025, 3, 9) + timedelta(
                    minutes=30 * run_id + rng.randrange(60)
                )
                response = (
                    rng.choice(_EDGE_CASE_RESPONSES)
                    if rng.random() < 0.09
                    else ok_response
                )
                page = make_response_page(
                    run_id,
                    symbol=_SYMBOLS[ticker_ord],
                    fetched_at=fetched_at,
                    **page_key,
                    **response,
                )
                pages += [page] * rng.choice([1, 1, 1, 2])
    return pages


def _generate_csv_text(rng: Random) -> str:
    header = rng.sample(_CSV_COLUMNS, rng.randint(3, len(_CSV_COLUMNS)))
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(header)
    for _ in range(rng.choice([0, 5, 30])):
        row = _generate_store_row(rng, 1)
        row |= {
            "Ticker": row["ticker"],
            "source": row["source_name"],
            "publishedAt": row["published_at"],
        }
        row |= {"NewsID": row["news_id"], "notes": _generate_text(rng, 3)}
        writer.writerow([row[name] for name in header][: rng.choice([0, 2, 9, 9, 9])])
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all input tables. One third of the corpus shares the same title and publication timestamp."""
    rng = Random(seed)
    corpus = []
    for article_id in range(450):
        day = rng.randint(1, 31)
        duplicate_fields = {
            "title": "AAA is good",
            "published_at": "2025-03-11T00:00:00Z",
            "lang": "en",
        }
        metadata = {
            "article_id": article_id,
            "lang": rng.choice(["en"] * 5 + ["EN", "es", None]),
        }
        metadata["indexed_at"] = datetime(
            2025, 3, day, microsecond=rng.choice([0, 250_000])
        )
        corpus.append(
            _generate_article(rng, day)
            | metadata
            | (duplicate_fields if article_id < 150 else {})
        )
    reviews = [
        (
            review_id,
            rng.randrange(470),
            rng.choice(["AAA", "aaa", "BB.B", "NA"]),
            rng.choice(["positive", "neutral", "negative", "mixed", None]),
            rng.choice([True, False, None]),
            datetime(2025, 4, rng.randint(1, 2)),
        )
        for review_id in range(500)
    ]
    return {
        "watchlist": list(enumerate(_SYMBOLS)),
        "companies": _COMPANIES,
        "sentiment_lexicon": list(VALENCES.items()),
        "modifier_words": list(MODIFIERS.items()),
        "article_corpus": corpus,
        "response_pages": _generate_response_pages(rng),
        "news_store": [
            _generate_store_row(rng, seq) for seq in rng.sample(range(5000), 500)
        ],
        "csv_exports": [(0, "empty.csv", "")]
        + [(file_id, "news.csv", _generate_csv_text(rng)) for file_id in range(1, 12)],
        "article_reviews": reviews,
    }
