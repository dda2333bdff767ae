"""Tests for column expressions, using Python's string, datetime and hash functions as the reference."""

import hashlib
import sys
from datetime import UTC, datetime, timedelta, timezone
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import evaluate, create_df
from tests.comparing import assert_same_rows
from tickertone.functions import keys, names, scores, text, times

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
LOCAL_TIMES = st.datetimes(datetime(1600, 1, 1), datetime(2200, 1, 1))


def test_whitespace_handling_matches_python(spark):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    padded = [
        f"{space}a{space}{space}b{space}"
        for space in [*spaces, "\N{ZERO WIDTH SPACE}", "\x00"]
    ]
    assert sorted(text.WHITE_SPACE) == spaces
    assert evaluate(spark, text.strip("x"), padded) == [
        value.strip() for value in padded
    ]
    assert evaluate(spark, text.split_on_whitespace("x"), padded) == [
        value.split() for value in padded
    ]


def test_words_extracts_alphanumeric_tokens(spark):
    actual = evaluate(spark, text.words("x"), ["Ñandú's Q2_2025—計画", " - ", None])
    assert actual == [["ñandú", "s", "q2", "2025", "計画"], [], None]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(*[st.none() | st.text("aBß|İΣé \t\x85\xa0", max_size=6)] * 4),
        min_size=40,
        max_size=60,
    )
)
def test_keys_are_sha256_of_normalised_fields(spark, rows):
    def hash_fields(*fields):
        return hashlib.sha256("|".join(fields).encode()).hexdigest()

    expected = []
    for row in rows:
        ticker, url, title, published_at = (value or "" for value in row)
        news_id = hash_fields(ticker.upper(), url.strip(), published_at.strip())
        expected.append(
            (
                news_id,
                hash_fields(
                    ticker.strip().upper(), title.strip().lower(), published_at.strip()
                ),
            )
        )
    articles_df = create_df(
        spark, "ticker string, url string, title string, published_at string", rows
    )
    assert_same_rows(articles_df.select(keys.news_id(), keys.article_key()), expected)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(LOCAL_TIMES, st.integers(-18 * 60, 18 * 60)), min_size=40))
def test_timestamps_with_offsets_are_converted_to_utc(spark, cases):
    timestamps = [
        local.replace(tzinfo=timezone(timedelta(minutes=offset)))
        for local, offset in cases
    ]
    parsed = evaluate(
        spark, times.parse_timestamp("x"), [ts.isoformat() for ts in timestamps]
    )
    assert parsed == [ts.astimezone(UTC).replace(tzinfo=None) for ts in timestamps]


def test_parses_supported_timestamp_formats(spark):
    cases = {
        "2025-03-04": datetime(2025, 3, 4),
        "\xa02025-03-04 09:30:00\n": datetime(2025, 3, 4, 9, 30),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-04T00:00:00-00:30": datetime(2025, 3, 4, 0, 30),
        "2024-02-29T23:59:59.999999999Z": datetime(2024, 2, 29, 23, 59, 59, 999_999),
    }
    assert evaluate(spark, times.parse_timestamp("x"), cases) == list(cases.values())


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "today",
        "12:00:00",
        "04/03/2025",
        "1741080600",
        "2025",
        "2025-02-30",
        "0000-01-01",
    ]
    suffixes = [
        "Z",
        "T09:30",
        "T09:30:60Z",
        "T24:00:00",
        "T09:30:00+18:01",
        "T09:30:00+0100",
        "T09:30:00.",
        "t09:30:00",
    ]
    assert set(
        evaluate(
            spark,
            times.parse_timestamp("x"),
            texts + [f"2025-03-04{suffix}" for suffix in suffixes],
        )
    ) == {None}


def test_seconds_between_rounds_down(spark):
    start = datetime(2025, 3, 9, 2)
    end_times = [start + timedelta(seconds=offset) for offset in (-0.5, 0, 0.5, 7200)]
    elapsed = times.seconds_between(times.timestamp_literal(start), col("x"))
    assert evaluate(spark, elapsed, end_times, "timestamp_ntz") == [-1, 0, 0, 7200]


def test_base_name_strips_multiple_company_suffixes(spark):
    cases = {
        "Zorvex Corporation": "Zorvex",
        "ZorvexLabs, Inc.": "ZorvexLabs",
        " Zorvex\tCo.  LTD.": "Zorvex",
        "Zorvex Inc , Holdings": "Zorvex",
        "Zorvex & Co.": "Zorvex &",
        "Zorvex S.A.": "Zorvex",
        "Inc.": "",
        " ": None,
        **{
            name: name
            for name in ("Zorvex S.A.C.I.", "Zorvex N.V.", "Zorvisa", "Co Op Bank")
        },
    }
    assert evaluate(spark, names.base_name(names.clean_name("x")), cases) == list(
        cases.values()
    )


def test_thresholds_are_inclusive_for_labels_and_exclusive_for_highlights(spark):
    values = [0.0501, 0.05, 0.0499, -0.05, -0.0501, float("nan"), None]
    score = scores.nan_to_null("x")
    labels = ["positive", "positive", "neutral", "negative", "negative", None, None]
    assert evaluate(spark, scores.score_to_label(score), values, "double") == labels
    colours = ["green", None, None, None, "red", None, None]
    assert (
        evaluate(spark, scores.score_to_highlight(score), values, "double") == colours
    )


def test_mean_score_uses_exact_half_even_rounding(spark):
    cases = [
        (total, count) for total in range(-10_000, 10_001, 5) for count in (1, 3, 7)
    ]
    sums_df = create_df(spark, "total bigint, count bigint", cases)
    means_df = sums_df.withColumn(
        "mean", scores.mean_score_from_units(col("total"), col("count"))
    )
    assert_same_rows(
        means_df,
        [
            (total, count, round(Fraction(total, 10 * count)) / 1000)
            for total, count in cases
        ],
    )
