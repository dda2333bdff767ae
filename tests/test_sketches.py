"""Tests comparing sketch-based approximations with exact results."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, lit

from tests.builders import NOON
from tests.comparing import assert_same_rows, run_reference_sql
from tickertone.analytics import sketches
from tickertone.operators.dating import with_published_time
from tickertone.plans import analyses
from tickertone.sources.tables import Tables


def assert_quantile(values, quantile, estimate):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + 0.002) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - 0.002) * len(
        values
    )


def test_approx_ticker_reach(spark, any_dir):
    groups = defaultdict(list)
    for row in run_reference_sql("anchored_store", any_dir):
        windows = [
            f"{days}d" for days in (1, 7, 30) if (row["window_days"] or 31) <= days
        ]
        for window in [*windows, "total"] if row["ticker"] is not None else []:
            groups[row["ticker"], window].append(row)
    actual = {
        (row.ticker, row.window_name): row
        for row in analyses.approx_ticker_reach(spark, any_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        exact_counts = [
            len({(row[name] or "").strip() for row in rows} - {""})
            for name in ("url", "source_name", "author")
        ]
        assert actual[key].article_count == len(rows)
        assert list(actual[key][3:]) == pytest.approx(exact_counts, rel=0.05)


def test_approx_score_quantiles(spark, any_dir):
    scores_by_ticker = defaultdict(list)
    for row in run_reference_sql("dated_store", any_dir):
        if row["ticker"] is not None and row["sentiment_score"] is not None:
            scores_by_ticker[row["ticker"]].append(row["sentiment_score"])
            scores_by_ticker[None].append(row["sentiment_score"])
    actual = analyses.approx_score_quantiles(spark, any_dir).collect()
    assert {row.ticker: row.scored_count for row in actual} == {
        ticker: len(scores) for ticker, scores in scores_by_ticker.items()
    }
    for row in actual:
        for percentile in (5, 25, 50, 75, 95):
            assert_quantile(
                scores_by_ticker[row.ticker],
                percentile / 100,
                row[f"p{percentile:02d}"],
            )


def test_approx_arrival_delay(spark, any_dir):
    delays_by_source = defaultdict(list)
    for row in (
        with_published_time(Tables(spark, any_dir).corpus())
        .dropna(subset="published_time")
        .collect()
    ):
        delays_by_source[row.source_name].append(
            (row.indexed_at - row.published_time) // timedelta(seconds=1)
        )
    actual = analyses.approx_arrival_delay(spark, any_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(name, len(delays)) for name, delays in delays_by_source.items()],
    )
    for row in actual:
        delays = delays_by_source[row.source_name]
        assert row.beyond_lookback_count == sum(delay > 30 * 86_400 for delay in delays)
        for percentile in (50, 90, 99):
            assert_quantile(delays, percentile / 100, row[f"p{percentile}_seconds"])


def test_estimates_stay_accurate_when_input_far_exceeds_sketch_size(spark):
    row_count, id_col = 300_000, col("id")
    news_df = spark.range(row_count, numPartitions=16).select(
        lit("AAA").alias("ticker"),
        lit(NOON).alias("published_at"),
        id_col.cast("string").alias("url"),
        floor(id_col / 30).cast("string").alias("source_name"),
        lit(" ").alias("author"),
        (id_col / row_count).alias("sentiment_score"),
    )
    for row in sketches.approx_ticker_reach(news_df).collect():
        assert list(row[3:]) == pytest.approx([row_count, row_count / 30, 0], rel=0.05)
    for row in sketches.approx_score_quantiles(news_df).collect():
        assert list(row[2:]) == pytest.approx([0.05, 0.25, 0.5, 0.75, 0.95], abs=0.002)
