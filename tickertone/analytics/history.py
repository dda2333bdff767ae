"""Point-in-time ticker summaries as of the end of each past day.

Recomputing the summary for each day would multiply the work by the number of days. Because the anchor only
moves forward, a row enters a window on the day it is stored and expires from it at most once. Each row
therefore emits a positive delta on ingestion and a negative delta when it expires from each window.
Cumulative sums over these deltas give the summary for every day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    explode,
    lead,
    sequence,
    sort_array,
    struct,
    when,
)

from tickertone.functions import times
from tickertone.operators.columns import union_batches
from tickertone.operators.scaling import broadcast_if_small
from tickertone.operators.summary import (
    SCORE_METRICS,
    ADDITIVE_METRICS,
    WINDOW_DAYS,
    summary_columns,
    sum_metrics,
    with_row_metrics,
)
from tickertone.scratch import materialize


def _candidate_expiry_days(calendar: Column, days: int) -> Column:
    """Return the few ingestion days on which rows published on ``news_day`` can expire from the window.

    These are the days whose latest article is dated ``news_day + days``, plus the first day whose latest
    article is dated after that.
    """
    cutoff_date = date_add("news_day", days)
    on_cutoff = F.filter(calendar, lambda day: day.newest.cast("date") == cutoff_date)
    after_cutoff = F.filter(calendar, lambda day: day.newest.cast("date") > cutoff_date)
    return concat(on_cutoff, F.slice(after_cutoff, 1, 1))


def _expiry_day(days: int) -> Column:
    """Return the first day on which a row is in the store but outside the window, or null if it never expires."""
    expires_at = col("published_time") + times.days(days)
    first_expired_day = array_min(
        F.filter(f"exits_{days}d", lambda day: day.newest > expires_at)
    ).as_of
    never_in_window = expires_at.isNull() | (first_expired_day < col("as_of"))
    return when(never_in_window, col("as_of")).otherwise(first_expired_day)


def _compute_daily_deltas(cohorts: DataFrame, window_days: Sequence[int]) -> DataFrame:
    """Compute the net change in each metric per ticker and day."""

    def build_window_deltas(days: int, sign: int) -> list[Column]:
        return [(col(name) * sign).alias(f"{name}_{days}d") for name in SCORE_METRICS]

    positive_deltas = [
        delta for days in window_days for delta in build_window_deltas(days, 1)
    ]
    additions = cohorts.select("ticker", "as_of", *ADDITIVE_METRICS, *positive_deltas)
    expirations = [
        cohorts.select(
            "ticker",
            col(f"exit_{days}d").alias("as_of"),
            *build_window_deltas(days, -1),
        )
        for days in window_days
    ]
    deltas = union_batches(additions, *expirations).filter(col("as_of").isNotNull())
    return deltas.groupBy("ticker", "as_of").agg(*sum_metrics(additions.columns[2:]))


def point_in_time_summary(
    news: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """For each ingestion date ``as_of``, summarise the rows stored on or before that date."""
    row_metrics = with_row_metrics(news).withColumns(
        {
            "as_of": col("stored_at").cast("date"),
            "news_day": col("published_time").cast("date"),
        }
    )
    dates = materialize(
        row_metrics.groupBy("as_of", "news_day").agg(
            F.max("published_time").alias("newest")
        )
    )
    ingestion_days = dates.groupBy("as_of").agg(F.max("newest").alias("newest"))
    calendar = ingestion_days.agg(
        sort_array(collect_list(struct("as_of", "newest")))
    ).scalar()
    expiry_candidates = (
        dates.select("news_day").distinct().withColumn("calendar", calendar)
    )
    expiry_candidates = expiry_candidates.select(
        "news_day",
        *[
            _candidate_expiry_days(col("calendar"), days).alias(f"exits_{days}d")
            for days in window_days
        ],
    )

    cohorts = (
        row_metrics.filter(col("ticker").isNotNull())
        .join(broadcast_if_small(expiry_candidates), "news_day", "left")
        .groupBy(
            "ticker",
            "as_of",
            *[_expiry_day(days).alias(f"exit_{days}d") for days in window_days],
        )
        .agg(*sum_metrics())
    )
    deltas = _compute_daily_deltas(materialize(cohorts), window_days)

    cumulative_window = Window.partitionBy("ticker").orderBy("as_of")
    valid_to = coalesce(
        date_sub(lead("as_of").over(cumulative_window), 1),
        dates.agg(F.max("as_of")).scalar(),
    )
    running_totals = deltas.select(
        "ticker",
        sequence("as_of", valid_to).alias("valid_on"),
        *[
            F.sum(name).over(cumulative_window).alias(name)
            for name in deltas.columns[2:]
        ],
    )
    summaries = running_totals.select(
        explode("valid_on").alias("as_of"), "ticker", *summary_columns(window_days)
    )
    return summaries.join(
        broadcast_if_small(ingestion_days.select("as_of")), "as_of", "left_semi"
    )
