"""Plan search windows small enough that the page limit does not truncate results.

Matches are pre-aggregated by ticker and second. Split points do not depend on the data, so the windows that
could contain each second can be precomputed, and one aggregation covers several levels of bisection.
Times are integer second offsets from the start of the period; a window is the interval ``[low, high)``.
"""

from __future__ import annotations

from datetime import datetime, time
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count_if,
    element_at,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    stack,
    struct,
    when,
)

from tickertone.functions import times
from tickertone.operators.columns import union_batches
from tickertone.operators.matching import match_aliases
from tickertone.operators.responses import PAGE_SIZE
from tickertone.operators.search import (
    SearchPeriod,
    date_intervals,
    filter_language_dates,
)
from tickertone.scratch import materialize, materialize_with_metrics

_SECONDS_PER_DAY = 24 * 60 * 60
_LEVELS_PER_PASS = 7


def _midpoint(low: Column, high: Column) -> Column:
    return shiftright(low + high, 1)


def _needs_split(limit: int) -> Column:
    return (col("article_count") > limit) & (col("high") - col("low") > 1)


def _path() -> Column:
    """Build the bisection path: the current window, then the half containing ``second`` at each level.

    Uses a fold because the optimizer takes exponential time on the equivalent chain of projections.
    """

    def build_window(depth: Column, low: Column, high: Column) -> Column:
        return struct(depth, low, high).cast(
            "struct<split_depth: int, low: bigint, high: bigint>"
        )

    def append_child_window(path: Column, _: Column) -> Column:
        parent = element_at(path, -1)
        depth = parent.split_depth + 1
        midpoint = _midpoint(parent.low, parent.high)
        child = when(
            col("second") < midpoint, build_window(depth, parent.low, midpoint)
        )
        return array_append(
            path, child.otherwise(build_window(depth, midpoint, parent.high))
        )

    initial_path = array(build_window(col("split_depth"), col("low"), col("high")))
    return aggregate(
        sequence(lit(1), lit(_LEVELS_PER_PASS)), initial_path, append_child_window
    )


def _bisect_oversized_windows(per_second: DataFrame, limit: int) -> DataFrame:
    """Return both halves, with their article counts, of every oversized window on a ``path``."""
    midpoint = _midpoint(col("low"), col("high"))
    total = col("article_count")
    left_count = col("early_count")
    windows = (
        per_second.select(
            "ticker", "second", total, inline(F.slice("path", 1, _LEVELS_PER_PASS))
        )
        .groupBy("ticker", "split_depth", "low", "high")
        .agg(
            F.sum(total).alias("article_count"),
            F.sum(when(col("second") < midpoint, total).otherwise(0)).alias(
                "early_count"
            ),
        )
    )
    halves = stack(
        lit(2), "low", midpoint, left_count, midpoint, "high", total - left_count
    )
    return windows.filter(_needs_split(limit)).select(
        "ticker",
        (col("split_depth") + 1).alias("split_depth"),
        halves.alias("low", "high", "article_count"),
    )


def split_windows(
    matches: DataFrame, period: SearchPeriod, limit: int = PAGE_SIZE
) -> DataFrame:
    """Bisect each ticker's intervals until every window has at most ``limit`` matches or is one second long.

    Windows are start-inclusive and end-exclusive. The period ends at the start of its last date.
    """
    origin = times.timestamp_literal(datetime.combine(period.start, time()))
    step = period.step_days * _SECONDS_PER_DAY
    duration = period.days * _SECONDS_PER_DAY
    low, second = col("low"), col("second")
    root_columns = {"high": least(low + step, lit(duration)), "split_depth": lit(0)}

    offsets = matches.select(
        "ticker", times.seconds_between(origin, col("published_time")).alias("second")
    )
    counts = (
        offsets.filter(second.between(0, duration - 1))
        .groupBy("ticker", "second")
        .count()
    )
    per_second = (
        materialize(counts)
        .withColumnRenamed("count", "article_count")
        .withColumn("low", second - second % step)
    )
    all_intervals = date_intervals(
        per_second.select("ticker").distinct(), period
    ).select(
        "ticker",
        (col("interval_idx").cast("bigint") * step).alias("low"),
        lit(0).alias("article_count"),
    )
    intervals = all_intervals.unionByName(per_second.drop("second")).groupBy(
        "ticker", "low"
    )
    windows = intervals.agg(F.sum("article_count").alias("article_count")).withColumns(
        root_columns
    )
    per_second = per_second.withColumns(root_columns)

    finalized = []
    for depth in count(0, _LEVELS_PER_PASS):
        is_oversized_leaf = _needs_split(limit) & (col("split_depth") == depth)
        windows, metrics = materialize_with_metrics(
            windows, full=count_if(is_oversized_leaf)
        )
        finalized.append(windows.filter(~_needs_split(limit)))
        if not metrics["full"]:
            break
        pending = per_second.join(
            windows.filter(is_oversized_leaf), ["ticker", "low"], "left_semi"
        )
        with_paths = materialize(
            pending.select("ticker", second, "article_count", _path().alias("path"))
        )
        windows = _bisect_oversized_windows(with_paths, limit)
        leaf_window = element_at("path", -1)
        per_second = with_paths.withColumns(
            {name: leaf_window[name] for name in ("split_depth", "low", "high")}
        )

    bounds = {
        "window_start": origin + times.seconds_interval(low),
        "window_end": origin + times.seconds_interval(col("high")),
    }
    return (
        union_batches(*finalized)
        .withColumns(bounds)
        .select("ticker", *bounds, "split_depth", "article_count")
    )


def split_oversized_intervals(
    corpus: DataFrame, aliases: DataFrame, period: SearchPeriod, limit: int = PAGE_SIZE
) -> DataFrame:
    """Apply :func:`split_windows` to the English articles that mention each ticker."""
    matches = match_aliases(
        filter_language_dates(corpus, period), aliases, keep=["published_time"]
    )
    return split_windows(matches, period, limit)
