"""Recovery job that queues search requests for days missed because of rate limits or failed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    upper,
)

from tickertone.functions.text import is_blank
from tickertone.operators.aliases import search_queries
from tickertone.operators.responses import get_accepted_first_pages
from tickertone.operators.scaling import first_per_key, number_rows
from tickertone.operators.search import SearchPeriod
from tickertone.scratch import materialize
from tickertone.sources.tables import read_pages
from tickertone.sources.versions import VersionedTable

REQUESTS_PER_SLOT = 50


def covered_days(pages_df: DataFrame, period: SearchPeriod) -> DataFrame:
    """Return each ticker's days in the period that are covered by an accepted page fetched after the day ended."""
    start_date = greatest("from_date", lit(period.start)).alias("first")
    end_date = least(
        "to_date", date_sub(col("fetched_at").cast("date"), 1), lit(period.end)
    ).alias("last")
    ranges_df = (
        get_accepted_first_pages(pages_df)
        .select(upper("symbol").alias("ticker"), start_date, end_date)
        .distinct()
    )
    days = explode(sequence("first", "last")).alias("day")
    return ranges_df.filter(col("first") <= col("last")).select("ticker", days)


def build_gap_requests(
    watchlist_df: DataFrame,
    companies_df: DataFrame,
    pages_df: DataFrame,
    period: SearchPeriod,
    quota: int = REQUESTS_PER_SLOT,
) -> DataFrame:
    """Build requests covering each watchlist ticker's missing days exactly once, oldest first, ``quota`` per slot.

    Each gap of consecutive missing days is split from its first day into requests whose ``to_date`` is at most
    ``step_days`` after their ``from_date``.
    """
    if quota < 1:
        raise ValueError("The quota must allow at least one request")
    ticker_columns = ["ticker", "ticker_ord", "search_query"]
    tickers_df = first_per_key(
        search_queries(watchlist_df, companies_df).filter(~is_blank("ticker")),
        ["ticker"],
        ["ticker_ord"],
    )
    calendar_df = tickers_df.withColumn(
        "day", explode(sequence(lit(period.start), lit(period.end)))
    )
    missing_days_df = calendar_df.join(
        covered_days(pages_df, period), ["ticker", "day"], "left_anti"
    )
    # Gaps and islands: day minus row number is constant across consecutive days.
    # Each window partition is bounded by the number of days in the period.
    row_number = F.row_number().over(Window.partitionBy("ticker").orderBy("day"))
    gaps_df = missing_days_df.withColumn("gap", date_sub("day", row_number))
    day_offset = datediff("day", F.min("day").over(Window.partitionBy("ticker", "gap")))
    grouped = gaps_df.withColumn(
        "step", floor(day_offset / (period.step_days + 1))
    ).groupBy(*ticker_columns, "gap", "step")
    requests_df = materialize(
        grouped.agg(F.min("day").alias("from_date"), F.max("day").alias("to_date"))
    )
    queue_df = number_rows(requests_df, ["from_date", "ticker_ord"], "request_no")
    slot = ceil(col("request_no") / quota).alias("slot_no")
    return queue_df.select(
        "ticker",
        "from_date",
        "to_date",
        "ticker_ord",
        "search_query",
        "request_no",
        slot,
    )


def queue_gap_requests(
    watchlist_df: DataFrame,
    companies_df: DataFrame,
    landing_path: str,
    queue_path: str,
    period: SearchPeriod,
    quota: int = REQUESTS_PER_SLOT,
    landing_format: str = "json",
) -> DataFrame:
    """Run :func:`build_gap_requests` on the landed responses, overwrite the queue with the result, and return it."""
    spark = watchlist_df.sparkSession
    queue_table = VersionedTable(spark, queue_path)
    queue_table.replace(
        build_gap_requests(
            watchlist_df,
            companies_df,
            read_pages(spark, landing_path, landing_format),
            period,
            quota,
        )
    )
    return queue_table.read()
