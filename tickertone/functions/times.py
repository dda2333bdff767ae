"""Column expressions for UTC ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    regexp_extract_all,
    substring,
)

from tickertone.functions.text import WHITE_SPACE_CLASS

# Accepted publication timestamp formats. A plain cast would also accept a time-only string and assume today's date.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
_TIMEZONE_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_8601_PATTERN = rf"\A[{WHITE_SPACE_CLASS}]*({_DATE_PATTERN}(?:{_TIME_PATTERN}(?:{_TIMEZONE_PATTERN})?)?)[{WHITE_SPACE_CLASS}]*\z"
_OFFSET_PATTERN = r"([+-]\d\d:\d\d)"


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal from a naive UTC datetime."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def current_timestamp_literal() -> Column:
    """Return the current UTC time as a literal, so it stays constant when a plan is re-evaluated."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None))


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def seconds_interval(num_seconds: Column | int) -> Column:
    """Return an interval of ``num_seconds`` seconds."""
    return expr("INTERVAL 1 SECOND") * num_seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end``, rounded down to whole seconds."""
    return floor((end - start).cast("decimal(18, 6)")).cast("bigint")


def format_year_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``, or ``undated`` if it is null."""
    return coalesce(
        substring(timestamp.cast("date").cast("string"), 1, 7), lit("undated")
    )


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour without ``date_trunc``, which converts through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + seconds_interval(
        hour(timestamp) * 3600
    )


def _regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group, or null if there is no match.

    ``regexp_extract`` returns an empty string instead, and the resulting failed casts are slow.
    """
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date or datetime to a UTC timestamp, returning null for any other input."""
    # The cast keeps the local time and ignores the time zone, so subtract the UTC offset afterwards.
    local_time = _regexp_extract_or_null(text, _ISO_8601_PATTERN).try_cast(
        "timestamp_ntz"
    )
    offset = _regexp_extract_or_null(text, _OFFSET_PATTERN).try_cast(
        "interval hour to minute"
    )
    return local_time - coalesce(offset, seconds_interval(0))
