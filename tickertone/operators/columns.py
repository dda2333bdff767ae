"""Helpers for handling schema differences between releases."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Missing columns: {', '.join(missing)}; found {', '.join(df.columns)}"
        )


def with_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any columns missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in existing
    }
    return df.withColumns(missing) if missing else df


def order_columns(df: DataFrame, leading_columns: Sequence[str]) -> DataFrame:
    """Move any ``leading_columns`` that exist to the front, keeping all other columns."""
    positions = {name: index for index, name in enumerate(leading_columns)}
    return df.select(
        *[
            quoted(name)
            for name in sorted(
                df.columns, key=lambda n: positions.get(n, len(positions))
            )
        ]
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"
