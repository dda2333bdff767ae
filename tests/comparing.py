"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickertone.plans import sql


def to_row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, normalized so that NaN equals itself and 0.0 differs from -0.0."""

    def normalize(value):
        return (
            repr(value)
            if isinstance(value, float) and (math.isnan(value) or value == 0)
            else value
        )

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in collected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_counts = to_row_multiset(actual)
    expected_counts = to_row_multiset(expected)
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows as dicts."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql.statement(query_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, data_dir: str
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql.statement(query_name))
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
