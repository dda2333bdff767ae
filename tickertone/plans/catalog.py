"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans import (
    analyses,
    models,
    reports,
    responses,
    scoring,
    search,
    steps,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    store,
    responses,
    search,
    scoring,
    reports,
    analyses,
    streams,
    models,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return all functions with the signature ``(spark, data_dir)`` in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
