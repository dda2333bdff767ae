"""Fault-tolerant storage for intermediate results, so they survive executor loss.

All data is written under ``spark.checkpoint.dir``, which must point to shared storage on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickertone.sources.files import PARQUET_CODEC, FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_paths: ContextVar[list[str] | None] = ContextVar("staged_paths", default=None)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local-mode sessions, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="tickertone-", ignore_cleanup_errors=True)


def _shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = _local_temp_dir().name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_shared_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning and order."""
    _shared_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame,
    reader: SparkSession | None = None,
    compression: str | None = PARQUET_CODEC,
) -> DataFrame:
    """Write ``rows`` to a Parquet staging table and read it back, using the ``reader`` session if given.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = reader or rows.sparkSession
    path = scratch_path(spark, "stage")
    if (tracked_paths := _staged_paths.get()) is not None:
        FileSystem(spark, path).claim(path)
        tracked_paths.append(path)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_staged(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging tables created inside the block. They must not be read afterwards."""
    tracked_paths: list[str] = []
    token = _staged_paths.set(tracked_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in tracked_paths:
            FileSystem(spark, path).release(path)


def materialize_with_metrics(
    rows: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` using ``keep`` and return the result with ``metrics`` observed in the same pass."""
    observation = Observation()
    materialized_df = keep(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get
