"""Submit independent Spark jobs concurrently to use cores that would otherwise be idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` concurrently and return their results in order. Exceptions propagate only after all jobs finish.

    Each job inherits the caller's session and job group. Its staged tables are released along with the caller's.
    """

    def run_in_session(job: Callable[[], Any]) -> Any:
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return job()

    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_session),
                job,
            )
            for job in jobs
        ]
    return [future.result() for future in futures]
