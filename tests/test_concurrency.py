"""Tests for concurrent Spark job submission."""

from pathlib import Path
from threading import Barrier, Event
from urllib.parse import urlparse

import pytest

from tickertone.concurrency import run_concurrently
from tickertone.scratch import releasing_staged, stage


def test_jobs_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(2, timeout=60)

    def count_rows(n_rows):
        barrier.wait()
        return spark.range(n_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]
    assert run_concurrently(spark) == []


def test_error_is_raised_after_other_jobs_complete(spark):
    failure_event, results = Event(), []

    def fail():
        failure_event.set()
        raise OSError("stopped by the test")

    with pytest.raises(OSError, match="stopped by the test"):
        run_concurrently(
            spark,
            fail,
            lambda: results.append(failure_event.wait(60) and spark.range(3).count()),
        )
    assert results == [3]


def test_jobs_inherit_caller_session_and_local_properties(spark):
    sc = spark.sparkContext
    caller_session = spark.newSession()
    sc.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(
            caller_session,
            lambda: sc.getLocalProperty("owner"),
            lambda: caller_session._jvm.SparkSession.active(),
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == ["caller", caller_session._jsparkSession]


def test_files_staged_by_job_are_deleted_when_caller_scope_exits(spark):
    with releasing_staged(spark):
        (staged_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
