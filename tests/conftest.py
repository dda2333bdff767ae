from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.builders import write_tables
from tests.odd_data import generate_edge_case_tables
from tickertone.operators.sentiment import Lexicon
from tickertone.session import build_session
from tickertone.sources.files import FileSystem
from tickertone.sources.tables import Tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session in a time zone with daylight saving time. Results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the test datasets for all three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def lexicon(spark, odd_dir) -> Lexicon:
    return Tables(spark, odd_dir).lexicon()


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Context manager that fails a job after it writes its files to ``path`` but before it commits them."""

    @contextmanager
    def fail_before_commit(path: Path | str):
        original_create_text = FileSystem.create_text

        def create_text_or_fail(fs: FileSystem, target: str, text: str) -> None:
            if Path(target).parents[1] == Path(path):
                raise OSError("stopped by the test")
            original_create_text(fs, target, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileSystem, "create_text", create_text_or_fail)
            yield

    return fail_before_commit
