"""Tests for the jobs that write the store: output, recovery after interruption and idempotency."""

import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    NOON,
    RATE_LIMITED,
    SERVER_ERROR,
    column,
    write_landing_json,
    make_response_page,
    make_api_article,
    create_store_df,
    make_store_row,
)
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tickertone.functions.times import parse_timestamp
from tickertone.jobs import daily, maintenance, update
from tickertone.operators.columns import MissingColumnsError
from tickertone.plans import SEARCH_PERIOD
from tickertone.sources.store import NewsStore, read_store
from tickertone.sources.tables import Tables
from tickertone.sources.versions import VersionedTable

EXPECTED_UPDATED_ROWS = [
    ("old", None, 0.5),
    ("weak", None, -0.4588),
    ("good", 1, 0.4588),
    ("plain", 1, 0.0),
    ("great", 3, 0.6124),
]


@pytest.fixture
def store_path(spark, tmp_path):
    rows = [
        make_store_row(5, url="a", title="old"),
        make_store_row(7, url="a"),
        make_store_row(9, title="weak", sentiment_score=None),
    ]
    store = NewsStore(spark, str(tmp_path / "store"))
    store.replace(
        create_store_df(spark, *rows).withColumn("desk.note", lit("kept")),
        maintained=False,
    )
    return store.table.path


@pytest.fixture
def landing(tmp_path):
    return write_landing_json(
        tmp_path / "landing",
        "runs",
        make_response_page(
            1,
            [
                make_api_article("a", "edited"),
                make_api_article("z", "good"),
                make_api_article("c", "OLD"),
                make_api_article("b", "plain"),
            ],
        ),
        make_response_page(2, [make_api_article("d", "lost with its run")]),
        make_response_page(2, ticker_ord=2, **SERVER_ERROR),
        make_response_page(
            3, [make_api_article("z", "good"), make_api_article("e", "great")]
        ),
        make_response_page(3, ticker_ord=2, **RATE_LIMITED),
        make_response_page(3, [make_api_article("f", "skipped")], ticker_ord=3),
    )


def read_store_rows(spark, store_path):
    store_df = (
        read_store(spark, store_path)
        .orderBy("ingest_seq")
        .select("title", "run_id", "sentiment_score")
    )
    return [tuple(row) for row in store_df.collect()]


def test_update_appends_in_fetch_order_and_audits_runs(
    spark, landing, store_path, lexicon, caplog
):
    result = update.update_store(spark, landing, store_path, lexicon)
    assert read_store_rows(spark, store_path) == EXPECTED_UPDATED_ROWS
    assert (
        result.existing_count,
        result.fetched_count,
        result.new_count,
        result.final_count,
    ) == (2, 6, 4, 5)
    expected_audit = [
        (1, "complete", 2, 4, 3, 4),
        (2, "failed", 4, 0, 0, 4),
        (3, "rate_limited", 4, 2, 1, 5),
    ]
    assert_same_rows(result.audit(), expected_audit)
    assert "1 runs failed and added nothing, first run 2" in caplog.text

    version = VersionedTable(spark, store_path).current
    assert update.update_store(spark, landing, store_path, lexicon).final_count == 5
    assert VersionedTable(spark, store_path).current == version


def test_interrupted_update_leaves_store_readable_and_can_be_retried(
    spark, landing, store_path, lexicon, stop_before_publishing
):
    with stop_before_publishing(store_path):
        maintenance.maintain_store(spark, store_path, lexicon)
    assert read_store(spark, store_path).count() == 3

    partition_dirs = maintenance.maintain_store(
        spark, store_path, lexicon
    ).table.folders()
    with stop_before_publishing(store_path):
        update.update_store(spark, landing, store_path, lexicon)
    assert column(read_store(spark, store_path), "`desk.note`") == ["kept", "kept"]

    update.update_store(spark, landing, store_path, lexicon)
    assert read_store_rows(spark, store_path) == EXPECTED_UPDATED_ROWS
    assert set(partition_dirs) < set(VersionedTable(spark, store_path).folders())


def test_update_reads_only_month_partitions_in_batch(spark, tmp_path, lexicon):
    path = str(tmp_path / "store")
    first_landing = write_landing_json(
        tmp_path / "first",
        "run",
        make_response_page(
            1,
            [
                make_api_article("a", "old", "2020-01-05"),
                make_api_article("b", "recent"),
            ],
        ),
    )
    update.update_store(spark, first_landing, path, lexicon)
    # Deliberately corrupt the 2020-01 partition so that any read of it fails.
    for file in Path(*NewsStore(spark, path).table.folders(["2020-01"])).glob(
        "*.parquet"
    ):
        file.write_bytes(b"damaged")
    second_landing = write_landing_json(
        tmp_path / "second",
        "run",
        make_response_page(
            2, [make_api_article("b", "recent"), make_api_article("c", "new")]
        ),
    )
    assert update.update_store(spark, second_landing, path, lexicon).final_count == 3


def test_update_skips_existing_news_id_regardless_of_partition(
    spark, tmp_path, lexicon
):
    path = str(tmp_path / "store")
    existing_id = hashlib.sha256(f"AAA|a|{NOON}".encode()).hexdigest()
    NewsStore(spark, path).replace(
        create_store_df(
            spark, make_store_row(1, news_id=existing_id, published_at=None)
        ),
        maintained=False,
    )
    landing = write_landing_json(
        tmp_path / "landing",
        "run",
        make_response_page(1, [make_api_article("a", "fetched again")]),
    )
    assert update.update_store(spark, landing, path, lexicon).final_count == 1


def test_no_store_is_created_when_nothing_was_fetched(spark, tmp_path, lexicon):
    landing = write_landing_json(
        tmp_path / "landing", "run", make_response_page(1, **RATE_LIMITED)
    )
    assert update.update_store(
        spark, landing, str(tmp_path / "new"), lexicon
    ).store.isEmpty()
    assert not (tmp_path / "new").exists()


def test_update_from_corpus_is_idempotent(spark, odd_dir, tmp_path, lexicon):
    tables = Tables(spark, odd_dir)
    args = (
        tables.corpus(),
        tables.watchlist(),
        tables.companies(),
        str(tmp_path / "new"),
        lexicon,
        SEARCH_PERIOD,
    )
    first = update.update_store_from_corpus(*args)
    second = update.update_store_from_corpus(*args)
    assert (
        0
        == first.existing_count
        < first.final_count
        == second.existing_count
        == second.final_count
    )


def test_backfill_partitions_by_month_and_recovers_from_interruption(
    spark, odd_dir, tmp_path, lexicon, stop_before_publishing
):
    tables = Tables(spark, odd_dir)
    path = str(tmp_path / "history")
    with stop_before_publishing(path):
        update.backfill_history(tables.corpus(), tables.aliases(), path, lexicon)
    history_df = update.backfill_history(
        tables.corpus(), tables.aliases(), path, lexicon
    )
    assert sorted(column(history_df, "ingest_seq")) == list(
        range(1, history_df.count() + 1)
    )

    february_df = NewsStore(spark, path).read_month("2025-02")
    assert february_df.inputFiles() and all(
        "=2025-02/" in file for file in february_df.inputFiles()
    )
    published_date = parse_timestamp("published_at").cast("date")
    assert_same_rows(
        february_df,
        history_df.filter(published_date.between("2025-02-01", "2025-02-28")),
    )
    assert_same_rows(
        NewsStore(spark, path).read_month("undated"),
        history_df.filter(published_date.isNull()),
    )


def test_rescoring_writes_new_version_and_is_idempotent(spark, store_path, lexicon):
    changes_df = maintenance.rescore_store(spark, store_path, lexicon)
    assert_same_rows(
        changes_df.select("ingest_seq", "new_label"),
        [(5, "neutral"), (7, "neutral"), (9, "negative")],
    )
    assert set(
        column(VersionedTable(spark, store_path, number=1).read(), "sentiment_label")
    ) == {"positive"}
    assert maintenance.rescore_store(spark, store_path, lexicon).isEmpty()


def test_validation_splits_rows_into_valid_and_quarantined(spark, odd_dir, tmp_path):
    news_df = Tables(spark, odd_dir).store()
    result = maintenance.validate_store(news_df, str(tmp_path / "checked"))
    assert not result.sound.isEmpty()
    assert result.problem_counts().count() == 8
    assert_same_rows(result.sound.union(result.quarantine.drop("problems")), news_df)
    with pytest.raises(MissingColumnsError, match="url"):
        maintenance.validate_store(news_df.drop("url"), str(tmp_path / "unchecked"))


def test_daily_upsert_resumes_and_skips_already_applied_batch(
    spark, odd_dir, tmp_path, stop_before_publishing
):
    news_df = Tables(spark, odd_dir).store()
    path = str(tmp_path / "daily")
    cutoff = datetime(2025, 3, 9)
    assert daily.apply_daily_batch(news_df, cutoff, path)
    assert not daily.apply_daily_batch(news_df, cutoff, path)
    with stop_before_publishing(path):
        daily.upsert_daily_sentiment(news_df, path)
    assert_matches_reference_sql(
        daily.upsert_daily_sentiment(news_df, path), "upsert_daily_sentiment", odd_dir
    )


def test_update_rebalances_only_small_month_partitions_on_write(
    spark, tmp_path, lexicon, monkeypatch
):
    large_month_size = 25_000
    path = str(tmp_path / "store")
    small_month_rows = [
        make_store_row(1, published_at="2020-01-05", sentiment_score=None),
        make_store_row(2, published_at=None),
    ]
    news_df = create_store_df(
        spark,
        *small_month_rows,
        *[make_store_row(seq) for seq in range(3, large_month_size + 3)],
    )
    NewsStore(spark, path).replace(news_df.coalesce(1), maintained=False)
    fetched_articles = [
        make_api_article(f"u{i}", f"t{i}") for i in range(large_month_size)
    ]
    landing = write_landing_json(
        tmp_path / "landing",
        "run",
        make_response_page(
            1, [make_api_article("late", "late", "2020-01-06"), *fetched_articles]
        ),
    )
    rebalanced_counts = []
    original_hint = type(news_df).hint

    def spy_on_hint(df, name, *args):
        if name == "rebalance":
            rebalanced_counts.append(df.count())
        return original_hint(df, name, *args)

    monkeypatch.setattr(type(news_df), "hint", spy_on_hint)
    table = update.update_store(spark, landing, path, lexicon).saved.table
    assert rebalanced_counts == [2, 1]
    seqs_by_month = {
        month: sorted(column(table.read([month]), "ingest_seq"))
        for month in table.part_names
    }
    march_seqs = [
        *range(3, large_month_size + 3),
        *range(large_month_size + 4, 2 * large_month_size + 4),
    ]
    assert seqs_by_month == {
        "2020-01": [1, large_month_size + 3],
        "2025-03": march_seqs,
        "undated": [2],
    }
