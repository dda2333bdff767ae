"""Tests for the update ledger, backfill requests for coverage gaps, and store maintenance."""

import hashlib
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NOON,
    RATE_LIMITED,
    SERVER_ERROR,
    column,
    create_df,
    write_landing_json,
    make_response_page,
    make_api_article,
    create_store_df,
    make_store_row,
)
from tests.comparing import assert_same_rows
from tickertone.jobs import interchange, maintenance, recovery, report, update
from tickertone.operators.dedup import backfill_keys
from tickertone.operators.idioms import ExtendedRules
from tickertone.operators.search import SearchPeriod
from tickertone.sources import files, schemas
from tickertone.sources.store import NewsStore, read_store
from tickertone.sources.versions import (
    MAX_SMALL_FOLDERS,
    VersionedFolder,
    VersionedTable,
)

FIRST_RUN = [
    make_response_page(
        1,
        [
            make_api_article("a", "again"),
            make_api_article("b", "good"),
            make_api_article("c", "GOOD"),
            make_api_article("d", "weak"),
        ],
    ),
    make_response_page(
        1, [make_api_article("b", "good"), make_api_article("e", "great")], ticker_ord=2
    ),
    make_response_page(1, ticker_ord=3, symbol="bbb", **RATE_LIMITED),
    make_response_page(1, [make_api_article("f", "lost")], ticker_ord=4, symbol="ccc"),
]
FIRST_LEDGER = [
    (1, 1, "AAA", "fetched", 4, 1, 1, 2, 0.0),
    (1, 2, "AAA", "fetched", 2, 0, 1, 1, 0.612),
    (1, 3, "BBB", "rate_limited", 0, 0, 0, 0, None),
    (1, 4, "CCC", "skipped", 0, 0, 0, 0, None),
]


@pytest.fixture
def path(spark, tmp_path):
    store = NewsStore(spark, str(tmp_path / "store"))
    store.replace(
        backfill_keys(create_store_df(spark, make_store_row(1, url="a"))),
        maintained=True,
    )
    return store.table.path


@pytest.fixture
def apply(spark, path, lexicon):
    return lambda *pages: update.apply_runs(
        create_df(spark, schemas.RESPONSE_PAGES, pages), path, lexicon
    )


def list_data_files(location):
    return set(Path(location).glob("v*/rows/**/*.parquet"))


def test_ledger_commits_with_store_and_appends_only_new_runs(
    spark, path, apply, stop_before_publishing
):
    assert_same_rows(apply(*FIRST_RUN, FIRST_RUN[0]).tickers, FIRST_LEDGER)
    new_pages = [
        make_response_page(2, **SERVER_ERROR),
        make_response_page(
            3, [make_api_article("b", "good"), make_api_article("g", "bad")]
        ),
    ]
    with stop_before_publishing(path):
        apply(*new_pages)
    assert_same_rows(update.read_ledger(spark, path), FIRST_LEDGER)

    # Replay run 1 with a different body, which would add a row if the run were reprocessed.
    assert (
        apply(
            make_response_page(1, [make_api_article("h", "unseen")]), *new_pages
        ).final_count
        == 5
    )
    compaction = maintenance.compact_location(spark, path)
    assert "ledger" in compaction.rewritten
    new_entries = [
        (2, 1, "AAA", "failed", 0, 0, 0, 0, None),
        (3, 1, "AAA", "fetched", 2, 1, 0, 1, -0.542),
    ]
    assert_same_rows(update.read_ledger(spark, path), FIRST_LEDGER + new_entries)


def test_duplicate_json_key_does_not_fail_run(spark, path, apply):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    duplicate_key_page = make_response_page(
        1, body='{"articles": [{"url": "w", "zz": 1, "zz": 2}]}'
    )
    result = apply(
        duplicate_key_page,
        make_response_page(1, [make_api_article("x", "y")], ticker_ord=2),
    )
    assert (result.failed_runs, result.final_count) == (0, 3)


def test_repeated_updates_bound_directory_count_and_clean_up_staging_tables(
    spark, path, apply
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("stage-*"))
    for run_id in range(MAX_SMALL_FOLDERS + 2):
        apply(
            make_response_page(
                run_id, [make_api_article(f"u{run_id}", f"title {run_id}")]
            )
        )
        VersionedTable(spark, path).reclaim()
        assert len(list(Path(path).iterdir())) <= 2 * MAX_SMALL_FOLDERS
    assert len(list(Path(path).iterdir())) <= 5
    assert (
        read_store(spark, path).count()
        == update.read_ledger(spark, path).count() + 1
        == MAX_SMALL_FOLDERS + 3
    )
    assert set(checkpoint_dir.glob("stage-*")) == staged_before


def test_update_defers_listing_all_partitions_until_store_is_read(apply, monkeypatch):
    requested_partitions = []
    original_folders = VersionedTable.folders

    def spy_folders(table, parts=None):
        requested_partitions.append(parts)
        return original_folders(table, parts)

    apply(*FIRST_RUN)
    monkeypatch.setattr(VersionedTable, "folders", spy_folders)
    result = apply(make_response_page(2, [make_api_article("g", "fresh")]))
    assert requested_partitions and None not in requested_partitions
    assert result.store.count() == result.final_count == 5


def test_store_with_stale_ids_is_partitioned_by_month(spark, path, apply, lexicon):
    existing_id = hashlib.sha256(f"AAA|z|{NOON}".encode()).hexdigest()
    rows = [
        make_store_row(1, news_id=existing_id, published_at="2020-01-05"),
        make_store_row(2, news_id="other", published_at="2025-02-27"),
    ]
    NewsStore(spark, path).replace(
        create_store_df(spark, *rows, make_store_row(3, news_id="third")),
        maintained=False,
    )
    store = maintenance.maintain_store(spark, path, lexicon)
    assert store.read_around(["2021-06"]).inputFiles() == []
    assert sorted(column(store.read_recent(7), "ingest_seq")) == [2, 3]
    assert (
        apply(
            make_response_page(1, [make_api_article("z", "fetched again")])
        ).final_count
        == 3
    )


def test_update_and_rescore_apply_lexicon_rules(spark, path, lexicon):
    extended_lexicon = replace(
        lexicon, rules=ExtendedRules(emoji={"\N{ROCKET}": "great"})
    )
    pages_df = create_df(
        spark,
        schemas.RESPONSE_PAGES,
        [make_response_page(1, [make_api_article("b", "\N{ROCKET}")])],
    )
    assert column(
        update.apply_runs(pages_df, path, extended_lexicon).store.filter("url = 'b'"),
        "sentiment_score",
    ) == [0.6124]
    assert "neutral" in column(
        maintenance.rescore_store(spark, path, lexicon).filter("ingest_seq = 2"),
        "new_label",
    )
    assert column(
        maintenance.rescore_store(spark, path, extended_lexicon), "new_label"
    ) == ["positive"]


def test_update_and_report_respects_max_pages_and_include_all(
    spark, tmp_path, path, lexicon
):
    full_page = make_response_page(
        1, [make_api_article(f"u{i}", f"t{i}") for i in range(100)]
    )
    landing = write_landing_json(
        tmp_path / "landing",
        "run",
        full_page,
        make_response_page(1, [make_api_article("last", "last")], page_no=2),
    )
    report_path = str(tmp_path / "report")
    result = report.update_and_report(
        spark, landing, path, report_path, lexicon, max_pages=2, include_all=False
    )
    assert result.final_count == 102
    assert list(VersionedFolder(spark, report_path).require().manifest["datasets"]) == [
        report.SUMMARY,
        report.BY_TICKER,
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_deletes_only_on_request(
    spark, path, stop_before_publishing
):
    store = NewsStore(spark, path)
    for seq, published_at in enumerate([NOON, "2020-01-05", NOON, None], 2):
        store.append(
            backfill_keys(
                create_store_df(
                    spark, make_store_row(seq, published_at=published_at, author="")
                )
            )
        )
    rows = store.read().collect()
    files_before = list_data_files(path)
    unfragmented_dirs = store.table.folders(["2020-01"])
    with stop_before_publishing(path):
        maintenance.compact_location(spark, path, keep_versions=1)
    assert maintenance.compact_location(spark, path).rewritten == ["2025-03"]
    assert files_before < list_data_files(path)

    unmanaged_file = Path(path, "v000002", "rows", "notes.txt")
    unmanaged_file.write_text("not written by a job")
    maintenance.compact_location(spark, path, keep_versions=2)
    assert_same_rows(VersionedTable(spark, path, number=5).read(), rows)
    result = maintenance.compact_location(spark, path, keep_versions=1)
    assert (
        result.rewritten == []
        and result.after.files < result.before.files
        and result.after.bytes < result.before.bytes
    )
    assert (
        unmanaged_file.exists()
        and VersionedTable(spark, path).folders(["2020-01"]) == unfragmented_dirs
    )
    assert sum(
        pq.read_metadata(file).num_rows for file in list_data_files(path)
    ) == len(rows)
    assert_same_rows(read_store(spark, path), rows)


def test_compaction_deletes_own_stale_exports_and_lists_preexisting_ones(
    spark, tmp_path, monkeypatch
):
    location = str(tmp_path / "export")
    news_df = create_store_df(spark, make_store_row(1))
    preexisting_export = interchange.export_csv(news_df, location)
    monkeypatch.setattr(files, "_own_folders", set())
    latest_export = [interchange.export_csv(news_df, location) for _ in range(2)][-1]
    assert maintenance.compact_location(spark, location, keep_versions=1).obsolete == [
        preexisting_export
    ]
    assert sorted(map(str, Path(location).iterdir())) == [
        preexisting_export,
        latest_export,
    ]


def test_backfill_requests_only_missing_days(spark, tmp_path):
    def make_march_range(start_day, end_day, **fields):
        return {
            "from_date": date(2025, 3, start_day),
            "to_date": date(2025, 3, end_day),
            **fields,
        }

    landing = write_landing_json(
        tmp_path / "landing",
        "runs",
        make_response_page(1, **make_march_range(3, 4)),
        make_response_page(
            1,
            **make_march_range(
                9, 10, interval_idx=1, fetched_at=datetime(2025, 3, 10, 23)
            ),
        ),
        make_response_page(
            1, **make_march_range(1, 10, ticker_ord=2, symbol="bbb"), **RATE_LIMITED
        ),
        make_response_page(2, **make_march_range(1, 8, ticker_ord=2, symbol="bbb")),
        make_response_page(2, **make_march_range(1, 10, page_no=2)),
    )
    watchlist_df = create_df(
        spark, schemas.WATCHLIST, [(1, "aaa"), (2, "bbb"), (3, "AAA"), (4, " ")]
    )
    inputs = (
        watchlist_df,
        create_df(spark, schemas.COMPANIES, []),
        landing,
        str(tmp_path / "queue"),
    )
    recovery.queue_gap_requests(*inputs, SearchPeriod(date(2025, 3, 31)))
    queue_df = recovery.queue_gap_requests(
        *inputs, SearchPeriod(date(2025, 3, 10), days=9, step_days=2), quota=2
    )
    rows = queue_df.orderBy("request_no").collect()
    actual = [
        (row.ticker, row.from_date.day, row.to_date.day, row.slot_no) for row in rows
    ]
    assert actual == [
        ("AAA", 1, 2, 1),
        ("AAA", 5, 7, 1),
        ("AAA", 8, 8, 2),
        ("BBB", 9, 10, 2),
        ("AAA", 10, 10, 3),
    ]
