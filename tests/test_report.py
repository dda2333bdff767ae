"""Tests for the ticker summary and the datasets written by the report job."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, upper, when

from tests.builders import (
    RATE_LIMITED,
    column,
    write_landing_json,
    make_response_page,
    make_api_article,
    create_store_df,
    make_store_row,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tickertone.jobs import report, update
from tickertone.operators import scaling
from tickertone.operators.dedup import with_keys
from tickertone.operators.listing import LEADING_COLUMNS, all_news_listing
from tickertone.operators.summary import ticker_summary
from tickertone.sources.store import StoreNotFoundError
from tickertone.sources.tables import Tables


@pytest.fixture
def news(spark):
    rows = [
        ("AAA", "2024-01-31T11:00:00Z", 0.05, "positive"),
        ("AAA", "2024-01-30T12:00:00Z", -0.05, "negative"),
        ("AAA", "2024-01-30T11:59:59Z", 0.6, "positive"),
        ("AAA", "2024-01-24T12:00:00Z", float("nan"), None),
        ("007", "2024-01-01T12:00:00Z", 0.0499, "neutral"),
        ("007", "junk", -0.5, "negative"),
        (None, "2024-01-31T12:00:00Z", 0.9, "positive"),
    ]
    columns = ("ticker", "published_at", "sentiment_score", "sentiment_label")
    return create_store_df(
        spark,
        *[
            make_store_row(seq, **dict(zip(columns, row, strict=True)))
            for seq, row in enumerate(rows)
        ]
    )


def read_column_in_file_order(directory: Path | str, name: str) -> list:
    files = sorted(Path(directory).glob("*.parquet"))
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read([name])[name].to_pylist()
    ]


def test_summary_windows_are_start_inclusive_and_end_at_latest_timestamp(news):
    expected = [
        ("007", None, None, 1, 2, None, None, 0.05, -0.225, 0, 1, 1),
        ("AAA", 2, 4, 4, 4, 0.0, 0.2, 0.2, 0.2, 2, 0, 1),
    ]
    assert [tuple(row) for row in ticker_summary(news).collect()] == expected
    assert_same_rows(ticker_summary(news.drop("sentiment_label")), expected)
    assert column(ticker_summary(news, window_days=[2]), "article_count_2d") == [
        None,
        3,
    ]


def test_report_files_are_sorted_and_extracts_partitioned_by_ticker(
    spark, odd_dir, tmp_path
):
    report_dir = Path(
        report.export_report(
            spark, Tables(spark, odd_dir).path("news_store"), str(tmp_path)
        )
    )
    listing = sorted(
        run_reference_sql("all_news_listing", odd_dir),
        key=lambda row: row["list_position"],
    )
    tickers = sorted({row["ticker"] for row in listing} - {None})
    assert read_column_in_file_order(report_dir / report.SUMMARY, "ticker") == tickers
    assert read_column_in_file_order(report_dir / report.ALL_NEWS, "ingest_seq") == [
        row["ingest_seq"] for row in listing
    ]

    extracts = list((report_dir / report.BY_TICKER).glob("part_name=*"))
    expected = [
        [row["ingest_seq"] for row in listing if row["ticker"] == ticker]
        for ticker in tickers
    ]
    assert len({extract.name.lower() for extract in extracts}) == len(tickers)
    assert sorted(
        read_column_in_file_order(extract, "ingest_seq") for extract in extracts
    ) == sorted(expected)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_new_report_replaces_previous_and_preserves_all_columns(
    spark, news, tmp_path, file_format
):
    path = str(tmp_path)
    report.write_report(news, path, file_format=file_format)
    report.write_report(
        news.filter("ticker = '007'").withColumn("note", lit(' a,"b"\r\n')),
        path,
        False,
        file_format,
    )
    inventory_df = report.report_inventory(spark, path).select(
        "dataset", "ticker", "row_count", "red_count"
    )
    assert_same_rows(
        inventory_df, [(report.SUMMARY, None, 1, None), (report.BY_TICKER, "007", 2, 1)]
    )
    extract_df = report.read_report(spark, path, report.BY_TICKER)
    assert tuple(extract_df.columns[: len(LEADING_COLUMNS)]) == LEADING_COLUMNS
    assert set(column(extract_df, "note")) == {' a,"b"\r\n'}


@pytest.mark.parametrize("absent", ["ticker", "published_at", "sentiment_score"])
def test_skips_datasets_with_missing_required_columns(spark, news, tmp_path, absent):
    report.write_report(news.drop(absent), str(tmp_path))
    expected = (
        {report.ALL_NEWS} if absent == "ticker" else {report.ALL_NEWS, report.BY_TICKER}
    )
    assert (
        set(column(report.report_inventory(spark, str(tmp_path)), "dataset"))
        == expected
    )


def test_empty_store_writes_nothing_and_missing_store_raises(spark, tmp_path):
    assert report.write_report(create_store_df(spark), str(tmp_path / "report")) is None
    with pytest.raises(StoreNotFoundError):
        report.export_report(spark, str(tmp_path / "absent"), str(tmp_path / "report"))
    assert not list(tmp_path.iterdir())


def test_report_can_rerun_standalone_if_job_fails_after_update(
    spark, tmp_path, lexicon, stop_before_publishing
):
    pages = [
        make_response_page(1, [make_api_article("a", "good")]),
        make_response_page(1, ticker_ord=2, **RATE_LIMITED),
    ]
    landing = write_landing_json(tmp_path / "landing", "run", *pages)
    store_path = str(tmp_path / "store")
    report_path = str(tmp_path / "report")
    with stop_before_publishing(report_path):
        report.update_and_report(spark, landing, store_path, report_path, lexicon)
    report.export_report(spark, store_path, report_path)
    assert column(
        report.read_report(spark, report_path, report.SUMMARY), "avg_sentiment_1d"
    ) == [0.459]


def test_refresh_rewrites_only_updated_ticker_partitions(spark, news, tmp_path):
    before = report.write_extracts(news, str(tmp_path))
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(*before.folders(["007"])).iterdir()
    }
    added_df = create_store_df(
        spark,
        make_store_row(10, published_at="2024-01-30T12:00:00Z"),
        make_store_row(11, ticker="aaa"),
    )
    after = report.refresh_extracts(news.union(added_df), added_df, str(tmp_path))

    assert {
        file: file.stat().st_mtime_ns
        for file in Path(*after.folders(["007"])).iterdir()
    } == original_mtimes
    assert read_column_in_file_order(*after.folders(["AAA"]), "ingest_seq") == [
        0,
        1,
        10,
        2,
        3,
    ]
    assert len(after.folders()) == 3
    assert_same_rows(
        report.refresh_extracts(news.union(added_df), added_df, str(tmp_path)).read(),
        after.read(),
    )


def test_row_numbering_excludes_text_columns_and_output_uses_zstd(
    spark, lexicon, tmp_path, monkeypatch
):
    sorted_columns = set()
    original_number_rows = update.number_rows

    def spy_number_rows(df, *args):
        sorted_columns.update(df.columns)
        return original_number_rows(df, *args)

    monkeypatch.setattr(update, "number_rows", spy_number_rows)
    landing = write_landing_json(
        tmp_path / "landing",
        "run",
        make_response_page(
            1, [make_api_article("b", "good"), make_api_article("a", "weak")]
        ),
    )
    result = report.update_and_report(
        spark, landing, str(tmp_path / "store"), str(tmp_path / "report"), lexicon
    )
    assert_same_rows(result.store.select("ingest_seq", "url"), [(1, "b"), (2, "a")])
    assert sorted_columns and not sorted_columns & {
        "title",
        "description",
        "content_snippet",
        "url",
        "news_id",
    }
    footers = [pq.ParquetFile(file).metadata for file in tmp_path.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_listing_excludes_derivable_keys_from_sort_and_restores_all_keys(
    news, monkeypatch
):
    sort_input_rows = []

    def spy_number_rows(df, *args):
        sort_input_rows.extend(df.collect())
        return scaling.number_rows(df, *args)

    monkeypatch.setattr("tickertone.operators.listing.number_rows", spy_number_rows)
    seq = col("ingest_seq")
    columns = ["ingest_seq", "news_id", "article_key"]
    edge_case_id = (
        when(seq == 0, "old-1")
        .when(seq == 1, None)
        .when(seq == 2, "")
        .when(seq == 3, upper("news_id"))
    )
    keyed_df = with_keys(news).withColumn(
        "news_id", edge_case_id.otherwise(col("news_id"))
    )
    assert_same_rows(
        all_news_listing(keyed_df).select(*columns), keyed_df.select(*columns)
    )
    digests = [
        key
        for row in with_keys(news).collect()
        for key in (row.news_id, row.article_key)
    ]
    assert len(sort_input_rows) == news.count() and not [
        key for key in digests if key in str(sort_input_rows)
    ]
    assert_same_rows(
        all_news_listing(keyed_df.drop("url")).select(*columns),
        keyed_df.select(*columns),
    )
