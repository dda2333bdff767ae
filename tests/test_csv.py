"""Tests for CSV import and export, using Python's csv module as the reference."""

import csv
import io
import math
from pathlib import Path

import pytest

from tests.builders import (
    column,
    create_df,
    create_store_df,
    make_store_row,
    write_parquet_file,
)
from tests.comparing import assert_same_rows
from tickertone.jobs import interchange
from tickertone.operators.dedup import backfill_keys
from tickertone.plans import store as store_plans
from tickertone.sources.csv_files import HEADER_NAMES, parse_csv_texts, read_csv_texts
from tickertone.sources.store import adopt_store
from tickertone.sources.tables import Tables

EDGE_CASE_TEXTS = [
    "a\r\nb",
    "a\rb",
    "\n",
    " x ",
    "\\",
    'a\\"b',
    '"',
    '""',
    '"a"',
    "NA",
    "null",
    "007",
    ",",
]
EDGE_CASE_TEXTS += ["ñ\N{ROCKET}"]


def parse_finite_float(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def parse_reference_records(text):
    lines = [
        line
        for line in csv.reader(
            io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
        if line
    ]
    for line in lines[1:]:
        fields = dict(zip(lines[0], line, strict=False))
        record = {
            name: fields.get(header) or None
            for name, header in HEADER_NAMES.items()
            if name != "article_key"
        }
        yield record | {
            "sentiment_score": parse_finite_float(record["sentiment_score"])
        }


def parse_with_spark(spark, text):
    return parse_csv_texts(
        create_df(spark, "file_id bigint, csv_text string", [(1, text)])
    ).orderBy("record_no")


def test_import_matches_python_csv_module(spark, any_dir):
    expected = [
        (file.file_id, record_no, *record.values())
        for file in Tables(spark, any_dir).csv_exports().collect()
        for record_no, record in enumerate(parse_reference_records(file.csv_text), 1)
    ]
    assert_same_rows(store_plans.import_csv_stores(spark, any_dir), expected)


def test_only_finite_numbers_parse_as_scores(spark):
    cases = {
        "-.5": -0.5,
        "+1.": 1.0,
        "5E-2": 0.05,
        **dict.fromkeys(["1e999", "inf", "NaN", "1d", "0x1p3", '"0,5"']),
    }
    assert column(
        parse_with_spark(spark, "\n".join(["sentiment_score", *cases])),
        "sentiment_score",
    ) == list(cases.values())


def test_parses_long_fields_and_skips_leading_empty_lines(spark):
    long_field = 'a,"\n' * 100_000
    text = '\r\n\nnotes,title\r\n5" disk,"' + long_field.replace('"', '""') + '"'
    assert_same_rows(
        parse_with_spark(spark, text).select("notes", "title"),
        [('5" disk', long_field)],
    )


def test_consolidation_keeps_first_occurrence_and_prefers_store_rows(spark, any_dir):
    consolidated_df = store_plans.consolidate_csv_stores(spark, any_dir)
    store_df = backfill_keys(Tables(spark, any_dir).store()).orderBy("ingest_seq")
    imported_df = backfill_keys(store_plans.import_csv_stores(spark, any_dir)).orderBy(
        "file_id", "record_no"
    )
    rows = [row.asDict() for row in store_df.collect() + imported_df.collect()]
    for key in ("news_id", "article_key"):
        first_by_key = {}
        rows = [row for row in rows if first_by_key.setdefault(row[key], row) is row]
    rows = [
        row | {"sentiment_score": parse_finite_float(row["sentiment_score"])}
        for row in rows
    ]
    assert_same_rows(
        consolidated_df, [tuple(map(row.get, consolidated_df.columns)) for row in rows]
    )


def test_export_writes_standard_csv_and_replaces_previous_export(spark, tmp_path):
    news_df = create_store_df(
        spark,
        *[
            make_store_row(seq, title=text, ticker=text)
            for seq, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    interchange.export_csv(create_store_df(spark, make_store_row(99)), str(tmp_path))
    export_dir = interchange.export_csv(news_df.repartition(3), str(tmp_path))
    csv_texts = [file.read_bytes().decode() for file in Path(export_dir).glob("*.csv")]
    titles = [
        record["title"]
        for text in csv_texts
        for record in parse_reference_records(text)
    ]
    assert sorted(titles) == sorted(EDGE_CASE_TEXTS)
    assert_same_rows(interchange.read_export(spark, str(tmp_path)), news_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_store_import_preserves_record_order_and_text(spark, tmp_path, line_end):
    with (tmp_path / "news.csv").open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [("Ticker", "title"), *[("007", text) for text in EDGE_CASE_TEXTS]]
        )
    news_df = (
        adopt_store(spark, str(tmp_path / "news.csv"), str(tmp_path / "store"))
        .read()
        .orderBy("ingest_seq")
    )
    assert [(row.ticker, row.title) for row in news_df.collect()] == [
        ("007", text) for text in EDGE_CASE_TEXTS
    ]


def test_file_ids_are_assigned_in_filename_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text("title,Ticker\nSecond,BBB\n")
    (tmp_path / "a.csv").write_text("Ticker,title\nAAA,First\n")
    records_df = parse_csv_texts(read_csv_texts(spark, str(tmp_path)))
    assert_same_rows(
        records_df.select("file_id", "ticker", "title"),
        [(1, "AAA", "First"), (2, "BBB", "Second")],
    )


def test_directory_import_orders_files_by_name_regardless_of_size(spark, tmp_path):
    titles = {"a": ["a0", "a1"], "b": [f"b{i}" for i in range(5000)], "c": ["c0"] * 40}
    (tmp_path / "csv").mkdir()
    for name, records in titles.items():
        (tmp_path / "csv" / f"{name}.csv").write_text("\n".join(["title", *records]))
        write_parquet_file(
            tmp_path / "parquet" / f"{name}.parquet", "title string", zip(records)
        )
    for file_format in ("csv", "parquet"):
        store = adopt_store(
            spark, str(tmp_path / file_format), str(tmp_path / f"{file_format}-store")
        )
        assert column(store.read().orderBy("ingest_seq"), "title") == sum(
            titles.values(), []
        )
