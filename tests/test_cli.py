"""End-to-end tests that chain CLI commands in typical operator workflows."""

import pytest

from tests.builders import (
    RATE_LIMITED,
    SERVER_ERROR,
    column,
    write_landing_json,
    make_response_page,
    make_api_article,
)
from tickertone.cli import EXIT_PARTIAL_FAILURE, main
from tickertone.jobs import daily, interchange, report
from tickertone.sources.store import read_store
from tickertone.sources.tables import Tables
from tickertone.sources.versions import VersionedTable


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands ``@tables`` to ``odd_dir`` and any other ``@name`` to ``tmp_path/name``."""
    return lambda command: main(
        command.replace("@tables", odd_dir).replace("@", f"{tmp_path}/").split()
    )


def test_csv_store_to_report_workflow(spark, tmp_path, run):
    (tmp_path / "old.csv").write_text(
        "Ticker,title,url,publishedAt\nAAA,good,a,2025-03-03\nAAA,good,a,2025-03-03\n"
    )
    (tmp_path / "desk").mkdir()
    (tmp_path / "desk" / "more.csv").write_text(
        "title,Ticker,publishedAt\nweak,BBB,2025-03-02\n"
    )
    write_landing_json(
        tmp_path / "landing",
        "first",
        make_response_page(1, [make_api_article("b", "great")]),
    )

    assert run("adopt --source @old.csv --store @store") == 0
    assert (
        run(
            "update-and-report --landing @landing --store @store --output @report --tables @tables"
        )
        == 0
    )
    assert column(
        report.read_report(spark, str(tmp_path / "report"), report.SUMMARY),
        "positive_total",
    ) == [2]
    assert run("daily --store @store --output @daily") == 0

    write_landing_json(
        tmp_path / "landing", "second", make_response_page(2, **SERVER_ERROR)
    )
    assert run("consolidate --source @desk --store @store") == 0
    assert (
        run("update --landing @landing --store @store --tables @tables")
        == EXIT_PARTIAL_FAILURE
    )
    assert run("daily --store @store --output @daily") == 0
    assert (
        sum(
            column(
                daily.read_daily_sentiment(spark, str(tmp_path / "daily")),
                "scored_count",
            )
        )
        == 3
    )

    (tmp_path / "gloomy.txt").write_text("good\t-1\n")
    assert (
        run("rescore --store @store --tables @tables --lexicon-file @gloomy.txt") == 0
    )
    assert run("validate --store @store --output @checked") == 0
    assert run("export-csv --store @store --output @export") == 0
    exported_df = interchange.read_export(spark, str(tmp_path / "export")).orderBy(
        "ingest_seq"
    )
    assert column(exported_df, "sentiment_label") == ["negative", "neutral", "neutral"]


def test_update_reports_every_run_and_ticker(spark, tmp_path, run, capsys):
    pages = [
        make_response_page(run_id, [make_api_article(f"u{run_id}", f"t{run_id}")])
        for run_id in range(120)
    ]
    write_landing_json(
        tmp_path / "landing",
        "runs",
        *pages,
        make_response_page(119, ticker_ord=2, symbol="bb.b", **RATE_LIMITED),
    )
    assert (
        run(
            "update --landing @landing --store @store --tables @tables --rules extended"
        )
        == 0
    )
    lines = capsys.readouterr().out.replace("\t", " ").splitlines()
    assert {
        "119 1 AAA fetched 1 0 0 1 0.0",
        "119 2 BB.B rate_limited 0 0 0 0 None",
    } < set(lines)
    assert lines[-1] == "119 rate_limited 119 1 1 120"

    assert run("compact @store --keep-versions 1") == 0
    for command in ("ledger", "recent"):
        assert run(f"{command} --store @store --save-to @{command}") == 0
        assert spark.read.parquet(str(tmp_path / command)).count() == 120 + (
            command == "ledger"
        )
    assert (
        run(
            "recover --landing @landing --tables @tables --output @queue --end 2025-03-06 --days 5"
        )
        == 0
    )
    queued_tickers = column(
        VersionedTable(spark, str(tmp_path / "queue")).read(), "ticker"
    )
    assert "BB.B" in queued_tickers and "AAA" not in queued_tickers


def test_corpus_to_report_workflow(spark, tmp_path, run, capsys):
    assert run("backfill --store @store --tables @tables") == 0
    assert (
        run("update-from-corpus --store @store --tables @tables --end 2025-03-31") == 0
    )
    assert run("maintain --store @store --tables @tables") == 0
    assert run("obsolete @store") == 0
    assert f"{tmp_path}/store/v000001" in capsys.readouterr().out
    assert run("report --store @store --output @report --format csv") == 0
    report_df = report.read_report(spark, str(tmp_path / "report"), report.ALL_NEWS)
    assert sorted(column(report_df, "news_id")) == sorted(
        column(read_store(spark, str(tmp_path / "store")), "news_id")
    )


def test_streaming_commands_write_output_tables(spark, odd_dir, tmp_path, run):
    write_landing_json(
        tmp_path / "landing",
        "first",
        make_response_page(1, [make_api_article("b", "great")]),
    )
    Tables(spark, odd_dir).corpus().write.json(str(tmp_path / "articles"))
    assert (
        run(
            "stream-update --landing @landing --checkpoint @one --store @store --tables @tables"
        )
        == 0
    )
    assert (
        run("monitor health --landing @landing --checkpoint @two --output @health") == 0
    )
    assert (
        run(
            "stream-tag --landing @articles --checkpoint @three --output @feed --tables @tables"
        )
        == 0
    )
    assert column(read_store(spark, str(tmp_path / "store")), "title") == ["great"]
    assert column(
        VersionedTable(spark, str(tmp_path / "health")).read(), "ok_count"
    ) == [1]
    assert not VersionedTable(spark, str(tmp_path / "feed")).read().isEmpty()


def test_results_are_printed_or_saved(spark, tmp_path, run, capsys):
    assert run("query ticker_summary --tables @tables") == 0
    assert "avg_sentiment_total" in capsys.readouterr().out
    assert run("plan --tables @tables --days 4 --step-days 2 --save-to @requests") == 0
    assert set(
        column(spark.read.parquet(str(tmp_path / "requests")), "interval_idx")
    ) == {0, 1}


def test_missing_paths_are_reported_without_traceback(run, capsys):
    assert run("report --store @absent --output @report") == 1
    assert "No news store at" in capsys.readouterr().err
    assert run("update --landing @absent --store @store --tables @tables") == 1
    assert "No landing folder at" in capsys.readouterr().err
