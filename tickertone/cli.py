"""Collect, score and report ticker news with Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import daily, interchange, maintenance, recovery, report, update
from tickertone.operators.columns import MissingColumnsError
from tickertone.operators.search import SearchPeriod, plan_search_requests
from tickertone.operators.sentiment import Lexicon
from tickertone.operators.summary import trailing_news
from tickertone.plans.catalog import all_queries
from tickertone.session import build_session
from tickertone.sources.csv_files import read_csv_texts
from tickertone.sources.store import NewsStore, adopt_store, read_store
from tickertone.sources.tables import Tables, read_valence_file
from tickertone.sources.versions import ConcurrentWriteError, VersionedFolder
from tickertone.streaming import ingest, news, responses
from tickertone.streaming.runtime import Feed

EXIT_PARTIAL_FAILURE = 3

Command = Callable[[SparkSession, Namespace], int | None]

_MONITORS = {
    "summary": news.stream_ticker_summary,
    "alerts": news.stream_negative_news_alerts,
    "bursts": news.stream_news_bursts,
    "health": responses.stream_response_health,
    "sightings": responses.stream_article_sightings,
}

_OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "monitor": {"choices": list(_MONITORS)},
    "location": {"help": "a store, report or other published output"},
    "--tables": {
        "required": True,
        "help": "folder of the input tables, such as watchlist.parquet",
    },
    "--lexicon-file": {
        "help": "tab-separated valences to use in place of the sentiment_lexicon table"
    },
    "--rules": {
        "choices": ["standard", "extended"],
        "default": "standard",
        "help": "extended: with idioms and emoji",
    },
    "--store": {"required": True, "help": "location of the news store"},
    "--source": {"required": True, "help": "files to read"},
    "--output": {"required": True, "help": "location to publish to"},
    "--save-to": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "--landing": {"required": True, "help": "folder in which new files land"},
    "--landing-format": {"choices": ["json", "parquet"], "default": "json"},
    "--max-pages": {"type": int, "default": 1, "help": "pages that count per search"},
    "--quota": {
        "type": int,
        "default": recovery.REQUESTS_PER_SLOT,
        "help": "requests allowed per slot of time",
    },
    "--keep-versions": {
        "type": int,
        "help": "remove what this command wrote for all but so many newest versions",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "--poll-every": {
        "help": "keep running at an interval such as '5 minutes' rather than stop when caught up"
    },
    "--format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "--no-all-news": {"action": "store_true", "help": "leave out the list of all news"},
    "--end": {
        "type": date.fromisoformat,
        "help": "last day to search; today (UTC) by default",
    },
    "--days": {"type": int, "default": 30, "help": "days to look back"},
    "--step-days": {"type": int, "default": 5, "help": "days per search interval"},
}
_SCORING_OPTIONS = ("--tables", "--lexicon-file", "--rules")
_LANDING_OPTIONS = ("--landing", "--landing-format")
_STREAM_OPTIONS = (*_LANDING_OPTIONS, "--checkpoint", "--poll-every")
_PERIOD_OPTIONS = ("--end", "--days", "--step-days")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _load_lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    tables = Tables(spark, args.tables)
    valences_df = (
        read_valence_file(spark, args.lexicon_file)
        if args.lexicon_file
        else tables.valences()
    )
    return Lexicon.of(
        valences_df,
        tables.modifiers(),
        tables.extended_rules() if args.rules == "extended" else None,
    )


def _build_search_period(args: Namespace) -> SearchPeriod:
    return SearchPeriod(args.end or datetime.now(UTC).date(), args.days, args.step_days)


def _build_feed(spark: SparkSession, args: Namespace) -> Feed:
    return Feed(
        spark,
        args.landing,
        args.checkpoint,
        args.landing_format,
        poll_every=args.poll_every,
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        df.show(truncate=60)


def _print_tsv(df: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _show_audit(result: update.UpdateResult) -> int:
    _print_tsv(result.tickers.orderBy("run_id", "ticker_ord"))
    _print_tsv(result.audit().orderBy("run_id"))
    return EXIT_PARTIAL_FAILURE if result.failed_runs else 0


@_register_command("plan", "--tables", *_PERIOD_OPTIONS, "--save-to")
def _plan(spark: SparkSession, args: Namespace) -> None:
    """List the search requests for one run."""
    tables = Tables(spark, args.tables)
    _save_or_show(
        plan_search_requests(
            tables.watchlist(), tables.companies(), _build_search_period(args)
        ),
        args,
    )


@_register_command("adopt", "--source", "--store")
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from an existing CSV file or Parquet table."""
    adopt_store(spark, args.source, args.store)


@_register_command(
    "update", *_LANDING_OPTIONS, "--store", *_SCORING_OPTIONS, "--max-pages"
)
def _update(spark: SparkSession, args: Namespace) -> int:
    """Merge landed search runs into the store and score them."""
    lexicon = _load_lexicon(spark, args)
    result = update.update_store(
        spark, args.landing, args.store, lexicon, args.landing_format, args.max_pages
    )
    return _show_audit(result)


@_register_command(
    "update-from-corpus", "--store", *_SCORING_OPTIONS, *_PERIOD_OPTIONS, "--max-pages"
)
def _update_from_corpus(spark: SparkSession, args: Namespace) -> int:
    """Search the corpus for watchlist tickers and merge the results into the store."""
    tables = Tables(spark, args.tables)
    inputs = (tables.corpus(), tables.watchlist(), tables.companies())
    options = (_load_lexicon(spark, args), _build_search_period(args), args.max_pages)
    return _show_audit(update.update_store_from_corpus(*inputs, args.store, *options))


@_register_command("report", "--store", "--output", "--format", "--no-all-news")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the summary, the full news listing and one extract per ticker."""
    report.export_report(
        spark, args.store, args.output, not args.no_all_news, args.format
    )


@_register_command("recent", "--store", "--days", "--save-to")
def _recent(spark: SparkSession, args: Namespace) -> None:
    """List news in a lookback window ending at the latest article, reading only the relevant monthly partitions."""
    _save_or_show(
        trailing_news(NewsStore(spark, args.store).read_recent(args.days), [args.days]),
        args,
    )


@_register_command(
    "update-and-report",
    *_LANDING_OPTIONS,
    "--store",
    "--output",
    *_SCORING_OPTIONS,
    "--max-pages",
    "--no-all-news",
    "--format",
)
def _update_and_report(spark: SparkSession, args: Namespace) -> int:
    """Run the update and then the report."""
    paths = (args.landing, args.store, args.output)
    options = (args.landing_format, args.max_pages, not args.no_all_news, args.format)
    return _show_audit(
        report.update_and_report(spark, *paths, _load_lexicon(spark, args), *options)
    )


@_register_command("ledger", "--store", "--save-to")
def _ledger(spark: SparkSession, args: Namespace) -> None:
    """Show per-ticker results for each applied run, newest first."""
    _save_or_show(
        update.read_ledger(spark, args.store).orderBy(
            "run_id", "ticker_ord", ascending=[False, True]
        ),
        args,
    )


@_register_command(
    "recover", *_LANDING_OPTIONS, "--tables", "--output", *_PERIOD_OPTIONS, "--quota"
)
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Queue search requests for days missed because of rate limits or failed runs."""
    tables = Tables(spark, args.tables)
    inputs = (tables.watchlist(), tables.companies(), args.landing)
    recovery.queue_gap_requests(
        *inputs,
        args.output,
        _build_search_period(args),
        args.quota,
        args.landing_format,
    )


@_register_command("backfill", "--store", *_SCORING_OPTIONS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Build a store from the whole corpus."""
    tables = Tables(spark, args.tables)
    update.backfill_history(
        tables.corpus(), tables.aliases(), args.store, _load_lexicon(spark, args)
    )


@_register_command("maintain", "--store", *_SCORING_OPTIONS)
def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Backfill keys, then deduplicate, score and compact the store."""
    maintenance.maintain_store(spark, args.store, _load_lexicon(spark, args))


@_register_command("rescore", "--store", *_SCORING_OPTIONS, "--save-to")
def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore the whole store and list the label changes."""
    _save_or_show(
        maintenance.rescore_store(spark, args.store, _load_lexicon(spark, args)), args
    )


@_register_command("validate", "--store", "--output")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the store and split its rows into valid and quarantined datasets."""
    maintenance.validate_store(
        read_store(spark, args.store), args.output
    ).problem_counts().show()


@_register_command("daily", "--store", "--output")
def _daily(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the daily sentiment table from the store."""
    daily.upsert_daily_sentiment(read_store(spark, args.store), args.output)


@_register_command("export-csv", "--store", "--output")
def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the store as CSV files."""
    print(interchange.export_csv(read_store(spark, args.store), args.output))


@_register_command("consolidate", "--source", "--store")
def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge a folder of CSV stores into the store."""
    interchange.consolidate_csv_stores(read_csv_texts(spark, args.source), args.store)


@_register_command("compact", "location", "--keep-versions")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a store or table, and list the folders its latest versions no longer reference."""
    print(
        *maintenance.compact_location(
            spark, args.location, args.keep_versions
        ).obsolete,
        sep="\n",
    )


@_register_command("obsolete", "location")
def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """List a location's obsolete version folders, which can be archived or deleted."""
    for folder in VersionedFolder(spark, args.location).obsolete_folders():
        print(folder)


@_register_command(
    "stream-update",
    *_STREAM_OPTIONS,
    "--store",
    *_SCORING_OPTIONS,
    "--max-pages",
    "--keep-versions",
)
def _stream_update(spark: SparkSession, args: Namespace) -> None:
    """Merge each newly landed search run into the store."""
    options = (_load_lexicon(spark, args), args.max_pages, args.keep_versions)
    ingest.stream_update_store(
        _build_feed(spark, args), args.store, *options
    ).awaitTermination()


@_register_command("stream-tag", *_STREAM_OPTIONS, "--output", *_SCORING_OPTIONS)
def _stream_tag(spark: SparkSession, args: Namespace) -> None:
    """Tag and score newly landed articles."""
    aliases_df = Tables(spark, args.tables).aliases()
    ingest.stream_tag_and_score(
        _build_feed(spark, args), aliases_df, _load_lexicon(spark, args), args.output
    ).awaitTermination()


@_register_command("monitor", "monitor", *_STREAM_OPTIONS, "--output")
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Update a table from a stream of landed store rows (summary, alerts, bursts) or responses (health, sightings)."""
    _MONITORS[args.monitor](_build_feed(spark, args), args.output).awaitTermination()


@_register_command("query", "name", "--tables", "--save-to")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the input tables."""
    _save_or_show(all_queries()[args.name](spark, args.tables), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickertone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickertone").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (
        FileNotFoundError,
        FileExistsError,
        MissingColumnsError,
        ConcurrentWriteError,
    ) as error:
        print(f"tickertone: {error}", file=sys.stderr)
        return 1
