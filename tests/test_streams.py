"""Streams give the batch result in any arrival order, also when stopped on either side of a save."""

import shutil
from dataclasses import replace
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    TABLE_SCHEMAS,
    column,
    create_df,
    write_landing_json,
    make_response_page,
    make_api_article,
    make_store_row,
    write_parquet_file,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql
from tests.odd_data import generate_edge_case_tables
from tickertone.plans.store import with_origin, create_working_store
from tickertone.plans.streams import replay
from tickertone.sources.store import read_store
from tickertone.sources.tables import Tables
from tickertone.sources.versions import VersionedTable
from tickertone.streaming import ingest, news, responses
from tickertone.streaming.runtime import Feed


def whole_table(spark, path):
    return VersionedTable(spark, path).read().drop("published_day")


def run_twice_from_one_checkpoint(feed, start):
    """Run the stream, then again from the state before, as after a stop between saving and checkpointing."""
    earlier = replace(
        feed,
        checkpoint_path=shutil.copytree(
            feed.checkpoint_path, f"{feed.checkpoint_path}-copy"
        ),
    )
    start(feed).awaitTermination()
    start(earlier).awaitTermination()
    return earlier


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


@pytest.mark.parametrize(
    ("stream", "source", "read"),
    [
        (news.stream_ticker_summary, "news_store", whole_table),
        (news.stream_negative_news_alerts, "news_store", whole_table),
        (news.stream_news_bursts, "news_store", news.read_news_bursts),
        (responses.stream_response_health, "response_pages", whole_table),
        (responses.stream_article_sightings, "response_pages", whole_table),
        (ingest.stream_tag_and_score, "article_corpus", whole_table),
    ],
)
def test_order_stops_and_replays_do_not_matter(
    spark,
    odd_dir,
    tmp_path,
    feed,
    lexicon,
    stop_before_publishing,
    stream,
    source,
    read,
):
    tables = Tables(spark, odd_dir)
    table_path = str(tmp_path / "table")
    rows = [tuple(row) for row in spark.read.parquet(tables.path(source)).collect()]
    Random(3).shuffle(rows)
    lookups = (
        (tables.aliases(), lexicon) if stream is ingest.stream_tag_and_score else ()
    )

    def land(third):
        write_parquet_file(
            tmp_path / "landing" / f"{third}.parquet",
            TABLE_SCHEMAS[source],
            rows[third::3],
        )

    def start(current):
        return stream(current, *lookups, table_path)

    land(0)
    start(feed).awaitTermination()
    so_far = write_tables(
        tmp_path / "so_far", generate_edge_case_tables(seed=1) | {source: rows[0::3]}
    )
    assert_matches_reference_sql(read(spark, table_path), stream.__name__, so_far)
    land(1)
    with stop_before_publishing(table_path):
        start(feed).awaitTermination()
    feed = run_twice_from_one_checkpoint(feed, start)
    land(2)
    start(feed).awaitTermination()
    assert_matches_reference_sql(read(spark, table_path), stream.__name__, odd_dir)


def test_the_streaming_update_equals_the_batch_update(
    spark, odd_dir, tmp_path, feed, lexicon
):
    tables = Tables(spark, odd_dir)
    feed = replace(feed, file_format="json")
    store_path = create_working_store(tables)
    pages = [row.asDict() for row in tables.pages().collect()]

    def land(runs):
        write_landing_json(
            tmp_path / "landing",
            f"from-{runs[0]}",
            *[page for page in pages if page["run_id"] in runs],
        )

    def start(current):
        return ingest.stream_update_store(current, store_path, lexicon)

    land(range(1, 2))
    start(feed).awaitTermination()
    land(range(2, 7))
    feed = run_twice_from_one_checkpoint(feed, start)
    land(range(7, 11))
    start(feed).awaitTermination()
    assert_matches_reference_sql(
        with_origin(read_store(spark, store_path), "run_id"),
        "update_news_store",
        odd_dir,
    )


def test_the_summary_follows_an_anchor_that_creeps_through_a_day(spark, tmp_path, feed):
    arrivals = [
        [("OLD", None)],
        [("OLD", "2025-03-01T06:00:00Z"), ("OLD", "2025-03-01T18:00:00Z")],
        [("NEW", "2025-03-31T06:00:00Z")],
        [(None, "2025-03-31T06:00:01Z"), ("OLD", "2025-03-01T12:00:00Z")],
    ]
    rows, table_path = [], str(tmp_path / "table")
    for step, arrival in enumerate(arrivals):
        new = [
            make_store_row(10 * step + n, ticker=ticker, published_at=time)
            for n, (ticker, time) in enumerate(arrival)
        ]
        rows += new
        write_parquet_file(
            tmp_path / "landing" / f"{step}.parquet", TABLE_SCHEMAS["news_store"], new
        )
        news.stream_ticker_summary(feed, table_path).awaitTermination()
        so_far = write_tables(tmp_path / f"step{step}", {"news_store": rows})
        assert_matches_reference_sql(
            whole_table(spark, table_path), "ticker_summary", so_far
        )


def test_a_table_refuses_increments_from_a_new_checkpoint(
    spark, odd_dir, tmp_path, feed
):
    Tables(spark, odd_dir).store().repartition(2).write.parquet(feed.landing_path)
    table_path = str(tmp_path / "table")
    news.stream_news_bursts(
        replace(feed, files_per_increment=1), table_path
    ).awaitTermination()
    assert VersionedTable(spark, table_path).notes["increment"] == 1
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        news.stream_news_bursts(
            replace(feed, checkpoint_path=str(tmp_path / "other")), table_path
        ).awaitTermination()


@pytest.mark.parametrize(
    ("stream", "source", "row"),
    [
        (
            news.stream_news_bursts,
            "news_store",
            lambda number, time: make_store_row(number, published_at=time),
        ),
        (
            responses.stream_article_sightings,
            "response_pages",
            lambda run, time: make_response_page(
                run, [make_api_article("u", "t", time)]
            ),
        ),
    ],
)
def test_an_increment_leaves_the_files_of_other_days_alone(
    spark, tmp_path, feed, stream, source, row
):
    table_path = str(tmp_path / "table")
    for day in (1, 2):
        write_parquet_file(
            tmp_path / "landing" / f"{day}.parquet",
            TABLE_SCHEMAS[source],
            [row(day, f"2025-03-0{day}")],
        )
        stream(feed, table_path).awaitTermination()
    assert sorted(
        column(
            VersionedTable(spark, table_path).read(version_column="version"), "version"
        )
    ) == [1, 2]


def test_replayed_pages_land_compressed_and_arrive_whole(spark):
    schema = TABLE_SCHEMAS["response_pages"]
    arrived = []
    landings = []
    pages = [
        make_response_page(
            run,
            [
                make_api_article(f"url{number}", "A made-up title")
                for number in range(100)
            ],
        )
        for run in range(4)
    ]

    def start(feed):
        landings.append(Path(feed.landing_path))
        return feed.start(
            feed.read(schema),
            lambda increment: arrived.extend(column(increment.rows, "body")),
        )

    replay(create_df(spark, schema, pages), "run_id", start, "json")
    assert arrived == [one["body"] for one in pages]
    assert (
        0
        < sum(file.stat().st_size for file in landings[0].glob("*/part-*"))
        < sum(map(len, arrived)) / 4
    )
