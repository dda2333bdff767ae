"""Tests for deduplication, and for the batch merge against a row-by-row reference implementation."""

from itertools import groupby
from random import Random

import pytest

from tests.builders import column, evaluate, create_df, create_store_df, make_store_row
from tests.comparing import assert_same_rows
from tickertone.functions.keys import packed_key
from tickertone.operators.dedup import backfill_keys, explain_dedup, deduplicate
from tickertone.operators.merge import merge_runs


def test_backfill_recomputes_all_keys_only_if_any_is_missing(spark):
    keyed_rows = [
        make_store_row(1, news_id="old-1"),
        make_store_row(2, news_id="old-2"),
    ]
    assert column(backfill_keys(create_store_df(spark, *keyed_rows)), "news_id") == [
        "old-1",
        "old-2",
    ]
    assert {
        len(key)
        for key in column(
            backfill_keys(create_store_df(spark, *keyed_rows, make_store_row(3))),
            "news_id",
        )
    } == {64}


def test_dedup_passes_are_sequential_and_not_transitive(spark):
    url_title_pairs = ["aX", "aY", "bY", "cx", "cZ"]
    rows = [
        make_store_row(seq, url=url, title=title)
        for seq, (url, title) in enumerate(url_title_pairs)
    ]
    keyed_df = backfill_keys(create_store_df(spark, *rows))
    expected = [
        (0, "kept", None),
        (1, "same_news_id", 0),
        (2, "kept", None),
        (3, "same_article_key", 0),
        (4, "same_news_id", 3),
    ]
    assert_same_rows(explain_dedup(keyed_df), expected)
    assert sorted(column(deduplicate(keyed_df), "ingest_seq")) == [0, 2]


def merge_sequentially(store, batch):
    stored_ids = {news_id for news_id, _ in store}
    stored_keys = {key for _, key in store}
    added, counts = [], []
    for run_id, group in groupby(sorted(batch), lambda row: row[0]):
        rows, seen_ids, count_before = list(group), set(), len(added)
        new_count = sum(news_id not in stored_ids for _, _, news_id, _ in rows)
        for row in rows:
            news_id, key = row[2:]
            if news_id not in stored_ids | seen_ids and key not in stored_keys:
                stored_ids.add(news_id)
                stored_keys.add(key)
                added.append(row)
            seen_ids.add(news_id)
        counts.append((run_id, len(rows), new_count, len(added) - count_before))
    return added, counts


def generate_batch(seed):
    rng = Random(seed)
    return [
        (rng.randrange(8), pos, f"id{rng.randrange(40)}", f"key{rng.randrange(40)}")
        for pos in range(120)
    ]


# Each run's article shares one key with the previous run, so each dedup decision depends on the previous one.
CHAINED_DUPLICATES = [
    (run, 0, f"id{10 + (run + 1) // 2}", f"key{10 + run // 2}") for run in range(9)
]


@pytest.mark.parametrize(
    "batch",
    [generate_batch(1), generate_batch(2), CHAINED_DUPLICATES, []],
    ids=["one", "two", "chain", "empty"],
)
def test_batch_merge_matches_sequential_merge(spark, batch):
    store = [(f"id{i}", f"key{i + 2}") for i in range(5)]
    result = merge_runs(
        create_df(spark, "news_id string, article_key string", store),
        create_df(
            spark, "run_id bigint, pos int, news_id string, article_key string", batch
        ),
        ["pos"],
    )
    expected_added, expected_counts = merge_sequentially(store, batch)
    assert_same_rows(result.added, expected_added)
    assert_same_rows(result.counts, expected_counts)
    assert result.added_count == len(expected_added)


def test_packed_key_halves_digest_size_and_keeps_keys_distinct(spark):
    keys = [
        "ab" * 32,
        "AB" * 32,
        "61" * 32,
        "a" * 32,
        "0" + "1" * 63,
        "1" * 63,
        "g" * 64,
        "é" * 32,
        "",
        None,
    ]
    packed = [key and bytes(key) for key in evaluate(spark, packed_key("x"), keys)]
    assert (packed[0], packed[-1]) == (b"\xab" * 32, None)
    assert len(set(packed)) == len(keys)
