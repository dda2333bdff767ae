"""Tests comparing story clustering and near-duplicate reprint detection with brute-force references."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import regex

from tests.builders import create_df, create_store_df, make_store_row, write_tables
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)
from tickertone.analytics import reprints
from tickertone.analytics.stories import connected_components
from tickertone.plans import analyses


def reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def test_connected_components_on_long_chains_and_star_graph(spark):
    shuffled_nodes = Random(1).sample(range(200), 200)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(200, 300)),
        *[(599, leaf) for leaf in range(300, 599)],
        (201, 200),
    ]
    expected = [
        (node, root)
        for node, root in reference_components(range(600), edges).items()
        if node != root
    ]
    assert_same_rows(
        connected_components(create_df(spark, "node bigint, other bigint", edges)),
        expected,
    )


def reference_story_ids(rows):
    groups = defaultdict(list)
    for row in rows:
        url = (row["url"] or "").strip()
        title = (row["title"] or "").strip().lower()
        if url:
            groups[url].append(row["ingest_seq"])
        if title and row["published_time"]:
            groups[title, row["published_time"].date()].append(row["ingest_seq"])
    edges = [edge for group in groups.values() for edge in pairwise(group)]
    return reference_components([row["ingest_seq"] for row in rows], edges)


def test_story_clusters(spark, any_dir):
    story_ids = reference_story_ids(run_reference_sql("dated_store", any_dir))
    cluster_sizes = Counter(story_ids.values())
    expected = [
        (seq, story_id, cluster_sizes[story_id]) for seq, story_id in story_ids.items()
    ]
    assert_same_rows(analyses.story_clusters(spark, any_dir), expected)


def test_story_summary(spark, any_dir, tmp_path):
    rows = run_reference_sql("dated_store", any_dir)
    representatives = {}
    story_ids = reference_story_ids(rows)
    for row in sorted(
        rows, key=lambda row: (row["sentiment_score"] is None, row["ingest_seq"])
    ):
        representatives.setdefault((row["ticker"], story_ids[row["ingest_seq"]]), row)
    deduplicated_dir = write_tables(tmp_path, {"news_store": representatives.values()})
    assert_matches_reference_sql(
        analyses.story_summary(spark, any_dir), "ticker_summary", deduplicated_dir
    )


def assert_finds_every_reprint(spark, data_dir):
    rows_by_ticker = defaultdict(list)
    expected_similarities = defaultdict(dict)
    for row in run_reference_sql("ticker_days", data_dir):
        title = (row["title"] or "").strip().lower()
        if tokens := set(regex.findall(r"[\p{L}\p{N}]+", title)):
            rows_by_ticker[row["ticker"]].append(
                (row["published_time"], row["ingest_seq"], title, tokens)
            )
    for rows in rows_by_ticker.values():
        for (earlier_ts, earlier_seq, earlier_title, earlier_tokens), (
            later_ts,
            seq,
            title,
            later_tokens,
        ) in combinations(sorted(rows), 2):
            if (
                later_ts - earlier_ts <= timedelta(days=1)
                and title != earlier_title
                and len(earlier_tokens & later_tokens) * 5
                >= len(earlier_tokens | later_tokens) * 4
            ):
                expected_similarities[seq][earlier_seq] = len(
                    earlier_tokens & later_tokens
                ) / len(earlier_tokens | later_tokens)

    actual = analyses.reworded_reprints(spark, data_dir).collect()
    assert sorted(row.ingest_seq for row in actual) == sorted(expected_similarities)
    assert all(
        expected_similarities[row.ingest_seq].get(row.earlier_seq) == row.similarity
        for row in actual
    )
    return len(actual)


def test_reprints(spark, any_dir):
    assert_finds_every_reprint(spark, any_dir)


def test_finds_reprints_near_similarity_threshold_across_title_lengths(spark, tmp_path):
    rng = Random(5)
    vocabulary = [f"w{i}" for i in range(120)]
    rows = []
    for token_count in [*range(1, 41), 90]:
        base_tokens = rng.sample(vocabulary, token_count)
        for _ in range(20):
            drop_count, add_count = (
                rng.randint(0, token_count // 8 + 1) for _ in range(2)
            )
            title = " ".join(
                rng.sample(base_tokens, max(token_count - drop_count, 1))
                + rng.sample(vocabulary, add_count)
            )
            base_time = datetime(2025, 3, 1) + timedelta(
                hours=6 * rng.randrange(14), seconds=rng.choice([0, 0, 1])
            )
            for delay_hours in rng.choice([[0], [0], [0, 3], [0, 0, 30]]):
                rows.append(
                    make_store_row(
                        len(rows),
                        title=title,
                        published_at=f"{base_time + timedelta(hours=delay_hours):%FT%TZ}",
                    )
                )
    assert (
        200
        < assert_finds_every_reprint(
            spark, write_tables(tmp_path, {"news_store": rows})
        )
        < len(rows) - 200
    )


def generate_high_volume_day(row_count):
    """Generate rows for one ticker and day. The small vocabulary makes even each title's rarest tokens frequent."""
    rng = Random(6)
    vocabulary = [f"w{i}" for i in range(24)]
    return [
        make_store_row(seq, title=" ".join(rng.sample(vocabulary, rng.randint(9, 11))))
        for seq in range(row_count)
    ]


def test_finds_all_reprints_when_candidate_blocks_are_split(spark, tmp_path):
    assert (
        assert_finds_every_reprint(
            spark,
            write_tables(tmp_path, {"news_store": generate_high_volume_day(1200)}),
        )
        > 20
    )


def test_candidate_pairs_scale_linearly_on_high_volume_day(spark, monkeypatch):
    pair_counts = []
    generate_pairs = reprints._pairs_in_meetings

    def record_pair_count(entries_df):
        pair_counts.append(generate_pairs(entries_df).count())
        return generate_pairs(entries_df).limit(0)

    monkeypatch.setattr(reprints, "_pairs_in_meetings", record_pair_count)
    for row_count in (2000, 4000):
        reprints.reworded_reprints(
            create_store_df(spark, *generate_high_volume_day(row_count))
        )
    assert pair_counts[1] < 2.5 * pair_counts[0]
