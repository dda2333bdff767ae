"""Tests for the skew-safe operators and the query plans built from them."""

import re
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.builders import column, create_df
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tickertone import scratch
from tickertone.jobs import maintenance
from tickertone.operators import merge, scaling
from tickertone.plans.catalog import all_queries
from tickertone.sources.tables import Tables

SKEWED_ROWS = [
    (n, "hot" if n % 3 == 0 else None if n % 7 == 0 else f"k{n % 500}")
    for n in range(6000)
]


@pytest.fixture
def skewed(spark):
    return create_df(spark, "id bigint, key string", SKEWED_ROWS).repartition(5)


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("limit", [1, 3, 1500])
def test_top_per_key(skewed, limit):
    key_counts, expected = Counter(), []
    for row_id, key in reversed(SKEWED_ROWS):
        key_counts[key] += 1
        if key_counts[key] <= limit:
            expected.append((row_id, key, key_counts[key]))
    assert_same_rows(
        scaling.top_per_key(skewed, ["key"], [desc("id")], limit, "rank"), expected
    )


def test_first_per_key_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 1, Partial" in get_query_plan(
        scaling.first_per_key(skewed, ["key"], ["id"]), capsys
    )


def test_group_totals_include_null_keys(skewed):
    key_counts = Counter(key for _, key in SKEWED_ROWS)
    min_ids = {key: row_id for row_id, key in reversed(SKEWED_ROWS)}
    totals_df = scaling.with_group_totals(
        skewed, ["key"], "id", first=(F.min, col("id")), size=(F.sum, lit(1))
    )
    assert_same_rows(
        totals_df,
        [(row_id, key, min_ids[key], key_counts[key]) for row_id, key in SKEWED_ROWS],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("k1", 3), ("absent", 4), (None, 5)],
    )
    assert_same_rows(
        scaling.salted_join(skewed, lookup_df, ["key"], "id", how),
        skewed.join(lookup_df, "key", how),
    )


def test_row_numbering_is_ordered_and_spreads_hot_key_across_partitions(
    skewed, configure
):
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    numbered_df = scaling.number_rows(skewed, ["key", "id"], "place", start=10)
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (row[1] or "", row[0]))
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*row, i) for i, row in enumerate(sorted_rows, 10)
    ]
    assert (
        max(column(numbered_df.groupBy(spark_partition_id()).count(), "count"))
        < len(SKEWED_ROWS) / 4
    )


def test_running_total(skewed):
    totals_df = scaling.with_running_total(skewed, ["id"], "id", "total")
    assert column(totals_df.orderBy("id"), "total") == list(
        accumulate(range(len(SKEWED_ROWS)))
    )


def test_broadcast_uses_measured_size_instead_of_spark_estimate(
    skewed, capsys, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in get_query_plan(
        skewed.join(scaling.broadcast_if_small(skewed), "id"), capsys
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1g")
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", 1000)
    assert "Broadcast" not in get_query_plan(
        skewed.join(scaling.broadcast_if_small(skewed), "id"), capsys
    )


@pytest.mark.parametrize(
    "name", ["update_news_store", "news_for_tickers", "point_in_time_summary"]
)
def test_results_match_reference_with_broadcast_disabled(
    spark, odd_dir, nothing_is_small, name
):
    assert_matches_reference_sql(all_queries()[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize(
    "name", ["score_sentiment", "match_aliases", "fetched_batches", "ticker_summary"]
)
def test_core_queries_avoid_python_udfs_and_use_equi_joins(
    spark, odd_dir, capsys, name
):
    plan = get_query_plan(all_queries()[name](spark, odd_dir), capsys)
    assert not [
        node
        for node in ("EvalPython", "InPandas", "Cartesian", "NestedLoop")
        if node in plan
    ]


def test_ticker_summary_prunes_article_text_columns(spark, odd_dir, capsys):
    assert "title" not in get_query_plan(
        all_queries()["ticker_summary"](spark, odd_dir), capsys
    )


def test_language_and_period_filters_are_pushed_down(spark, odd_dir, capsys):
    plan = get_query_plan(all_queries()["assign_intervals"](spark, odd_dir), capsys)
    assert (
        "EqualTo(lang,en)" in plan
        and "GreaterThanOrEqual(published_at,2025-02-28)" in plan
    )


@pytest.mark.parametrize(
    "name", ["trailing_news", "top_headlines", "filter_trailing", "window_stats"]
)
def test_trailing_window_start_filter_is_pushed_down(spark, odd_dir, capsys, name):
    assert "GreaterThanOrEqual(published_at,2025-0" in get_query_plan(
        all_queries()[name](spark, odd_dir), capsys
    )


def test_maintenance_deduplicates_without_shuffling_text(
    spark, odd_dir, lexicon, capsys, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        maintenance,
        "broadcast_if_small",
        lambda df: plans.append(get_query_plan(df, capsys)) or df,
    )
    maintenance.maintained(Tables(spark, odd_dir).store(), lexicon)
    assert "WindowGroupLimit" in plans[0] and "description" not in plans[0]
    assert not re.search(r"Exchange\nInput .*title", plans[0])


def test_row_numbering_runs_no_extra_count_job(spark, skewed):
    def count_jobs(job_group, action):
        spark.sparkContext.setJobGroup(job_group, job_group)
        action()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    baseline_job_count = count_jobs(
        "freezing", lambda: scratch.materialize(skewed.repartitionByRange("id"))
    )
    assert (
        count_jobs("numbering", lambda: scaling.number_rows(skewed, ["id"], "place"))
        == baseline_job_count
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(8000, "BroadcastHashJoin"), (-1, "SortMergeJoin")]
)
def test_semi_join_avoids_shuffle_when_id_bitmap_fits_broadcast_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", limit)
    expected_ids = [row_id for row_id in range(-3000, 3000) if row_id % 3]
    ids_df = create_df(
        spark, "id bigint", list(zip([*expected_ids, *expected_ids[:9], None, 1 << 40]))
    )
    matched_df = scaling.semi_join_by_id(spark.range(-3000, 3200), ids_df, "id")
    assert join in matched_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(matched_df, list(zip(expected_ids)))


def test_merge_shuffles_large_batch_once_to_find_existing_and_duplicate_ids(
    spark, nothing_is_small, capsys, monkeypatch
):
    plans = []
    key_schema = "news_id string, article_key string"
    monkeypatch.setattr(
        merge, "materialize", lambda df: plans.append(get_query_plan(df, capsys)) or df
    )
    batch_df = create_df(
        spark,
        f"run_id bigint, pos int, {key_schema}",
        [(1, 0, "a", "x"), (1, 1, "b", "y")],
    )
    merge_result = merge.merge_runs(
        create_df(spark, key_schema, [("a", "z")]), batch_df, ["pos"]
    )
    assert len(re.findall(r"Exchange\nInput .*(?:run_id|turn)", plans[0])) == 1
    assert column(merge_result.added, "news_id") == ["b"]
