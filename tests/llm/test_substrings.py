"""Tests for substring deduplication, compared with a brute-force sliding-window reference."""

from random import Random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    in_order,
    create_documents_df_from_rows,
    with_conflicting_columns,
    words,
)
from tickertone.llm.substrings import level_lengths, remove_repeated_passages


def brute_force_substring_dedup(texts, window_size):
    first_seen, results = {}, []
    for doc_id, text in enumerate(texts):
        doc_words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(doc_words) - window_size + 1):
            if (
                first_seen.setdefault(
                    tuple(doc_words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window_size))
        results.append(
            (
                [word for i, word in enumerate(doc_words) if i not in removed_indices],
                len(doc_words),
                len(removed_indices),
            )
        )
    return results


def generate_overlapping_texts(rng, window_size):
    """Generate texts from random words, shared passage excerpts near the window size, and repeating patterns."""
    passages = [words(rng, 4 * window_size) for _ in range(3)] + [
        ["so"] * 3 * window_size,
        ["to", "fro"] * 2 * window_size,
    ]
    texts = []
    for _ in range(150):
        doc_words = words(rng, rng.randrange(window_size + 1))
        for passage in rng.choices(passages, k=rng.randrange(3)):
            start = rng.randrange(window_size)
            size = rng.choice(
                [window_size - 1, window_size, window_size + 1, 3 * window_size]
            )
            doc_words += passage[start : start + size] + words(rng, rng.randrange(3))
        passages.append(doc_words)
        texts.append(rng.choice([" ", "\n", " \t"]).join(doc_words))
    return texts + texts[:5] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(("length", "levels"), [(50, 3), (50, 5), (7, 2), (1, 3)])
def test_deduplication_matches_brute_force(spark, length, levels):
    texts = generate_overlapping_texts(Random(length + levels), length)
    actual = in_order(
        remove_repeated_passages(create_documents_df(spark, texts), length, levels),
        "text",
        "n_words",
        "n_removed",
    )
    assert [
        ((text or "").encode().split(), *counts) for text, *counts in actual
    ] == brute_force_substring_dedup(texts, length)


def test_window_length_roughly_doubles_per_level():
    assert level_lengths(50, 3) == [13, 25, 50]
    assert level_lengths(2, 4) == [1, 2]


def test_detects_duplicate_at_end_of_long_text(spark):
    doc_words = words(Random(1), 200_000)
    deduplicated_df = remove_repeated_passages(
        create_documents_df(
            spark, [" ".join(doc_words[-60:]), " ".join(doc_words), " ".join(doc_words)]
        )
    )
    assert in_order(deduplicated_df, "n_removed") == [(0,), (60,), (200_000,)]


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, " a b c  d\n"),
        (1, " a b c  d\n"),
        (2, "x\na b c y\nz"),
        (2, "b c d k"),
        (None, "c y z"),
        (3, None),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(
            create_documents_df_from_rows(spark, rows), "n_words", "spans", "rank"
        ),
        min_words=3,
    )
    expected = [(1, " a b c  d\n", 4)] * 2 + [
        (2, "x\ny\nz", 6),
        (2, "k", 4),
        (None, "", 3),
        (3, None, 0),
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_words", "spans"),
        [(*row, "mine") for row in expected],
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "n_words",
        "spans",
        "rank",
        "odd.name",
        "n_removed",
    ]


def test_texts_are_shuffled_only_once(spark, data_dir):
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).select("n_removed")
    deduplicated_df.collect()
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
