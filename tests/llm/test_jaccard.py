"""Tests for the sketch-based similarity join and connected components against a brute-force reference."""

from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from tests.builders import create_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    in_order,
    create_documents_df_from_rows,
    with_conflicting_columns,
    words,
)
from tickertone.llm import jaccard
from tickertone.llm.components import connected_components
from tickertone.llm.parity import Similarity, fold_sketches


def shingle_set(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_similar_pairs(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    scored_pairs = (
        (i, j, Fraction(len(a & b), len(a | b)))
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b)
    )
    return [
        (i, j, float(score))
        for i, j, score in scored_pairs
        if score >= Fraction(str(threshold))
    ]


def reference_component_ids(node_count, edges):
    components = {node: {node} for node in range(node_count)}
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in range(node_count)]


def apply_random_edits(rng, original, edit_count):
    edited = list(original)
    for _ in range(edit_count):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


def generate_near_duplicates(rng):
    """Generate near-duplicate chains around the threshold, texts spanning size bands, and shared boilerplate."""
    texts, boilerplate = [], words(rng, 60)
    for size in (2, 5, 9, 30, 110, 150, 290, 600):
        variants = [words(rng, size)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, size // 40 + 1)
                )
            )
        texts += variants
    base_words = words(rng, 1200)
    texts += [base_words[: int(8 * 1.17**step)] for step in range(32)]
    texts += [boilerplate + words(rng, rng.randrange(40)) for _ in range(50)]
    corpus = (
        [rng.choice([str.upper, str.lower])(" ".join(text)) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["É", "é"]
    )
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("size", "threshold", "tile_size"), [(4, 0.85, 256), (5, 0.8, 3), (2, 0.4, 8)]
)
def test_duplicate_groups_match_reference_components(spark, size, threshold, tile_size):
    texts = generate_near_duplicates(Random(size))
    shingle_sets = [shingle_set(text, size) for text in texts]
    expected = zip(
        map(len, shingle_sets),
        reference_component_ids(
            len(shingle_sets), brute_force_similar_pairs(shingle_sets, threshold)
        ),
    )
    grouped_df = jaccard.with_duplicate_groups(
        create_documents_df(spark, texts), size, threshold, tile_size
    )
    assert in_order(grouped_df, "n_shingles", "component_id") == list(expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicates(Random(9))
    shingle_sets = [
        shingle_set(text, 4) if texts.index(text) == doc_id else set()
        for doc_id, text in enumerate(texts)
    ]
    pairs_df, members_df = jaccard.find_similar_pairs(
        create_documents_df(spark, texts), 4, 0.85, tile_size=5
    )
    assert_same_rows(pairs_df, brute_force_similar_pairs(shingle_sets, 0.85))
    assert_same_rows(
        members_df,
        [
            (doc_id, texts.index(text))
            for doc_id, text in enumerate(texts)
            if shingle_set(text, 4)
        ],
    )


def test_hamming_distance_never_exceeds_symmetric_difference():
    rng = Random(2)
    similarity = Similarity(3, Fraction(4, 5))
    for size in (4, 40, 100, 105, 410, 2000):
        original = words(rng, size)
        texts = [
            " ".join(text).encode()
            for text in (original, apply_random_edits(rng, original + words(rng, 9), 3))
        ]
        sketches = similarity.sketches(*similarity.hashed_sets(texts))
        left, right = fold_sketches(sketches, min(map(len, sketches)))
        difference = len(similarity.shingles(texts[0]) ^ similarity.shingles(texts[1]))
        assert difference / 2 < np.bitwise_count(left ^ right).sum() <= difference


def test_large_group_needs_few_comparisons_and_boilerplate_is_pruned(
    spark, monkeypatch
):
    rng = Random(3)
    call_stats = []
    original_verified = jaccard._SketchJoin.verified
    original = words(rng, 300)
    boilerplate = words(rng, 60)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1200)] + [
        boilerplate + words(rng, 100) for _ in range(1200)
    ]

    def spy_verified(join, pairs):
        call_stats.append((pairs.count(), join.suspects.count()))
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard._SketchJoin, "verified", spy_verified)
    assert (
        jaccard.drop_near_duplicates(
            create_documents_df(spark, map(" ".join, texts)), tile_size=64
        ).count()
        == 1201
    )
    assert sum(pair_count for pair_count, _ in call_stats) < 3 * 1200
    assert call_stats[0][1] < 1250


def test_groups_just_below_threshold_avoid_pairwise_verification(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard._SketchJoin.verified

    def make_variant(doc_id, edited_positions):
        return " ".join(
            f"own{doc_id}x{pos}" if pos in edited_positions else f"word{pos}"
            for pos in range(400)
        )

    def spy_verified(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    # Cross-group pairs differ in 90 shingles and the limit is 88, a margin usually too small for sketches to detect.
    texts = [make_variant(doc_id, [10 + doc_id]) for doc_id in range(150)]
    texts += [make_variant(doc_id, range(200, 360, 20)) for doc_id in range(150, 210)]
    monkeypatch.setattr(jaccard._SketchJoin, "verified", spy_verified)
    assert sorted(
        row.doc_id
        for row in jaccard.drop_near_duplicates(
            create_documents_df(spark, texts)
        ).collect()
    ) == [0, 150]
    assert sum(pair_counts) < 4 * len(texts)


def test_screening_keeps_exactly_the_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_SIDE", 10_000)
    texts = [
        text for text in generate_near_duplicates(Random(6)) if shingle_set(text, 4)
    ]
    shingle_sets = [shingle_set(text, 4) for text in texts]
    nodes_df = create_df(
        spark,
        "node long, text string, size long",
        list(zip(range(len(texts)), texts, map(len, shingle_sets))),
    )
    join = jaccard._SketchJoin(
        Similarity(4, Fraction(17, 20)), 256, nodes_df, nodes_df, nodes_df
    )
    screened_df = join._screened(
        create_df(
            spark, "node long, other long", list(combinations(range(len(texts)), 2))
        )
    )
    assert_same_rows(
        screened_df,
        [pair[:2] for pair in brute_force_similar_pairs(shingle_sets, 0.85)],
    )


def test_exhaustive_round_generates_all_candidates_for_pending_nodes_only(spark):
    schema = "node long, size long, sketch binary, slack long, buckets array<long>"
    nodes_df = create_df(
        spark,
        schema,
        [(node, 50, bytes(64), 5 if node % 3 else -1, [0]) for node in range(12)],
    )
    join = jaccard._SketchJoin(
        Similarity(4, Fraction(17, 20)), 2, nodes_df, nodes_df, nodes_df
    )
    components_df = create_df(
        spark, "node long, component long", [(node, 0) for node in range(8)]
    )
    pairs_df = join._narrowed(create_df(spark, "node long", [(1,), (9,)])).candidates(
        components_df, None, exhaustive=True
    )
    expected = [(1, other) for other in range(8, 12)] + [
        (9, other) for other in range(12) if other % 3
    ]
    assert_same_rows(pairs_df.select("node", "other"), expected)


def test_word_hashes_match_iff_words_match_at_any_length():
    tokens = [
        b"a" * prefix_length + marker + b"a" * suffix_length
        for prefix_length in range(40)
        for suffix_length in range(9)
        for marker in (b"b", b"\0")
    ]
    texts = [
        b"",
        b" \t\n\x0b\x0c\r",
        *(word + b"\x0b" + word.upper() for word in tokens),
        b"\x08 \x0e\r\xc2\xa0",
    ]
    hashes, sizes = Similarity(1, Fraction(1)).hashed_sets(texts)
    assert sizes.tolist() == [0, 0, *[1] * len(tokens), 3]
    assert len(np.unique(hashes)) == len(hashes)


def test_unrelated_texts_of_any_size_share_no_blocking_key():
    similarity = Similarity(5, Fraction(4, 5))
    texts = [
        " ".join(f"own{size}x{pos}" for pos in range(size)).encode()
        for size in range(1, 1100)
    ]
    keys = np.concatenate(
        [keys for keys, _ in similarity.block_keys(*similarity.hashed_sets(texts))]
    )
    assert len(np.unique(keys)) == len(keys)


@pytest.mark.parametrize(
    "threshold", [Fraction(2, 5), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_band_of_smaller_set_covers_max_allowed_difference(threshold):
    similarity = Similarity(5, threshold)
    smaller, larger = np.array(
        [(a, b) for a in range(1, 700) for b in range(a, int(a / threshold) + 1)]
    ).T
    for sizes in (smaller, larger):
        max_differences = similarity.differences_in_band(
            sizes, similarity.band(smaller)
        )
        assert (
            max_differences >= similarity.allowed_difference(smaller + larger)
        ).all()


def test_slack_prunes_exactly_the_pairs_with_too_many_unique_shingles():
    similarity = Similarity(4, Fraction(17, 20))
    for shared, left_only, right_only in product(range(1, 70), range(12), range(12)):
        is_candidate = (
            similarity.slack(shared + left_only, left_only)
            + similarity.slack(shared + right_only, right_only)
            >= 0
        )
        assert is_candidate == (
            Fraction(shared, shared + left_only + right_only) >= similarity.threshold
        )


def test_templated_texts_avoid_pairwise_comparison(spark, monkeypatch):
    template = words(Random(5), 200)
    member_counts = []
    original_tiles = jaccard._SketchJoin._tiles
    suffixes = [[f"own{i}x{pos}" for pos in range(24 + i % 30)] for i in range(1500)]
    texts = [template, *(template[len(suffix) :] + suffix for suffix in suffixes)]
    # This text has too many unique shingles to match anything but the unmodified template.
    texts.append(template + [f"tail{pos}" for pos in range(45)])

    def spy_tiles(join, members, exhaustive):
        tiles_df = original_tiles(join, members, exhaustive)
        member_counts.append(tiles_df.selectExpr("sum(size(tile))").first()[0])
        return tiles_df

    monkeypatch.setattr(jaccard._SketchJoin, "_tiles", spy_tiles)
    grouped_df = jaccard.with_duplicate_groups(
        create_documents_df(spark, map(" ".join, texts)), tile_size=16
    )
    assert in_order(grouped_df, "component_id") == [
        (component_id,) for component_id in [*range(1501), 0]
    ]
    first_round_count, exhaustive_round_count = member_counts
    assert exhaustive_round_count < first_round_count


def test_handles_ties_duplicates_nulls_and_conflicting_columns(spark):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (None, "a b c d e"),
        (2, "a b c x"),
        (7, None),
        (8, ""),
        (None, "z"),
    ]
    docs = with_conflicting_columns(
        create_documents_df_from_rows(spark, rows), "component_id", "node", "digest"
    )
    grouped_df = jaccard.with_duplicate_groups(docs, shingle_words=1).select(
        "doc_id", "component_id", "node"
    )
    expected_labels = [(5, 5), (5, 5), (None, 5), (2, 2), (7, 7), (8, 8), (None, None)]
    assert_same_rows(grouped_df, [(*row, "mine") for row in expected_labels])
    deduplicated_df = jaccard.drop_near_duplicates(docs, shingle_words=1)
    assert_same_rows(
        deduplicated_df, [(*row, *["mine"] * 4) for row in rows[:1] + rows[3:]]
    )


def test_empty_input_returns_empty_output(spark):
    assert jaccard.with_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_connected_components_of_chain_star_and_forest_spanning_multiple_tasks(spark):
    rng = Random(4)
    edges = [(node, node + 1) for node in range(400)] + [
        (500, node) for node in range(501, 900)
    ]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    labels = dict(
        connected_components(
            create_df(spark, "node long, other long", edges), links_per_task=200
        ).collect()
    )
    expected = reference_component_ids(1500, edges)
    assert labels.keys() == {node for edge in edges for node in edge}
    assert all(
        expected[node] == expected[label] and label == labels[expected[node]]
        for node, label in labels.items()
    )
