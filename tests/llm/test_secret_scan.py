"""Tests for secret scanning. All credentials are fake and grant no access."""

from itertools import pairwise, product
from random import Random
from string import ascii_letters, digits

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    in_order,
    generate_prose,
    create_documents_df_from_rows,
    with_conflicting_columns,
)
from tickertone.llm.crf import OUTSIDE, Tagger, _forward_backward
from tickertone.llm.secret_scan import (
    find_secrets,
    mask_secrets,
    match_patterns,
    train_secret_tagger,
    with_secrets,
)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_secret_tagger(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(Random(seed), 40) for seed in range(300)),
            ],
        )
    )


def path_scores(emissions, transitions):
    for path in product(range(3), repeat=len(emissions)):
        transition_score = sum(
            transitions[tag_pair] for tag_pair in pairwise((OUTSIDE, *path, OUTSIDE))
        )
        yield transition_score + sum(
            row[tag] for row, tag in zip(emissions, path)
        ), path


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_log_partition_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([5, 0, 1, 6, 3])
    emissions = rng.normal([2, 0, 0], 3, (15, 3))
    transitions = rng.normal(0, 1.5, (3, 3))
    scored_paths = [
        list(path_scores(sequence, transitions))
        for sequence in np.split(emissions, lengths.cumsum()[:-1])
        if len(sequence)
    ]
    tags = Tagger(emissions, transitions).tag(np.arange(15)[:, None], lengths)
    assert tags.tolist() == [tag for paths in scored_paths for tag in max(paths)[1]]
    expected = sum(
        np.logaddexp.reduce([score for score, _ in paths]) for paths in scored_paths
    )
    assert _forward_backward(emissions, transitions, lengths[lengths > 0])[
        0
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("\U0001f600 API_KEY': 'abc.12'", [("assign", 13, 19)]),
        ("token=abcde token\t=abcdef toKen=abcdef", []),
        ("secret=token=abcdef", [("assign", 7, 19)]),
        ("secret:token = abcdef", []),
        (f"AKIA{'Z' * 15} AKIA{'Z' * 16}", [("access", 20, 40)]),
        (f"{'a' * 23} passwd={'0' * 24}", [("assign", 31, 55), ("hex", 31, 55)]),
    ],
)
def test_match_patterns_returns_expected_spans(text, expected):
    assert match_patterns(text) == expected


def test_tagger_detects_held_out_secrets_missed_by_patterns(tagger):
    rng, texts, expected_spans = Random(-1), [], []
    secret_formats = [
        ("", "ghs_", 36),
        ("Bearer ", "", 30),
        ("pwd=", "", 14),
        ("signing_key: ", "", 32),
    ]
    for context, prefix, length in secret_formats * 50:
        secret = prefix + "".join(rng.choices(ascii_letters + digits, k=length))
        leading_text = f"{generate_prose(rng, 25)} {context}"
        texts.append(f"{leading_text}{secret} {generate_prose(rng, 25)}")
        expected_spans.append(
            [("tagged", len(leading_text), len(leading_text) + len(secret))]
        )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(find_secrets(tagger, texts), expected_spans)
            ]
        )
        >= 0.95
    )


def test_no_false_positives_on_clean_text(tagger):
    benign_texts = [
        "Call +1 (555) 555-0100 or write to jo.34@mail7.example.com from 192.0.2.17 about order 4000000000000002.",
        "Keep your password safe. The secret is patience, and the token of thanks was INTERNATIONALISATION.",
        "id = 123e4567-e89b-12d3-a456-426614174000\nversion: v2.10.1\nname=getElementById\nport = 8080",
        "Licensed under CC BY-NC 4.0. See https://example.org/docs/2024/getting-started for the iPhone15 guide.",
    ]
    texts = benign_texts + [
        generate_prose(Random(seed), 200, "south") for seed in range(100)
    ]
    assert [
        (text, spans)
        for text, spans in zip(texts, find_secrets(tagger, texts))
        if spans
    ] == []


def test_long_identifiers_with_digits_are_not_flagged(tagger):
    identifiers = [
        "getUserAccountSettings2",
        "ConvertBase64ToString",
        "AbstractRequestHandlerV2",
        "Annual_Report_2024",
    ]
    texts = [
        f"{generate_prose(Random(seed), 25)} {name} {generate_prose(Random(-seed), 25)}"
        for seed in range(20)
        for name in identifiers
    ]
    assert [
        (text, spans)
        for text, spans in zip(texts, find_secrets(tagger, texts))
        if spans
    ] == []


def test_masks_secret_at_end_of_long_text_and_preserves_other_content(spark, tagger):
    long_text = generate_prose(Random(1), 100_000)
    texts = [f'{long_text} token = "{"0af3" * 10}" é', *EDGE_CASE_TEXTS]
    masked = in_order(mask_secrets(create_documents_df(spark, texts), tagger), "text")
    assert masked == list(
        zip([f'{long_text} token = "[REDACTED]" é', *EDGE_CASE_TEXTS])
    )


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    untrained_tagger = train_secret_tagger(create_documents_df(spark, []))
    docs_df = with_conflicting_columns(
        create_documents_df_from_rows(
            spark, [(None, f"token={'0af3' * 6}")] * 2 + [(1, None)]
        ),
        "secrets",
    )
    actual = [
        list(map(tuple, row.secrets))
        for row in with_secrets(docs_df, untrained_tagger).collect()
    ]
    assert actual == [[("assign", 6, 30), ("hex", 6, 30)]] * 2 + [[]]
    assert (
        with_secrets(create_documents_df(spark, []), untrained_tagger).collect() == []
    )
