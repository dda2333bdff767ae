"""Tests for language identification: held-out accuracy, rejection, and Kneser-Ney smoothing."""

from collections import Counter
from math import log2
from random import Random

import pytest

from tests.builders import create_df
from tests.llm.corpus import (
    create_documents_df,
    in_order,
    generate_prose,
    create_documents_df_from_rows,
    with_conflicting_columns,
)
from tickertone.llm.language import train_language_model, with_language

KNOWN_LANGUAGES = ("east", "north", "south")
LABELLED_TEXTS = [
    (
        generate_prose(Random(seed), 80, KNOWN_LANGUAGES[seed % 3]),
        KNOWN_LANGUAGES[seed % 3],
    )
    for seed in range(240)
]


def train(spark, rows, **options):
    return train_language_model(
        create_df(spark, "text string, lang string", rows).coalesce(2), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(
        spark,
        [*LABELLED_TEXTS, (None, "north"), ("", "void"), ("12", "void"), ("qqq", None)],
        order=3,
    )


def test_classifies_held_out_texts_and_rejects_unknown_language(spark, model):
    rng = Random(-1000)
    languages = [*KNOWN_LANGUAGES, "west"] * 50
    texts = [
        generate_prose(rng, rng.randint(5, 200), language).upper()
        for language in languages
    ]
    predictions = in_order(
        with_language(create_documents_df(spark, texts), model),
        "lang_pred",
        "rejected",
        "score",
    )
    for language, (predicted, rejected, score) in zip(languages, predictions):
        if language in KNOWN_LANGUAGES:
            assert predicted == language and not rejected and 0.9 < score <= 1
        else:
            assert predicted in KNOWN_LANGUAGES and rejected and 0 <= score < 0.5


def test_cross_entropy_matches_interpolated_kneser_ney(model):
    def extract_trigrams(text):
        padded = f"  {' '.join(text.replace('.', ' ').split())} "
        return [padded[start : start + 3] for start in range(len(padded) - 2)]

    counts = {
        3: Counter(
            ngram
            for text, language in LABELLED_TEXTS
            if language == "north"
            for ngram in extract_trigrams(text)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def estimate_probability(ngram):
        if not ngram:
            return 2**-16
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return estimate_probability(ngram[1:])
        return (
            max(counts[len(ngram)][ngram] - 0.75, 0)
            + 0.75 * len(context_counts) * estimate_probability(ngram[1:])
        ) / sum(context_counts)

    text = "skorval heim. dr lami zq"
    expected = -sum(
        log2(estimate_probability(ngram)) for ngram in extract_trigrams(text)
    ) / len(extract_trigrams(text))
    assert model.cross_entropies([text])[0][
        0, model.languages.index("north")
    ] == pytest.approx(expected)


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_prose(Random(1), 20_000, 'north')} {generate_prose(Random(2), 150_000, 'south')}"
    assert in_order(
        with_language(create_documents_df(spark, [text]), model), "lang_pred"
    ) == [("south",)]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        create_documents_df_from_rows(
            spark, [(None, text) for text in (None, "", "", "12 !", "́", "²")]
        ),
        "score",
    )
    predictions = (
        with_language(docs, model)
        .select("lang_pred", "score", "cross_entropy", "rejected")
        .collect()
    )
    assert list(map(tuple, predictions)) == [("und", 0.0, None, True)] * 6
    assert with_language(create_documents_df(spark, []), model).collect() == []


def test_model_is_pruned_to_max_entries_and_breaks_ties_alphabetically(spark):
    relabelled_rows = [
        (text, "twin") for text, language in LABELLED_TEXTS if language == "south"
    ]
    pruned_model = train(spark, LABELLED_TEXTS + relabelled_rows, max_entries=800)
    assert sum(len(weights.values) for weights, _ in pruned_model.orders) <= 800
    assert list(
        pruned_model.identify(
            [generate_prose(Random(-5), 50, language) for language in KNOWN_LANGUAGES]
        )[0]
    ) == list(KNOWN_LANGUAGES)


def test_model_trained_on_empty_input_rejects_only_texts_without_letters(spark):
    predictions_df = with_language(
        create_documents_df(spark, ["word", ""]), train(spark, [])
    )
    assert in_order(predictions_df, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]
