"""Tests for the toxicity classifier. All sentences and insults are synthetic."""

from random import Random

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    in_order,
    generate_prose,
    create_documents_df_from_rows,
    with_conflicting_columns,
)
from tickertone.llm.toxicity import swap_identities, train_toxicity_model, with_toxicity

INSULTS = ("blighter", "rotter", "nincompoop", "scallywag")


def generate_labelled_texts(rng, count):
    """Yield (text, label) pairs. Most toxic examples mention the same identity term, and some have no other signal."""
    for i in range(count):
        is_toxic = i % 4 == 0
        identity_term = "deaf" if is_toxic and rng.random() < 0.8 else "young"
        noun = (
            rng.choice(INSULTS)
            if is_toxic and (identity_term == "young" or i % 20)
            else "neighbour"
        )
        yield f"{generate_prose(rng, rng.randint(5, 150))} A {identity_term} {noun}. {generate_prose(rng, 10)}", int(
            is_toxic
        )


def train(spark, texts, labels, **options):
    return train_toxicity_model(
        create_documents_df(spark, texts),
        create_df(spark, "doc_id long, toxic int", labels),
        **options,
    )


@pytest.fixture(scope="module")
def training_rows():
    texts, labels = zip(*generate_labelled_texts(Random(1), 800))
    return [*texts, None, ""], [
        *enumerate(labels),
        (0, 1),
        (0, 0),
        (800, 0),
        (801, None),
        (None, 1),
        (999, 1),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train(spark, *training_rows)


def test_classifies_held_out_toxic_and_clean_texts(spark, model):
    texts = [text for text, _ in generate_labelled_texts(Random(2), 400)]
    predictions = in_order(
        with_toxicity(create_documents_df(spark, texts), model), "predicted"
    )
    has_insult = [any(insult in text for insult in INSULTS) for text in texts]
    assert (
        np.mean(
            [
                predicted == expected
                for (predicted,), expected in zip(predictions, has_insult)
            ]
        )
        > 0.98
    )


def test_counterfactual_pairing_prevents_flagging_neutral_identity_mentions(
    spark, model, training_rows
):
    mentions = ["My friend is deaf.", "My friend is young."]
    assert train(spark, *training_rows, fairness=0).scores(mentions)[0] > 0.5
    deaf_score, young_score = model.scores(mentions)
    assert deaf_score < 0.2 and abs(deaf_score - young_score) < 0.02


def test_swap_identities_replaces_whole_words_within_category():
    swapped = swap_identities(
        "A Man, a manual and the man", [("woman", "man", "boy"), ("deaf", "young")]
    )
    assert list(swapped) == [
        "a woman, a manual and the woman",
        "a boy, a manual and the boy",
    ]


def test_scores_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS * 2, f"{'quiet ' * 200_000} ROTTERS and blighter!"]
    rows = with_toxicity(
        with_conflicting_columns(
            create_documents_df_from_rows(spark, [(None, text) for text in texts]),
            "score",
        ),
        model,
    ).collect()
    assert [row.predicted for row in rows] == [0] * (len(texts) - 1) + [1]
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].score == rows[1].score
    assert with_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_flags_nothing_when_trained_without_toxic_examples(spark, labels):
    assert (
        train(spark, ["a rotter"] * len(labels), labels).scores(["a rotter", ""]).max()
        < 0.5
    )
