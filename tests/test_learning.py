"""Tests for model quality on held-out data and for leakage of that data into training."""

import math
import string
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import create_df, create_store_df, make_store_row
from tests.comparing import assert_same_rows, run_reference_sql
from tickertone.functions.scores import LABELS
from tickertone.functions.times import timestamp_literal
from tickertone.learning import forecast, lexicon, relevance, reviews, themes, tone
from tickertone.learning.classifier import TermClassifier
from tickertone.plans import FORECAST_CUTOFF, TRAINING_CUTOFF, models
from tickertone.sources.tables import Tables


def compute_roc_auc(positives, negatives):
    return np.mean(np.sign(np.subtract.outer(positives, negatives))) / 2 + 0.5


def get_expected_split(label, indexed_at):
    return (
        "unreviewed"
        if label is None
        else "train" if indexed_at < TRAINING_CUTOFF else "held_out"
    )


def with_held_out_reviews_changed(tables):
    held_out_flags_df = tables.corpus().select(
        "article_id",
        (col("indexed_at") >= timestamp_literal(TRAINING_CUTOFF)).alias("late"),
    )
    overrides = {"tone": lit("neutral"), "relevant": ~col("relevant")}
    label_exprs = {
        name: when(col("late"), value).otherwise(col(name))
        for name, value in overrides.items()
    }
    return (
        tables.reviews().join(held_out_flags_df, "article_id").withColumns(label_exprs)
    )


def test_predicts_tone_for_every_english_article(spark, odd_dir):
    labels = {
        row["article_id"]: row["human_tone"]
        for row in run_reference_sql("human_tones", odd_dir)
    }
    articles = {
        row["article_id"]: row for row in run_reference_sql("english_articles", odd_dir)
    }
    actual = models.learn_tone_classifier(spark, odd_dir).collect()
    expected = [
        (key, get_expected_split(labels.get(key), row["indexed_at"]), labels.get(key))
        for key, row in articles.items()
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(
        row.predicted_tone in LABELS and 1 / 3 <= row.confidence <= 1 for row in actual
    )


def test_tone_classifier_beats_majority_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    tables = Tables(spark, data_dir)

    def fit_and_predict(reviews_df):
        dataset_df = reviews.build_tone_dataset(
            tables.corpus(), reviews_df, TRAINING_CUTOFF
        )
        predictions_df, accuracy = tone.learn_tone_classifier(dataset_df, str(tmp_path))
        return predictions_df.orderBy("article_id").collect(), accuracy

    rows, accuracy = fit_and_predict(tables.reviews())
    held_out = [row for row in rows if row.data_split == "held_out"]
    assert accuracy == pytest.approx(
        np.mean([row.predicted_tone == row.human_tone for row in held_out])
    )
    assert (
        accuracy
        > max(Counter(row.human_tone for row in held_out).values()) / len(held_out)
        + 0.2
    )
    assert [
        row[3:] for row in fit_and_predict(with_held_out_reviews_changed(tables))[0]
    ] == [row[3:] for row in rows]


def test_predicts_relevance_for_every_english_match(spark, odd_dir):
    reviews_df = (
        Tables(spark, odd_dir)
        .reviews()
        .dropna(subset="relevant")
        .orderBy("reviewed_at", "review_id")
    )
    labels = {
        (row.symbol, row.article_id): row.relevant for row in reviews_df.collect()
    }
    matches = {
        (row["ticker"], row["article_id"]): row["indexed_at"]
        for row in run_reference_sql("tagged_articles", odd_dir)
    }
    actual = models.learn_mention_relevance(spark, odd_dir).collect()
    expected = [
        (*key, get_expected_split(labels.get(key), indexed_at), labels.get(key))
        for key, indexed_at in matches.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 <= row.relevance <= 1 for row in actual)


def test_relevance_model_separates_held_out_classes_without_label_leakage(
    spark, data_dir, tmp_path
):
    tables = Tables(spark, data_dir)

    def fit_and_predict(reviews_df):
        predictions_df, auc = relevance.learn_mention_relevance(
            tables.corpus(),
            tables.aliases(),
            reviews_df,
            TRAINING_CUTOFF,
            str(tmp_path),
        )
        return predictions_df.orderBy("article_id", "ticker").collect(), auc

    rows, auc = fit_and_predict(tables.reviews())
    held_out = [row for row in rows if row.data_split == "held_out"]
    scores_by_class = [
        [row.relevance for row in held_out if row.human_relevant is label]
        for label in (True, False)
    ]
    assert auc == pytest.approx(compute_roc_auc(*scores_by_class))
    assert auc > 0.88
    assert [
        row.relevance
        for row in fit_and_predict(with_held_out_reviews_changed(tables))[0]
    ] == [row.relevance for row in rows]


def tokenize_row(row):
    tokens = " ".join(filter(None, (row.title, row.description, row.content))).split()
    return {
        (
            stripped if len(stripped := token.strip(string.punctuation)) > 2 else token
        ).lower()
        for token in tokens
    }


def check_lexicon_additions(spark, data_dir):
    """Validate learned entries against token counts and return each held-out article's total valence, grouped by tone."""
    tables = Tables(spark, data_dir)
    known_tokens = {
        row.token for row in tables.valences().collect() + tables.modifiers().collect()
    }
    articles = reviews.build_tone_dataset(
        tables.corpus(), tables.reviews(), TRAINING_CUTOFF
    ).collect()
    tone_counts = defaultdict(Counter)
    for row in articles:
        for token in (
            tokenize_row(row) - known_tokens if row.data_split == "train" else ()
        ):
            tone_counts[token][row.human_tone] += 1

    additions = models.learn_lexicon_additions(spark, data_dir).collect()
    frequent_tokens = [
        (token, counts.total())
        for token, counts in tone_counts.items()
        if counts.total() >= 10
    ]
    assert_same_rows([row[:2] for row in additions], frequent_tokens)
    for token, _, valence in additions:
        positive = tone_counts[token]["positive"]
        negative = tone_counts[token]["negative"]
        assert abs(valence) <= 4
        if positive + negative >= 10 and max(positive, negative) >= 4 * min(
            positive, negative
        ):
            assert valence * (positive - negative) > 0

    valences = {row.token: row.valence for row in additions}
    scores_by_tone = defaultdict(list)
    for row in articles:
        if row.data_split == "held_out":
            scores_by_tone[row.human_tone].append(
                sum(valences.get(token, 0) for token in tokenize_row(row))
            )
    return scores_by_tone


def test_lexicon_additions_on_edge_case_rows(spark, odd_dir):
    check_lexicon_additions(spark, odd_dir)


def test_lexicon_additions_separate_held_out_tones(spark, data_root):
    scores_by_tone = check_lexicon_additions(spark, str(data_root / "sf0.1"))
    assert compute_roc_auc(scores_by_tone["positive"], scores_by_tone["negative"]) > 0.7


def test_extended_lexicon_preserves_existing_entries(spark, odd_dir, tmp_path):
    valences_df = Tables(spark, odd_dir).valences()
    additions_df = models.learn_lexicon_additions(spark, odd_dir)
    extended_df = lexicon.write_extended_lexicon(
        valences_df, additions_df, str(tmp_path)
    )
    assert_same_rows(
        extended_df,
        valences_df.collect() + additions_df.drop("article_count").collect(),
    )


def test_forecast_beats_previous_week_baseline_without_lookahead(spark, any_dir):
    cutoff = datetime.combine(FORECAST_CUTOFF, time())
    actual = Counter()
    baseline = Counter()
    history = []
    for row in run_reference_sql("ticker_days", any_dir):
        actual[row["ticker"], row["news_day"]] += 1
        if max(row["published_time"], row["stored_at"]) < cutoff:
            baseline[row["ticker"], row["news_day"] + timedelta(weeks=1)] += 1
            history.append(row)
    keys = {
        (row["ticker"], FORECAST_CUTOFF + timedelta(days))
        for row in history
        for days in range(7)
    }

    result = forecast.forecast_news_volume(
        Tables(spark, any_dir).store(), FORECAST_CUTOFF
    )
    rows = result.rows.collect()
    assert_same_rows(
        result.rows.drop("forecast"), [(*key, actual[key]) for key in keys]
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    assert result.squared_error == pytest.approx(
        sum((row.forecast - row.actual_count) ** 2 for row in rows)
    )
    assert (
        result.squared_error
        < result.baseline_squared_error
        == sum((baseline[key] - actual[key]) ** 2 for key in keys)
    )
    history_only_result = forecast.forecast_news_volume(
        create_store_df(spark, *history), FORECAST_CUTOFF
    )
    assert_same_rows(
        history_only_result.rows.drop("actual_count"), result.rows.drop("actual_count")
    )


def test_forecast_uses_old_history_and_is_robust_to_outlier_dates(spark):
    ticker_days = [
        ("NEW", FORECAST_CUTOFF - timedelta(age)) for age in range(1, 15)
    ] * 4
    ticker_days += [("OLD", FORECAST_CUTOFF - timedelta(200)), ("NEW", "1970-01-01")]
    stored_at = datetime(2025, 3, 9)
    rows = [
        make_store_row(seq, ticker=ticker, published_at=str(day), stored_at=stored_at)
        for seq, (ticker, day) in enumerate(ticker_days)
    ]
    predictions = forecast.forecast_news_volume(
        create_store_df(spark, *rows), FORECAST_CUTOFF
    ).rows.collect()
    assert [
        row.forecast for row in predictions if row.ticker == "NEW"
    ] == pytest.approx([4] * 7, abs=0.01)
    assert all(0 < row.forecast < 0.01 for row in predictions if row.ticker == "OLD")


def test_num_features_is_fixed_and_non_convergence_is_logged(spark, caplog):
    def create_training_df(count):
        return create_df(
            spark,
            "terms array<string>, label long",
            [([f"t{n % 6}"], n % 2) for n in range(count)],
        )

    small_classifier = TermClassifier.fit(create_training_df(10), 2, 1.0)
    assert "converged" not in caplog.text
    assert (
        TermClassifier.fit(
            create_training_df(40_000), 2, 1.0, most_steps=1
        ).model.numFeatures
        == small_classifier.model.numFeatures
    )
    assert "had not converged after 1 steps" in caplog.text


def test_large_theme_vocabulary_is_not_truncated(spark):
    words = ["".join(letters) for letters in product("abcdefghijklmno", repeat=3)][
        :3000
    ]
    rows = [
        make_store_row(seq, title=words[seq % 3000], description=words[seq % 3000])
        for seq in range(9000)
    ]
    assert (
        themes.assign_themes(create_store_df(spark, *rows), themes=3)
        .filter(col("theme_id") == themes.NO_THEME)
        .isEmpty()
    )


@pytest.mark.parametrize(
    "shares", [(1, 1, 1, 1, 1), (6, 1, 1, 1, 1), (1, 1, 0, 0, 0), (1, 0, 0, 0, 0)]
)
def test_recovers_synthetic_themes_despite_boilerplate(spark, shares):
    rng = Random(4)
    topics = [
        "drilling refinery tanker barrel",
        "lawsuit verdict appeal hearing",
        "firmware device launch prototype",
    ]
    rows = [
        make_store_row(-1, title=None),
        make_store_row(-2, title="The company said"),
    ]
    for seq in range(300):
        words = rng.sample(topics[seq % 3].split(), 3)
        name = rng.choices(["Alpha", "Beta", "Gamma", "Delta", "Zeta"], shares)[0]
        title = f"The {name} {words[0]} today"
        body = f"The company {name} said {' '.join(words)} today"
        rows.append(make_store_row(seq, ticker=name, title=title, description=body))

    seqs_by_theme = defaultdict(list)
    for row in (
        themes.assign_themes(create_store_df(spark, *rows), themes=3)
        .orderBy("ingest_seq")
        .collect()
    ):
        seqs_by_theme[frozenset(row.theme_terms.split(", "))].append(row.ingest_seq)
    expected = {
        frozenset(topic.split()): list(range(start, 300, 3))
        for start, topic in enumerate(topics)
    }
    assert seqs_by_theme == expected | {frozenset([""]): [-2, -1]}


def test_theme_counts_sum_to_ticker_totals(spark, any_dir):
    totals_df = (
        models.news_themes(spark, any_dir).groupBy("ticker").sum("article_count")
    )
    assert_same_rows(
        totals_df,
        [
            (row["ticker"], row["article_count_total"])
            for row in run_reference_sql("ticker_totals", any_dir)
        ],
    )
