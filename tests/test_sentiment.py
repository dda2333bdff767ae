"""Tests for the sentiment scoring rules. Expected values are hand-computed from the small test lexicon."""

import math

import pytest

from tests.builders import column, create_df, create_store_df, make_store_row
from tests.comparing import assert_same_rows
from tests.odd_data import MODIFIERS, VALENCES
from tickertone.operators.columns import MissingColumnsError
from tickertone.operators.idioms import IDIOMS, ExtendedRules
from tickertone.operators.sentiment import (
    Lexicon,
    fill_sentiment,
    score_sentiment,
    standard_rules,
)
from tickertone.plans import scoring
from tickertone.sources import schemas
from tickertone.sources.tables import Tables, read_valence_file

# Maps each input text to its expected valence sum before normalisation.
COMMON_CASES = {
    "good": 2,
    '"Good."': 2,
    "not good": 2 * -0.74,
    "never not good": 2 * 0.74 * 0.74,
    "not one bit as good": 2,
    "very good": 2.293,
    "very bad": -2.793,
    "slightly good": 1.707,
    "very very very good": 2 + 0.293 * 2.85,
    "GOOD year": 2.733,
    "GOOD YEAR": 2,
    "good!": 2.292,
    "bad!!!!!!": -2.5 - 4 * 0.292,
    "good?": 2,
    "good??": 2.36,
    "good????": 2.96,
    "good BUT, weak but great": 1 - 3 + 4.5,
    "good butter": 2,
    "good weak!": 0,
    "fine :)": 1.7,
    "files report!": 0,
    "no good": 2 * -0.74 - 0.7,
    " \xa0\n": None,
    None: None,
}
EXTENDED_CASES = {
    "no good": 2 * -0.74,
    "no good or great": 5 * -0.74,
    "wasn't good": 2 * -0.74,
    "never so good": 2.5,
    "without doubt good": 2,
    "least good": 2 * -0.74,
    "at least good": 2,
    "kind of good": 1.707,
    "VERY good": 2 + 0.293 + 0.733,
    "the kiss of death": -1.5,
    "a bad ass result": 1.5,
    "not the bomb": 3 * -0.74,
    "a red flag": -2.1,
    "a red car": 0,
    "well out of the woods": 1.8,
    "out of the blue": 0,
    "\N{WHITE MEDIUM STAR}\N{HEART HANDS}": 1.2 + 2.6,
    "\N{HEAVY BLACK HEART}": 2.6,
    "sales\N{SMILING FACE WITH HALO}": 1.5,
    "\N{BROKEN HEART}": -2.9,
}


def assert_scores(spark, lexicon, rules, cases):
    texts_df = create_df(spark, "id int, text string", enumerate(cases))
    scores = column(
        score_sentiment(texts_df, lexicon, ["id"], ["text"], rules).orderBy("id"),
        "sentiment_score",
    )
    expected = {
        text: None if x is None else round(x / math.sqrt(x * x + 15), 4)
        for text, x in cases.items()
    }
    assert dict(zip(cases, scores, strict=True)) == expected


def test_standard_rules(spark, lexicon):
    assert_scores(spark, lexicon, standard_rules, COMMON_CASES)


def make_lexicon(spark, extra_valences):
    valences_df = create_df(
        spark, schemas.SENTIMENT_LEXICON, (VALENCES | extra_valences).items()
    )
    return Lexicon.of(
        valences_df,
        create_df(
            spark, schemas.MODIFIER_WORDS, (MODIFIERS | {"without": "negator"}).items()
        ),
    )


def test_extended_rules(spark):
    word_valences = {
        "kind": 2.4,
        "smiling": 1.5,
        "star": 1.2,
        "heart": 2.6,
        "heavy": -1.0,
    }
    lexicon = make_lexicon(
        spark, word_valences | IDIOMS | {"red flag": -2.1, "out of the woods": 1.8}
    )
    assert_scores(spark, lexicon, ExtendedRules(), COMMON_CASES | EXTENDED_CASES)


def test_idiom_overrides_valence_of_contained_or_following_lexicon_word(spark, lexicon):
    idioms = {
        "good grief": -1.0,
        "good grief indeed": -3.0,
        "too good": 0.5,
        "yeah right": -2.2,
        "cut the loss": 1.1,
    }
    cases = {
        "well I say good grief": -1,
        "well I say not GOOD grief": -1,
        "well I say good grief indeed": -3,
        "it is too good": 0.5,
        "it is too good grief": -1,
        "we cut the loss": 1.1,
        "yeah right so great": -2.2,
        "I say good grief": 2,
        "weak I say good grief": -2 + 2,
        "well I say yeah right": 0,
    }
    assert_scores(spark, lexicon, ExtendedRules(idioms), cases)


def test_emoji_lookup_uses_longest_match(spark, lexicon):
    thumbs_up = "\N{THUMBS UP SIGN}"
    skin_tone = "\U0001f3fd"
    keycap = "1\ufe0f\u20e3"
    cases = {
        f"a{thumbs_up}{thumbs_up}b": 4,
        f"{thumbs_up}{skin_tone}": 2.293,
        f"1 {keycap}": 3,
        f"1{skin_tone} \N{ROCKET}": 0,
    }
    assert_scores(
        spark,
        lexicon,
        ExtendedRules(
            emoji={
                thumbs_up: "good",
                thumbs_up + skin_tone: "very good",
                keycap: "great",
            }
        ),
        cases,
    )


def test_idiom_and_emoji_tables_change_most_opinion_scores(spark, data_dir):
    rows = scoring.score_opinion_pieces(spark, data_dir).collect()
    assert sorted(row.article_id for row in rows) == sorted(
        column(Tables(spark, data_dir).opinions(), "article_id")
    )
    assert (
        sum(row.sentiment_score != row.standard_score for row in rows) > len(rows) / 2
    )


def test_long_text_is_scored_without_truncation(spark, lexicon):
    assert_scores(
        spark, lexicon, standard_rules, {"good weak " * 100_000 + "bad": -2.5}
    )


def test_both_rule_sets_score_the_same_articles(spark, any_dir):
    rows = scoring.score_idioms_and_emoji(spark, any_dir).collect()
    assert sorted(row.article_id for row in rows) == sorted(
        column(Tables(spark, any_dir).corpus(), "article_id")
    )
    assert all(
        (row.sentiment_score is None) == (row.standard_score is None) for row in rows
    )
    assert all(abs(row.sentiment_score or 0) <= 1 for row in rows)
    assert (
        0.7
        < sum(row.sentiment_label == row.standard_label for row in rows) / len(rows)
        < 1
    )


def test_only_missing_scores_are_filled(spark, lexicon):
    news_df = create_store_df(
        spark,
        make_store_row(1, title="bad", sentiment_score=7.0, sentiment_label=None),
        make_store_row(
            2, title="good", sentiment_score=float("nan"), sentiment_label="negative"
        ),
        make_store_row(3, title=" ", sentiment_score=None),
    )
    filled_df = fill_sentiment(news_df, lexicon)
    expected = [(1, 7.0, None), (2, 0.4588, "positive"), (3, None, None)]
    assert filled_df.columns == news_df.columns
    assert_same_rows(filled_df.select("ingest_seq", *schemas.SENTIMENT_TYPES), expected)
    assert_same_rows(fill_sentiment(filled_df, lexicon), filled_df)


def test_fill_sentiment_accepts_custom_columns_and_adds_missing_outputs(spark, lexicon):
    posts_df = create_df(
        spark, "id int, body string, token string", [(1, "good", "kept")]
    )
    filled_df = fill_sentiment(posts_df, lexicon, ["id"], ["body"], "tone", "mood")
    assert filled_df.first().asDict() == {
        "id": 1,
        "body": "good",
        "token": "kept",
        "tone": 0.4588,
        "mood": "positive",
    }
    with pytest.raises(MissingColumnsError, match="headline"):
        fill_sentiment(posts_df, lexicon, ["id"], ["body", "headline"])


def test_reads_lexicon_from_text_file(spark, tmp_path):
    (tmp_path / "lexicon.txt").write_text(
        'good\t1.9\t0.9\t[2, 1]\r\n:D\t2.0\n:d\t1.0\n"\t-0.5\n\nnotes\n'
    )
    assert_same_rows(
        read_valence_file(spark, str(tmp_path / "lexicon.txt")),
        [("good", 1.9), (":d", 1.5), ('"', -0.5)],
    )
