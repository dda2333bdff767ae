"""Lexicon- and rule-based sentiment scoring, implemented with joins and an aggregation.

The rules follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis
of Social Media Text" (ICWSM 2014). Text is exploded into tokens and joined with the lexicon to keep the few
that have a valence. Their contributions are summed as decimals so that scores do not depend on
partitioning. Temporary columns are prefixed with an underscore.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    col,
    concat_ws,
    get,
    isnan,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    replace,
    rint,
    signum,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from tickertone.functions.scores import UNITS_PER_POINT, nan_to_null, score_to_label
from tickertone.functions.text import split_on_whitespace
from tickertone.operators.columns import quoted, require_columns, with_missing_columns
from tickertone.operators.scaling import (
    broadcast_if_small,
    join_by_hash,
    repartition_if_small,
)
from tickertone.sources.schemas import STORE_TEXT

# Published VADER rule weights.
CAPITALS_GAIN = Decimal("0.733")
DEGREE_GAIN = Decimal("0.293")
DEGREE_WEIGHTS = {1: Decimal("1"), 2: Decimal("0.95"), 3: Decimal("0.9")}
NEGATION_FACTOR = Decimal("-0.74")
CONTRAST_WORD = "but"
BEFORE_CONTRAST = Decimal("0.5")
AFTER_CONTRAST = Decimal("1.5")
EXCLAMATION_GAIN, MOST_EXCLAMATIONS = 0.292, 4
QUESTION_GAIN, MANY_QUESTIONS_GAIN = 0.18, 0.96
NORMALISER = 15

_MIN_STRIPPED_TOKEN_LENGTH = 3

Rules = Callable[[DataFrame, "Lexicon"], DataFrame]


@dataclass(frozen=True)
class Lexicon:
    """Word ``valences`` (token, valence) and ``modifiers`` (token, effect); tokens are lowercase and unique.

    Jobs that use this lexicon score with its ``rules``, which default to :func:`standard_rules`.
    """

    valences: DataFrame
    modifiers: DataFrame
    rules: Rules | None = None

    @classmethod
    def of(
        cls, valences: DataFrame, modifiers: DataFrame, rules: Rules | None = None
    ) -> Lexicon:
        """Prepare both tables for joining, checking once whether they are small enough to broadcast."""
        decimal_valences = valences.select(
            "token", col("valence").try_cast("decimal(12, 9)")
        )
        entries = broadcast_if_small(
            decimal_valences.unionByName(modifiers.select("token", "effect"), True)
        )
        return cls(
            entries.select("token", "valence").dropna(),
            entries.select("token", "effect").dropna(),
            rules,
        )


def _strip_punctuation(piece: Column) -> Column:
    return btrim(piece, lit(string.punctuation))


def _normalize_token(piece: Column, stripped: Column) -> Column:
    return lower(
        when(length(stripped) >= _MIN_STRIPPED_TOKEN_LENGTH, stripped).otherwise(piece)
    )


def lookup_form(piece: Column) -> Column:
    """Lowercase a raw token and strip its surrounding punctuation for lexicon lookup.

    Punctuation is kept if the stripped token would be too short, which preserves emoticons.
    """
    return _normalize_token(piece, _strip_punctuation(piece))


def is_all_caps(piece: Column) -> Column:
    """Check whether a raw token has at least one uppercase letter and no lowercase letters."""
    return ~piece.rlike(r"\p{Ll}") & piece.rlike(r"\p{Lu}")


def concat_text_columns(
    rows: DataFrame, key_columns: Sequence[str], text_columns: Sequence[str]
) -> DataFrame:
    """Select ``key_columns`` and concatenate ``text_columns``, which must all exist, into ``_text``."""
    require_columns(rows, text_columns)
    return repartition_if_small(
        rows.select(
            *key_columns, concat_ws(" ", *map(quoted, text_columns)).alias("_text")
        ),
        *key_columns,
    )


def _punctuation_gain(text: Column) -> Column:
    def count_occurrences(char: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(char)))

    question_count = count_occurrences("?")
    question_gain = when(question_count > 3, MANY_QUESTIONS_GAIN).when(
        question_count > 1, question_count * QUESTION_GAIN
    )
    return least(
        count_occurrences("!"), lit(MOST_EXCLAMATIONS)
    ) * EXCLAMATION_GAIN + question_gain.otherwise(0.0)


def _contrast_word_position(text: Column, raw_tokens: Column) -> Column:
    """Return the index of the first contrast word, or -1. Cheap substring checks avoid normalizing most tokens."""

    def contains_contrast_word(column: Column) -> Column:
        return lower(column).contains(CONTRAST_WORD)

    tokens = transform(
        raw_tokens,
        lambda piece: when(contains_contrast_word(piece), lookup_form(piece)),
    )
    return (
        when(
            contains_contrast_word(text), array_position(tokens, CONTRAST_WORD)
        ).otherwise(0)
        - 1
    )


def explode_tokens(
    texts: DataFrame, context_offsets: Iterable[int], mixed_case: Column
) -> DataFrame:
    """Explode ``_text`` into one row per ``_token``. Blank text yields one row with a null ``_place``.

    Each row has the raw token ``_piece``, the raw tokens at ``context_offsets`` (see :func:`token_at_offset`),
    its ``_contrast`` weight and two text-level features: ``_mixed_case`` and the punctuation ``_gain``.
    The full text is dropped, so rows stay small regardless of its length.
    """
    text = col("_text")
    raw_tokens = col("_pieces")
    position = col("_place")
    contrast_position = col("_pivot")
    text_features = {
        "_pivot": _contrast_word_position(text, raw_tokens),
        "_gain": _punctuation_gain(text),
        "_mixed_case": mixed_case,
    }
    contrast_weight = when(position < contrast_position, BEFORE_CONTRAST).when(
        (contrast_position >= 0) & (position > contrast_position), AFTER_CONTRAST
    )
    return (
        texts.withColumn("_pieces", split_on_whitespace(text))
        .withColumns(text_features)
        .select("*", posexplode_outer(raw_tokens).alias("_place", "_piece"))
        .withColumn("_bare", _strip_punctuation(col("_piece")))
        .withColumns(
            {
                "_token": _normalize_token(col("_piece"), col("_bare")),
                "_opens": zeroifnull(position) == 0,
                "_contrast": contrast_weight.otherwise(Decimal(1)),
                **{
                    f"_piece{offset:+d}": get(raw_tokens, position + offset)
                    for offset in context_offsets
                },
            }
        )
        .drop("_text", "_pieces", "_pivot", "_bare")
    )


def token_at_offset(offset: int) -> Column:
    """Return the raw token ``offset`` positions after the current one, or null if out of bounds."""
    return col(f"_piece{offset:+d}")


def with_valence(tokens: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``_valence``, which is null for tokens not in the lexicon."""
    return join_by_hash(
        tokens, lexicon.valences.toDF("_token", "_valence"), "_token", "left"
    )


def with_preceding_modifiers(tokens: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``_token_N`` and ``_effect_N`` for each of the three preceding tokens, where N is the distance."""
    for distance in DEGREE_WEIGHTS:
        token_column = f"_token_{distance}"
        effects = lexicon.modifiers.toDF(token_column, f"_effect_{distance}")
        tokens = tokens.withColumn(
            token_column, lookup_form(token_at_offset(-distance))
        ).join(effects, token_column, "left")
    return tokens


def modifier_gain(effect: Column, gain: Column) -> Column:
    """Return ``gain`` for a booster, ``-gain`` for a dampener and zero otherwise."""
    return (
        when(effect == "booster", gain)
        .when(effect == "dampener", -gain)
        .otherwise(Decimal(0))
    )


def boost_valence(valence: Column, gain: Column) -> Column:
    """Shift ``valence`` away from zero by ``gain``."""
    return valence + signum(valence).cast("decimal(1, 0)") * gain


def standard_rules(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each lexicon token's ``_contribution`` using the all-caps, degree, negation and contrast rules.

    The first token of each text is always kept, with a null contribution if it has no valence.
    """
    offsets = [-distance for distance in DEGREE_WEIGHTS]
    tokens = explode_tokens(texts, offsets, mixed_case=col("_text").rlike(r"\p{Ll}"))
    filtered_tokens = with_valence(tokens, lexicon).filter(
        col("_valence").isNotNull() | col("_opens")
    )

    gain = when(
        col("_mixed_case") & is_all_caps(col("_piece")), CAPITALS_GAIN
    ).otherwise(Decimal(0))
    negator_count = lit(0)
    for distance, weight in DEGREE_WEIGHTS.items():
        effect = col(f"_effect_{distance}")
        gain += modifier_gain(effect, lit(DEGREE_GAIN * weight))
        negator_count += effect.eqNullSafe("negator").cast("int")
    negation_multiplier = get(
        array(*[lit(NEGATION_FACTOR**count) for count in range(len(offsets) + 1)]),
        negator_count,
    )
    contribution = (
        boost_valence(col("_valence"), gain) * negation_multiplier * col("_contrast")
    )
    return with_preceding_modifiers(filtered_tokens, lexicon).withColumn(
        "_contribution", contribution
    )


def score_sentiment(
    rows: DataFrame,
    lexicon: Lexicon,
    key_columns: Sequence[str],
    text_columns: Sequence[str] = STORE_TEXT,
    rules: Rules | None = None,
) -> DataFrame:
    """Return each row's ``key_columns``, which must form a unique key, with ``sentiment_score`` and ``sentiment_label``.

    Blank text yields nulls. Tokens are aggregated map-side, so only one small row per text is shuffled.
    ``rules`` overrides the lexicon's rules.
    """
    rules = rules or lexicon.rules or standard_rules
    totals = (
        rules(concat_text_columns(rows, key_columns, text_columns), lexicon)
        .groupBy(*key_columns)
        .agg(
            zeroifnull(F.sum("_contribution").cast("double")).alias("_sum"),
            F.max(when(col("_place").isNotNull(), col("_gain"))).alias("_gain"),
        )
    )
    raw_score = col("_sum") + signum("_sum") * col("_gain")
    score = (
        rint(raw_score / sqrt(raw_score * raw_score + NORMALISER) * UNITS_PER_POINT)
        / UNITS_PER_POINT
        + 0.0
    )
    return label_sentiment(totals.select(*key_columns, score.alias("sentiment_score")))


def with_sentiment(
    rows: DataFrame,
    lexicon: Lexicon,
    key_columns: Sequence[str],
    text_columns: Sequence[str] = STORE_TEXT,
    score_column: str = "sentiment_score",
    label_column: str = "sentiment_label",
) -> DataFrame:
    """Add or overwrite each row's score and label using :func:`score_sentiment`. Key values must not be null."""
    scores = score_sentiment(rows, lexicon, key_columns, text_columns).toDF(
        *key_columns, score_column, label_column
    )
    scored = rows.drop(score_column, label_column).join(
        scores, list(key_columns), "left"
    )
    return scored.select(
        *map(quoted, dict.fromkeys([*rows.columns, score_column, label_column]))
    )


def label_sentiment(
    rows: DataFrame,
    score_column: str = "sentiment_score",
    label_column: str = "sentiment_label",
) -> DataFrame:
    """Derive the label from the score; a null or NaN score yields a null label."""
    return rows.withColumn(label_column, score_to_label(nan_to_null(score_column)))


def fill_sentiment(
    rows: DataFrame,
    lexicon: Lexicon,
    key_columns: Sequence[str] = ("ingest_seq",),
    text_columns: Sequence[str] = STORE_TEXT,
    score_column: str = "sentiment_score",
    label_column: str = "sentiment_label",
) -> DataFrame:
    """Score and label only the rows whose score is null or NaN, adding both columns if they are absent.

    Rows that have a score pass through unchanged, without a shuffle.
    """
    rows = with_missing_columns(rows, {score_column: "double", label_column: "string"})
    is_unscored = col(score_column).isNull() | isnan(score_column)
    filled = with_sentiment(
        rows.filter(is_unscored),
        lexicon,
        key_columns,
        text_columns,
        score_column,
        label_column,
    )
    return rows.filter(~is_unscored).unionByName(filled)
