"""Extended rules from the reference VADER analyser: emoji, idioms and special-case negations.

Use these rules with a lexicon when scores need to be comparable with VADER's. There are three intentional
differences: multi-word lexicon entries are scored, an emoji of several code points is treated as a single
emoji, and a phrase such as "kind of" dampens a word regardless of that word's position in the text.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tickertone.operators.scaling import broadcast_if_small, join_by_hash
from tickertone.operators.sentiment import (
    CAPITALS_GAIN,
    DEGREE_GAIN,
    DEGREE_WEIGHTS,
    NEGATION_FACTOR,
    Lexicon,
    modifier_gain,
    explode_tokens,
    is_all_caps,
    lookup_form,
    token_at_offset,
    boost_valence,
    with_preceding_modifiers,
    with_valence,
)

# Phrases whose valence differs from that of their individual words.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")
NEVER_SO_FACTOR = 1.25

# Token offsets from a lexicon word at which to look for an idiom, in order of precedence.
_IDIOM_OFFSETS = (
    (0, 1, 2),
    (0, 1),
    (-1, 0),
    (-2, -1, 0),
    (-2, -1),
    (-3, -2, -1),
    (-3, -2),
)

# Unicode ranges that contain emoji, and the words in their Unicode names that only describe glyph style.
_EMOJI_RANGES = (
    (0xA9, 0xA9),
    (0xAE, 0xAE),
    (0x203C, 0x203C),
    (0x2049, 0x2049),
    (0x2122, 0x2122),
    (0x2139, 0x2139),
    (0x2194, 0x21AA),
    (0x231A, 0x23FA),
    (0x24C2, 0x24C2),
    (0x25AA, 0x27BF),
    (0x2934, 0x2935),
    (0x2B05, 0x2B55),
    (0x3030, 0x3030),
    (0x303D, 0x303D),
    (0x3297, 0x3299),
    (0x1F000, 0x1FAFF),
)
_GLYPH_STYLE_WORDS = frozenset(
    {"black", "white", "heavy", "medium", "negative", "squared", "circled"}
)


@cache
def unicode_descriptions() -> Mapping[str, str]:
    """Map each emoji to a description based on its Unicode name, for use when no description table is given."""
    symbols = (
        chr(code) for first, last in _EMOJI_RANGES for code in range(first, last + 1)
    )
    names = {symbol: unicodedata.name(symbol, "").lower().split() for symbol in symbols}
    return {
        symbol: " ".join(word for word in name if word not in _GLYPH_STYLE_WORDS)
        for symbol, name in names.items()
    }


def _map_literal(entries: Mapping, value_type: str) -> Column:
    return from_json(lit(json.dumps(dict(entries))), f"map<string, {value_type}>")


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):X}}}" for character in text)


def _build_character_class(characters: Iterable[str]) -> str:
    """Build the body of a regex character class, collapsing consecutive characters into ranges."""
    indexed = enumerate(sorted(set(characters)))
    runs = (
        [character for _, character in run]
        for _, run in groupby(indexed, lambda pair: ord(pair[1]) - pair[0])
    )
    return "".join(f"{_escape_regex(run[0])}-{_escape_regex(run[-1])}" for run in runs)


def replace_emoji(text: Column, descriptions: Mapping[str, str]) -> Column:
    """Replace each known emoji with its space-padded description, preferring the longest match."""
    if not descriptions:
        return text
    first_chars = _build_character_class(emoji[0] for emoji in descriptions)
    sequences = sorted(
        (emoji for emoji in descriptions if len(emoji) > 1), key=len, reverse=True
    )
    segments = regexp_extract_all(
        text,
        lit(
            "|".join(
                [
                    f"[^{first_chars}]++",
                    *map(_escape_regex, sequences),
                    f"[{first_chars}]",
                ]
            )
        ),
        0,
    )
    replacements = _map_literal(
        {emoji: f" {description} " for emoji, description in descriptions.items()},
        "string",
    )
    return array_join(
        transform(
            segments,
            lambda segment: coalesce(try_element_at(replacements, segment), segment),
        ),
        "",
    )


def _index_phrases_by_word(phrases: DataFrame) -> DataFrame:
    """Build an inverted index from each word to its phrases and positions, earliest start first, then longest."""
    phrase_words = phrases.select("*", posexplode("words").alias("place", "word"))
    postings = sort_array(
        collect_list(struct("place", size("words"), "words", "valence")), asc=False
    )
    return broadcast_if_small(
        phrase_words.groupBy(col("word").alias("_token")).agg(
            postings.alias("_phrases")
        )
    )


def _previous_token(distance: int) -> Column:
    return col(f"_token_{distance}")


def _token_at(offset: int) -> Column:
    return lookup_form(token_at_offset(offset)) if offset else col("_token")


def _base_valence(max_offset: int) -> Column:
    """Return a token's valence before modifiers. Phrases are scored on their first word; degree words get null."""
    token = col("_token")
    next_token = col("_following")
    context = array(*map(_token_at, range(-max_offset, max_offset + 1)))
    matches = F.filter(
        "_phrases",
        lambda entry: F.slice(context, max_offset + 1 - entry.place, size(entry.words))
        == entry.words,
    )
    phrase = get(matches, 0)
    is_modifier = (
        col("_effect").isin("booster", "dampener")
        | concat_ws(" ", token, next_token).isin(*DAMPENING_PHRASES)
        | ((token == "no") & col("_following_valence").isNotNull())
    )
    return (
        when(phrase.place == 0, phrase.valence)
        .when(phrase.isNotNull() | is_modifier, None)
        .otherwise(col("_valence").cast("double"))
    )


def _negation_factor(distance: int) -> Column:
    """Return the factor for the token ``distance`` positions back. "Never so" and "without doubt" do not negate."""
    word = _previous_token(distance)
    tokens_between = array(
        *[_previous_token(lag) for lag in range(1, distance)], lit("")
    )
    return (
        when(
            (word == "never") & arrays_overlap(tokens_between, lit(["so", "this"])),
            NEVER_SO_FACTOR,
        )
        .when((word == "without") & array_contains(tokens_between, "doubt"), 1.0)
        .when(
            (col(f"_effect_{distance}") == "negator") | word.contains("n't"),
            float(NEGATION_FACTOR),
        )
        .otherwise(1.0)
    )


def _caps_emphasis(raw_token: Column) -> Column:
    return when(col("_mixed_case") & is_all_caps(raw_token), CAPITALS_GAIN).otherwise(0)


def _extract_tokens_with_context(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return candidate sentiment tokens with their base valence (``_value``) and their neighbours' lexicon data."""
    phrases = lexicon.valences.withColumn("words", split("token", " ")).filter(
        size("words") > 1
    )
    max_offset = max(
        len(DEGREE_WEIGHTS), phrases.agg(F.max(size("words")) - 1).first()[0] or 0
    )
    offsets = [offset for offset in range(-max_offset, max_offset + 1) if offset]
    tokens = explode_tokens(
        texts,
        offsets,
        mixed_case=exists("_pieces", lambda raw_token: ~is_all_caps(raw_token)),
    )
    candidates = (
        join_by_hash(
            with_valence(tokens, lexicon),
            _index_phrases_by_word(phrases),
            "_token",
            "left",
        )
        .filter(
            col("_valence").isNotNull() | col("_phrases").isNotNull() | col("_opens")
        )
        .join(lexicon.modifiers.toDF("_token", "_effect"), "_token", "left")
        .withColumn("_following", lookup_form(token_at_offset(1)))
        .join(
            lexicon.valences.toDF("_following", "_following_valence"),
            "_following",
            "left",
        )
    )
    return with_preceding_modifiers(candidates, lexicon).withColumn(
        "_value", _base_valence(max_offset)
    )


def _apply_modifier(tokens: DataFrame, lexicon: Lexicon, distance: int) -> DataFrame:
    """Boost, dampen or negate ``_value`` based on the token ``distance`` positions back.

    ``_plain`` is true if that token exists and has no valence in the lexicon.
    """
    value = col("_value")
    effect = col(f"_effect_{distance}")
    caps_gain = when(
        effect != "negator", _caps_emphasis(token_at_offset(-distance))
    ).otherwise(0)
    gain = (modifier_gain(effect, lit(DEGREE_GAIN)) + caps_gain) * DEGREE_WEIGHTS[
        distance
    ]
    # A word with its own valence does not act as a modifier, and "no" has already been handled.
    not_in_lexicon = col("_own").isNull() & _previous_token(distance).isNotNull()
    is_modifier = not_in_lexicon & (_previous_token(distance) != "no")
    modified = when(
        is_modifier, boost_valence(value, gain) * _negation_factor(distance)
    ).otherwise(value)
    valence_lookup = lexicon.valences.toDF(f"_token_{distance}", "_own")
    joined = tokens.join(valence_lookup, f"_token_{distance}", "left")
    return joined.withColumns({"_value": modified, "_plain": not_in_lexicon}).drop(
        "_own"
    )


def _negation_factor_if(condition: Column) -> Column:
    return when(condition, float(NEGATION_FACTOR)).otherwise(1.0)


@dataclass(frozen=True)
class ExtendedRules:
    """Computes each token's ``_contribution``, applying modifiers sequentially, nearest first.

    ``emoji`` are first replaced with their descriptions. An entry in ``idioms`` that contains a lexicon word, or
    falls within the three preceding tokens, overrides that word's modified valence. As in VADER, idioms are only
    checked if the token three positions before the word exists and is not in the lexicon.
    """

    idioms: Mapping[str, float] = field(default_factory=IDIOMS.copy)
    emoji: Mapping[str, str] = field(default_factory=unicode_descriptions)

    def __call__(self, texts: DataFrame, lexicon: Lexicon) -> DataFrame:
        is_no = {
            distance: _previous_token(distance) == "no" for distance in DEGREE_WEIGHTS
        }
        after_no = (
            is_no[1] | is_no[2] | (is_no[3] & _previous_token(1).isin("or", "nor"))
        )
        scored = (
            _extract_tokens_with_context(
                texts.withColumn("_text", replace_emoji(col("_text"), self.emoji)),
                lexicon,
            )
            .withColumn("_value", col("_value") * _negation_factor_if(after_no))
            .withColumn(
                "_value", boost_valence(col("_value"), _caps_emphasis(col("_piece")))
            )
        )
        for distance in DEGREE_WEIGHTS:
            scored = _apply_modifier(scored, lexicon, distance)

        idioms = _map_literal(self.idioms, "double")
        value = col("_value")
        ngrams = [
            concat(*[concat(lit(" "), _token_at(offset)) for offset in offsets])
            for offsets in _IDIOM_OFFSETS
        ]
        idiom_valence = coalesce(
            *[try_element_at(idioms, ltrim(ngram)) for ngram in ngrams]
        )
        scored = scored.withColumn(
            "_value",
            coalesce(when(col("_plain") & value.isNotNull(), idiom_valence), value),
        )

        bigrams = array(
            concat_ws(" ", _previous_token(2), _previous_token(1)),
            concat_ws(" ", _previous_token(3), _previous_token(2)),
        )
        after_dampener = arrays_overlap(bigrams, lit(list(DAMPENING_PHRASES)))
        dampened = boost_valence(value, when(after_dampener, -DEGREE_GAIN).otherwise(0))
        after_least = (_previous_token(1) == "least") & ~coalesce(
            _previous_token(2), lit("")
        ).isin("at", "very")
        contribution = dampened * _negation_factor_if(after_least) * col("_contrast")
        return scored.withColumn("_contribution", contribution.cast("decimal(18, 12)"))
