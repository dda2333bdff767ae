"""Tests for the prefix BPE encoder: parity with tiktoken and encode/decode round trips."""

import base64
import struct
from functools import cache
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import column, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_all_strings,
    create_documents_df,
    generate_prose,
    create_documents_df_from_rows,
    get_vocabulary_path,
    with_conflicting_columns,
)
from tickertone.llm.bpe import (
    SPLIT_PATTERN,
    PrefixTable,
    Vocabulary,
    decode_ids,
    encode_texts,
    pack_ids,
    reencode_texts,
)

ENGLISH = "byte_bpe_50k.tiktoken"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"


def pair_with_reference_tokenizer(vocab):
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocab.ranks, special_tokens={}
    )
    return vocab, reference


@cache
def encoders(name):
    return pair_with_reference_tokenizer(
        Vocabulary(get_vocabulary_path(name).read_text())
    )


@pytest.mark.parametrize("name", [ENGLISH, MULTILINGUAL])
def test_token_ids_match_tiktoken(name):
    (vocab, reference), rng = encoders(name), Random(1)
    tokens = list(vocab.ranks)
    texts = [
        b"".join(rng.choices(tokens, k=4)).decode(errors="ignore").replace(" ", "")
        for _ in range(8000)
    ]
    texts += [
        fragment * count
        for fragment in ("a", "=", " ", "\n", "ab", "0", "é", "語")
        for count in (*range(1, 70), 3001)
    ]
    texts += [
        *generate_all_strings("a'\n s\x1c", 4),
        "<|endoftext|>",
        generate_prose(rng, 500, "east"),
    ]
    assert [
        text
        for text in texts
        if vocab.encode(text) != pack_ids(reference.encode_ordinary(text))
    ] == []


@given(st.text())
@settings(deadline=None)
def test_encode_decode_round_trip(text):
    vocab, _ = encoders(ENGLISH)
    assert vocab.decode([vocab.encode(text)]).to_pylist() == [text.encode()]


def test_incremental_appends_and_edits_match_full_encoding():
    (vocab, reference), rng = encoders(ENGLISH), Random(2)
    table, content = PrefixTable(vocab), ""
    for _ in range(300):
        fragment = rng.choice(["in", "g", "ter", "a", "tion", "aaa"])
        if rng.random() < 0.7:
            content += fragment
            table.append(fragment.encode())
        else:
            offset = rng.randint(0, len(content))
            content = content[:offset] + fragment + content[offset + 3 :]
            table.edit(content.encode())
        assert table.ids() == reference.encode_ordinary(content)


@pytest.mark.parametrize(
    "units", [["in", "g", "ter", "a", "tion"], ["="], ["-", "=", "--------"]]
)
def test_random_edits_in_long_pretoken_match_full_encoding(units):
    (vocab, reference), rng = encoders(ENGLISH), Random(3)
    content = "".join(rng.choices(units, k=700))
    table = PrefixTable(vocab, content.encode())
    for _ in range(100):
        offset = rng.randint(0, len(content))
        replacement = "".join(rng.choices(units, k=rng.randint(0, 3)))
        content = content[:offset] + replacement + content[offset + rng.randint(0, 4) :]
        table.edit(content.encode())
        assert table.ids() == reference.encode_ordinary(content)


def test_edit_reencodes_only_a_local_window(monkeypatch):
    (vocab, _), text = encoders(ENGLISH), generate_prose(Random(4), 5000)
    pretoken = "".join(filter(str.isalpha, text)).encode()
    ids = vocab.encode(text)
    input_lengths = []
    table = PrefixTable(vocab, pretoken)

    def spy_on(func):
        return lambda content: input_lengths.append(len(content)) or func(content)

    monkeypatch.setattr(table, "append", spy_on(table.append))
    monkeypatch.setattr(vocab, "encode", spy_on(vocab.encode))
    table.edit(pretoken[:100] + b"new" + pretoken[100:])
    vocab.reencode(ids, f"{text[:100]}new{text[100:]}")
    assert sum(input_lengths) < 3 * vocab.longest < len(pretoken) / 50


def test_reencode_matches_full_encoding():
    (vocab, reference), rng = encoders(ENGLISH), Random(5)
    fragments = [
        "the",
        "re",
        "'",
        "s",
        "'ll",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "12",
        "!",
        "é",
        "è",
        "語",
        "\U0001f600",
    ]
    for _ in range(5000):
        prefix, old, new, suffix = (
            "".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(4)
        )
        ids = vocab.reencode(vocab.encode(prefix + old + suffix), prefix + new + suffix)
        assert ids == pack_ids(reference.encode_ordinary(prefix + new + suffix))


def test_reencodes_edge_case_rows_regardless_of_previous_ids(spark):
    path = str(get_vocabulary_path(ENGLISH))
    vocab = encoders(ENGLISH)[0]
    previous_ids = [
        None,
        b"",
        b"\0",
        pack_ids([60_000]),
        vocab.encode("one two"),
        vocab.encode("one two"),
    ]
    df = create_df(
        spark,
        "ids binary, text string",
        [(ids, text) for ids in previous_ids for text in EDGE_CASE_TEXTS],
    ).coalesce(1)
    actual = reencode_texts(with_conflicting_columns(df, "n_tokens"), path).collect()
    assert [(row.ids, 4 * row.n_tokens) for row in actual] == [
        (ids := vocab.encode(text or ""), len(ids))
        for text in EDGE_CASE_TEXTS * len(previous_ids)
    ]
    assert reencode_texts(df.limit(0), path).collect() == []


def test_token_unreachable_by_merges_only_matches_whole_pretoken():
    tokens = [
        *(bytes([value]) for value in range(256)),
        b"bc",
        b"ab",
        b"cd",
        b"abcd",
        b"aaa",
    ]
    lines = [
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    ]
    vocab, reference = pair_with_reference_tokenizer(Vocabulary("\n".join(lines)))
    assert all(
        vocab.encode(text) == pack_ids(reference.encode_ordinary(text))
        for text in generate_all_strings("abcd", 5)
    )


def test_edge_case_rows_are_encoded_and_decoded_independently(spark):
    path = str(get_vocabulary_path(ENGLISH))
    reference = encoders(ENGLISH)[1]
    docs = with_conflicting_columns(
        create_documents_df_from_rows(
            spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
        ),
        "IDS",
        "n_tokens",
    ).coalesce(1)
    rows = encode_texts(docs, path, decode=True).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert list(
            struct.unpack(f"<{row.n_tokens}I", row.ids)
        ) == reference.encode_ordinary(row.text or "")
        assert (row.decoded, row["odd.name"]) == ((row.text or "").encode(), "mine")
    assert encode_texts(create_documents_df(spark, []), path).collect() == []


def test_invalid_ids_decode_to_null(spark):
    df = create_df(
        spark,
        "ids binary",
        zip([pack_ids([64, 65]), None, pack_ids([64, 60_000]), b"\0"]),
    ).coalesce(1)
    assert column(decode_ids(df, str(get_vocabulary_path(ENGLISH))), "decoded") == [
        b"ab",
        b"",
        None,
        None,
    ]
