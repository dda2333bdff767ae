"""Tests for content-defined chunking against a byte-by-byte reference implementation."""

from random import Random

import pytest

from tests.builders import column, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    create_documents_df_from_rows,
    with_conflicting_columns,
)
from tickertone.llm.fingerprints import (
    _GEAR_TABLE,
    containment,
    split_into_chunks,
    with_fingerprints,
)


def reference_chunks(content, target_size):
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(content, 1):
        rolling_hash = (2 * rolling_hash + int(_GEAR_TABLE[byte])) % 2**16
        size = end - start
        threshold = (
            2**16 // target_size // 2
            if size < target_size
            else 2**16 // target_size * 2
        )
        if (
            (size >= target_size // 4 and rolling_hash < threshold)
            or size == 4 * target_size
            or end == len(content)
        ):
            chunks.append(content[start:end])
            start, rolling_hash = end, 0
    return chunks


@pytest.mark.parametrize("usual", [64, 256])
def test_chunks_match_rolling_hash_reference(usual):
    rng = Random(1)
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS] + [
        rng.randbytes(size) for size in range(0, 3000, 37)
    ]
    assert list(split_into_chunks(texts, usual)) == [
        reference_chunks(text, usual) for text in texts
    ]


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_prose(Random(2), 3000)
    other = generate_prose(Random(3), 3000)
    cases = {
        (text, text): 1,
        (text, f"A new first line.\n{text}"): 1,
        (text, other + text + other): 1,
        (other + text, text): 0.5,
        (text, other): 0,
        ("", None): 1,
        (None, text): 0,
        (text, ""): 0,
    }
    fingerprints_df = with_fingerprints(
        create_df(spark, "a string, b string", cases), {"a": "first", "b": "second"}
    )
    actual = column(
        fingerprints_df.select(containment("first", "second").alias("share")), "share"
    )
    assert actual == pytest.approx(list(cases.values()), abs=0.02)
    assert actual[0] == 1


def test_fingerprint_depends_only_on_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "y"]
    docs = with_conflicting_columns(
        create_documents_df_from_rows(spark, [(None, text) for text in texts * 3]),
        "fingerprint",
    )
    rows = with_fingerprints(docs).collect()
    assert len(rows) == 3 * len(texts)
    assert (
        len({(row.text or "", row.fingerprint) for row in rows})
        == len({row.fingerprint for row in rows})
        == 7
    )
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
