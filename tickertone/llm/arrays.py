"""Vectorized NumPy helpers for hashing and text normalization."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

SPACE = ord(" ")

# Odd multipliers: the 64-bit golden ratio constant and the two SplitMix64 finaliser constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FINALISER_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes."""
    hashes = values.astype(np.uint64)
    for multiplier in _FINALISER_MULTIPLIERS:
        hashes ^= hashes >> 31
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs."""
    return mix64(
        first.astype(np.uint64, copy=False) * _GOLDEN_GAMMA
        + np.asarray(second).astype(np.uint64, copy=False)
    )


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts on ASCII whitespace and return the concatenated word hashes and each text's word count."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    return np.concatenate(hashes), np.array(
        [len(text_hashes) for text_hashes in hashes]
    )


def window_hashes(items: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` items by recursively combining the hashes of its two halves."""
    if window_size == 1 or len(items) < window_size:
        return items[: max(0, len(items) - window_size + 1)]
    half_hashes = window_hashes(items, (window_size + 1) // 2)
    return combine(half_hashes[: -(window_size // 2)], half_hashes[window_size // 2 :])


def group_start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, given the group sizes."""
    return counts.cumsum() - counts


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - group_start_offsets(counts), counts) + np.arange(
        counts.sum()
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _build_letter_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Map each code point to its normalized form (lowercase for letters and marks, else a space) and a letter flag."""
    normalized_forms = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code, category in enumerate(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    ):
        if category[0] in "LM":
            normalized_forms[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category[0] == "L",
            )
    return normalized_forms, is_letter


def to_normalized_code_points(
    texts: Sequence[str], padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, each followed by one space, with ``padding`` spaces before each text.

    Returns the code points and each text's start offset and length. A text with no letters has length 0.
    """
    normalized_forms, is_letter = _build_letter_lookup_tables()
    raw_codes = code_points("".join(f"{' ' * padding}{text} " for text in texts))
    raw_offsets = group_start_offsets(
        np.array([len(text) + padding + 1 for text in texts])
    )
    codes = normalized_forms[raw_codes]
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    lengths = np.add.reduceat(keep_mask, raw_offsets, dtype=np.int64)
    keep_mask[(raw_offsets[:, None] + np.arange(padding)).ravel()] = True
    has_letter = np.logical_or.reduceat(is_letter[raw_codes], raw_offsets)
    return (
        codes[keep_mask],
        group_start_offsets(lengths + padding) + padding,
        lengths * has_letter,
    )
