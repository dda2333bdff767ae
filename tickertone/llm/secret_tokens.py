"""Tokenization and feature extraction for the secret tagger."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tickertone.llm.arrays import (
    code_points,
    combine,
    find_true_runs,
    group_start_offsets,
)
from tickertone.llm.crf import FEATURE_BITS

# Every non-ASCII character maps to this byte, so byte offsets match code point offsets.
_NON_ASCII_BYTE = 0x80
_LOWER, _UPPER, _DIGIT, _SIGN, _FOREIGN, _NOT_HEX = (1 << bit for bit in range(6))
_LENGTH_BINS = [1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 17, 20, 24, 32, 36, 37, 40, 41, 64]
_EDGE_BYTES = 8

# Common suffixes of identifiers that hold secrets.
SECRET_SUFFIXES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "phrase",
    "secret",
    "token",
    "key",
    "auth",
    "bearer",
)


def _build_character_classes() -> np.ndarray:
    """Build a lookup table of character class bits per byte. Bytes with no bits set are token delimiters."""
    classes = np.zeros(256, np.uint8)
    charsets = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
        chr(_NON_ASCII_BYTE),
    )
    for class_bit, characters in zip(
        (_LOWER, _UPPER, _DIGIT, _SIGN, _FOREIGN), charsets
    ):
        for character in characters:
            classes[ord(character)] = class_bit | (
                0 if character in string.hexdigits else _NOT_HEX
            )
    return classes


_CLASSES = _build_character_classes()


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts: offsets within each text, features, and the token count per text."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    counts: np.ndarray


def _pack_bytes(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a little-endian uint64."""
    windows = np.ndarray(len(content) - _EDGE_BYTES + 1, "<u8", content, strides=(1,))
    masks = np.array(
        [(1 << 8 * length) - 1 for length in range(_EDGE_BYTES + 1)], np.uint64
    )
    return windows[starts] & masks[lengths]


def _shape_features(
    classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's character class bitmask, length bin and class transition rate."""
    base_classes = classes & ~np.uint8(_NOT_HEX)
    transitions = np.r_[
        False,
        (base_classes[1:] != base_classes[:-1])
        & (base_classes[1:] > 0)
        & (base_classes[:-1] > 0),
    ]
    without_initial_caps = classes.copy()
    without_initial_caps[starts] &= ~np.uint8(_UPPER)
    class_mask = np.bitwise_or.reduceat(without_initial_caps, starts)
    transition_rate = (
        6 * np.add.reduceat(transitions, starts, dtype=np.int64) // lengths
    )
    return class_mask, np.searchsorted(_LENGTH_BINS, lengths, "right"), transition_rate


def _count_irregular_chars(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count capitals that do not start a word and digits followed by a lowercase letter, capped at four per token.

    These are common in random strings and rare in identifiers made of words.
    """
    is_lower = classes & _LOWER > 0
    is_irregular = (classes[:-2] & _UPPER > 0) & ~(is_lower[1:-1] & is_lower[2:])
    is_irregular |= (classes[:-2] & _DIGIT > 0) & is_lower[1:-1]
    return np.bincount(
        np.searchsorted(starts, np.flatnonzero(is_irregular), "right") - 1,
        minlength=len(starts),
    ).clip(max=4)


def _has_secret_suffix(
    lowercased: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each token ends with one of ``SECRET_SUFFIXES``."""
    lengths = np.minimum(ends - starts, _EDGE_BYTES)
    token_suffixes = _pack_bytes(lowercased, ends - lengths, lengths) << (
        8 * (_EDGE_BYTES - lengths)
    ).astype(np.uint64)
    shifts = {
        int.from_bytes(suffix.encode(), "little"): 8 * (_EDGE_BYTES - len(suffix))
        for suffix in SECRET_SUFFIXES
    }
    return np.any(
        [
            token_suffixes >> shift == packed_suffix
            for packed_suffix, shift in shifts.items()
        ],
        axis=0,
    )


def extract_tokens(texts: Sequence[str]) -> Tokens:
    """Tokenize texts into runs of letters, digits and ``+/_-``, and compute hashed features for each token.

    Features cover the token's shape, prefix, surrounding delimiters and neighbouring tokens, plus a document
    type based on the fractions of tokens that are assigned values and that contain digits.
    """
    joined = "".join(f"\0{text}" for text in texts) + "\0" * _EDGE_BYTES
    content = np.minimum(code_points(joined), _NON_ASCII_BYTE).astype(np.uint8)
    doc_sizes = np.array([len(text) + 1 for text in texts])
    doc_offsets = group_start_offsets(doc_sizes) + 1
    classes = _CLASSES[content]
    starts, ends = find_true_runs(classes > 0)
    counts = np.diff(np.searchsorted(starts, doc_offsets), append=len(starts))
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    lengths = ends - starts
    lowercased = content.tobytes().lower()
    positions = np.arange(len(starts)) - group_start_offsets(counts)[doc_indices]

    def lag(
        values: np.ndarray, offset: int = 1, default: np.ndarray | int = 0
    ) -> np.ndarray:
        return np.where(positions >= offset, np.roll(values, offset), default)

    def lead(values: np.ndarray, default: np.ndarray | int = 0) -> np.ndarray:
        return np.where(
            positions < counts[doc_indices] - 1, np.roll(values, -1), default
        )

    def bin_doc_fraction(flags: np.ndarray) -> np.ndarray:
        return np.digitize(
            np.bincount(doc_indices, flags, len(texts)) / np.maximum(counts, 1),
            [0.15, 0.4],
        )[doc_indices]

    class_mask, length_bin, transition_rate = _shape_features(classes, starts, lengths)
    shape = class_mask + (length_bin << 8) + (transition_rate << 16)
    prefix = _pack_bytes(lowercased, starts, np.minimum(lengths, _EDGE_BYTES))
    suffix = _pack_bytes(
        lowercased, np.maximum(starts, ends - 3), np.minimum(lengths, 3)
    )
    gap = np.minimum(starts - lag(ends, default=doc_offsets[doc_indices]), 4)
    left_delim = _pack_bytes(lowercased, starts - gap, gap)
    right_delim = _pack_bytes(
        lowercased,
        ends,
        np.minimum(lead(starts, (doc_offsets + doc_sizes - 1)[doc_indices]) - ends, 2),
    )
    is_assigned = (
        np.isin(left_delim.view(np.uint8).reshape(-1, _EDGE_BYTES), list(b":="))
        .view(np.uint64)
        .ravel()
        > 0
    )
    doc_type = 3 * bin_doc_fraction(is_assigned) + bin_doc_fraction(
        class_mask & _DIGIT > 0
    )
    is_secret_name = _has_secret_suffix(lowercased, starts, ends)
    secret_name_context = lag(is_secret_name) + 2 * lag(is_secret_name, 2)
    columns = [
        shape,
        class_mask + (length_bin << 8),
        class_mask + (transition_rate << 8),
        class_mask + (_count_irregular_chars(classes, starts) << 8),
        class_mask + (secret_name_context << 8),
        prefix,
        _pack_bytes(content.tobytes(), starts, np.minimum(lengths, 4))
        * (lengths >= 12),
        left_delim,
        right_delim,
        combine(left_delim, class_mask),
        lag(prefix),
        2 * lag(suffix) + is_assigned,
        lag(prefix, 2),
        lead(prefix),
        combine(left_delim, lag(class_mask)),
        combine(right_delim, lead(class_mask)),
        class_mask + (doc_type << 8),
    ]
    features = np.stack(
        [
            combine(column, index) >> (64 - FEATURE_BITS)
            for index, column in enumerate(columns)
        ]
    )
    return Tokens(
        starts - doc_offsets[doc_indices],
        ends - doc_offsets[doc_indices],
        features.view(np.int64).T,
        counts,
    )
