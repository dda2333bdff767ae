"""Parity sketches of word shingle sets.

Each shingle flips one bit of its text's sketch. Shared shingles cancel when two sketches are XORed, so their
Hamming distance never exceeds the size of the sets' symmetric difference. The bits are split into more blocks
than two similar sets can have differences, so similar sets match on at least one whole block.
The block count is a power of two, and set sizes that need the same block count form a size band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from tickertone.llm.arrays import (
    SPACE,
    combine,
    find_true_runs,
    group_start_offsets,
    window_hashes,
)

_BITS_PER_BLOCK = 16
_MIN_BLOCKS = 32
# Blocks per possible difference. The headroom allows a text's most frequent blocks to be skipped.
_BLOCK_HEADROOM_FACTOR = 1.25
# Words are hashed in 8-byte chunks, except for the rare ones that would need more than four chunks.
_CHUNK_BYTES = 8
_LONG_WORD_BYTES = 32
_CHUNK_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_CHUNK_BYTES + 1)], np.uint64
)

Sizes = TypeVar("Sizes", int, np.ndarray, Column)


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``shingle_words``-word shingles reach the Jaccard ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingles of a non-blank text. A text with too few words yields one shingle of all its words."""
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(self.shingle_words)))) or {
            tuple(words)
        }

    def hashed_sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in one flat array, and the hash count per text."""
        word_hashes, word_counts = _hash_lowercase_words(texts)
        shingle_hashes = window_hashes(word_hashes, self.shingle_words)
        hash_sets = []
        for text, offset, count in zip(
            texts, group_start_offsets(word_counts).tolist(), word_counts.tolist()
        ):
            if count < self.shingle_words:
                hash_sets.append(
                    np.full(
                        min(count, 1),
                        xxh3_64_intdigest(b" ".join(text.lower().split())),
                        np.uint64,
                    )
                )
            else:
                hashes = np.sort(
                    shingle_hashes[offset : offset + count - self.shingle_words + 1]
                )
                hash_sets.append(
                    np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
                )
        return np.concatenate(hash_sets), np.array(
            [len(hashes) for hashes in hash_sets]
        )

    def most_differences(self, size: Sizes) -> Sizes:
        """Return the maximum symmetric difference between a set of ``size`` and any similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def allowed_difference(self, total_size: Sizes) -> Sizes:
        """Return the maximum symmetric difference between two similar sets whose sizes sum to ``total_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def slack(self, size: Sizes, num_exclusive: Sizes) -> Sizes:
        """Return a set's share of the allowed difference minus its ``num_exclusive`` shingles, scaled to an integer.

        Two sets that lack each other's exclusive shingles can be similar only if their slacks sum to at least 0.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) - num_exclusive * (
            denominator + numerator
        )

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Return the block count of the size band for each set size."""
        required_blocks = np.maximum(
            _BLOCK_HEADROOM_FACTOR * (self.most_differences(sizes) + 1), _MIN_BLOCKS
        )
        return 1 << np.ceil(np.log2(required_blocks)).astype(np.int64)

    def differences_in_band(
        self, sizes: np.ndarray, num_blocks: np.ndarray
    ) -> np.ndarray:
        """Return each set's maximum symmetric difference from a similar set it must match in the ``num_blocks`` band.

        A pair is matched in the band of its smaller set, which has more blocks than the pair has differences.
        """
        return np.minimum(
            self.most_differences(sizes),
            (num_blocks / _BLOCK_HEADROOM_FACTOR).astype(np.int64) - 1,
        )

    def sketches(self, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Build the parity sketch of each set."""
        widths = _BITS_PER_BLOCK * self.band(sizes)
        bits = (
            np.bincount(
                _cell_indices(hashes, sizes, widths), minlength=widths.sum()
            ).astype(np.uint8)
            & 1
        )
        return [
            part.tobytes()
            for part in np.split(np.packbits(bits), widths.cumsum()[:-1] // 8)
        ]

    def block_keys(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield join keys and set indices for non-empty blocks, starting at each set's own band and moving down.

        A set gets keys in every band from that of its smallest possible match up to its own. A key is the XOR of
        the full hashes in a block, since its few sketch bits would often collide for unrelated texts. A set that
        might match only on an empty block gets one extra sentinel key representing all empty blocks.
        """
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        set_ids = np.arange(len(sizes))
        num_blocks = self.band(sizes)
        min_blocks = self.band(min_match_sizes)
        while len(set_ids):
            parities = np.zeros(num_blocks.sum(), np.uint64)
            np.bitwise_xor.at(
                parities, _cell_indices(hashes, sizes, num_blocks), hashes
            )
            positions = np.repeat(np.arange(len(set_ids)), num_blocks)[parities != 0]
            sparse = np.bincount(
                positions, minlength=len(set_ids)
            ) <= self.differences_in_band(sizes, num_blocks)
            keys = combine(parities[parities != 0], num_blocks[positions]).view(
                np.int64
            )
            yield np.concatenate((keys, num_blocks[sparse])), np.concatenate(
                (set_ids[positions], set_ids[sparse])
            )
            active = num_blocks > min_blocks[set_ids]
            hashes = hashes[np.repeat(active, sizes)]
            set_ids = set_ids[active]
            sizes = sizes[active]
            num_blocks = num_blocks[active] // 2


def _hash_lowercase_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count per text, without allocating an object per word."""
    content = b" ".join([*texts, b" " * _CHUNK_BYTES]).lower()
    codes = np.frombuffer(content, np.uint8)
    starts, ends = find_true_runs(
        (codes != SPACE) & ((codes < ord("\t")) | (codes > ord("\r")))
    )
    chunks = np.ndarray(len(content) - _CHUNK_BYTES + 1, "<u8", content, strides=(1,))
    lengths = ends - starts
    hashes = combine(lengths, chunks[starts] & _CHUNK_MASKS.take(lengths, mode="clip"))
    pending = np.flatnonzero(lengths > _CHUNK_BYTES)
    for offset in range(_CHUNK_BYTES, _LONG_WORD_BYTES, _CHUNK_BYTES):
        remaining = lengths[pending] - offset
        hashes[pending] = combine(
            hashes[pending],
            chunks[starts[pending] + offset]
            & _CHUNK_MASKS.take(remaining, mode="clip"),
        )
        pending = pending[remaining > _CHUNK_BYTES]
    hashes[pending] = [
        xxh3_64_intdigest(content[start:end])
        for start, end in zip(starts[pending], ends[pending])
    ]
    text_offsets = group_start_offsets(np.array([len(text) + 1 for text in texts]))
    return hashes, np.diff(np.searchsorted(starts, text_offsets), append=len(starts))


def _cell_indices(
    hashes: np.ndarray, sizes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Map each hash to a flat index within its set's range of cells. Widths must be powers of two."""
    return np.repeat(group_start_offsets(widths), sizes) + (
        hashes.view(np.int64) & np.repeat(widths - 1, sizes)
    )


def fold_sketches(sketches: Sequence[bytes], width: int) -> np.ndarray:
    """Return sketches as rows of ``width`` bytes. XOR-folding a wider sketch gives its narrower equivalent."""
    parts = np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, width // 8)
    if len(parts) == len(sketches):
        return parts
    return np.bitwise_xor.reduceat(
        parts,
        group_start_offsets(np.array([len(sketch) // width for sketch in sketches])),
    )
