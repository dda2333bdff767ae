"""Byte-level BPE encoding and decoding using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE encoding of its
own bytes (Berglund and van der Merwe, 2023). Each prefix of a text therefore has exactly one valid last token:
the one that ends there and is compatible with the last token of the preceding prefix. The encoding is recovered
by backtracking through a table of these tokens.

The table supports incremental updates. Entries never depend on later bytes, so they remain valid after an append
and, after an edit, up to the first changed byte. Lookback is bounded by the maximum token length, so the entries
after an edit can be reused once that many consecutive old and new entries match.

Token ids are stored as packed little-endian unsigned 32-bit integers, the format that training jobs read.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tickertone.llm.runtime import (
    Columns,
    BoundedCache,
    add_columns,
    as_bytes,
    as_strings,
)
from tickertone.sources.files import FileSystem

# Pre-tokenization pattern. Contractions, words, numbers, symbols and whitespace are encoded as separate pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SHARED_PREFIX_BYTES = 48

# Safe split point (seam): SPLIT_PATTERN always splits between a visible ASCII character and a space or newline.
_SAFE_SPLIT_PATTERN = rb"[!-~][ \n]"
_FIRST_SEAM = regex.compile(_SAFE_SPLIT_PATTERN)
_LAST_SEAM = regex.compile(_SAFE_SPLIT_PATTERN, regex.REVERSE)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _common_prefix_suffix_lengths(old: bytes, new: bytes) -> tuple[int, int]:
    """Return the byte lengths of the common prefix and the non-overlapping common suffix."""

    def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
        min_len = min(len(left), len(right))
        return int(np.argmax(np.append(left[:min_len] != right[:min_len], True)))

    old_bytes = np.frombuffer(old, np.uint8)
    new_bytes = np.frombuffer(new, np.uint8)
    prefix_len = common_prefix_length(old_bytes, new_bytes)
    return prefix_len, common_prefix_length(
        old_bytes[prefix_len:][::-1], new_bytes[prefix_len:][::-1]
    )


class Vocabulary:
    """BPE vocabulary parsed from a rank file. Each line holds a Base64 token and its rank, which is also its id."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN) -> None:
        lines = (
            fields
            for fields in map(str.split, rank_file.splitlines())
            if fields and fields[0].strip("=")
        )
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = [
            tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)
        ]
        self._token_table = pa.array(self.tokens, pa.binary())
        self._lengths = pc.binary_length(self._token_table).fill_null(0).to_numpy()
        self._parts: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._unmerged: dict[bytes, bytes] = {}
        self.matcher = ahocorasick.Automaton()
        for rank, token in sorted(tokens_by_rank.items()):
            if len(token) == 1 or self._recover_merge(rank, token):
                self.matcher.add_word(token.decode("latin-1"), (rank, len(token)))
            else:
                self._unmerged[token] = pack_ids([rank])
        self.matcher.make_automaton()
        self.longest = max(map(len, self.ranks))
        self.may_follow = lru_cache(1 << 17)(self._may_follow)
        self._split, self._encoded = regex.compile(pattern).findall, BoundedCache(
            self._encode_prefix
        )

    def _recover_merge(self, rank: int, token: bytes) -> bool:
        """Record the pair of earlier tokens that merges into ``token``. Return False if no merge produces it."""
        for split_pos in range(1, len(token)):
            parts = token[:split_pos], token[split_pos:]
            if all(
                len(part) == 1 or self.ranks.get(part) in self._parts for part in parts
            ):
                pair = self.ranks[parts[0]], self.ranks[parts[1]]
                if self._may_follow(*pair):
                    self._parts[rank], self._merges[pair] = pair, rank
                    return True
        return False

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as that same pair.

        Undoes the merges at the token boundary in descending rank order. The pair is invalid if, at any step, a
        merge across the boundary would have applied first. Merges of equal rank apply left to right.
        """
        rank_limit = len(self.tokens)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _encode_prefix(self, prefix: bytes) -> bytes:
        """Find the valid last token and append it to the encoding of the preceding bytes.

        Short prefixes are cached across pieces, so a new word usually takes one step. Long ones use a PrefixTable.
        """
        if len(prefix) > _SHARED_PREFIX_BYTES:
            return pack_ids(PrefixTable(self, prefix).ids())
        for split_pos in range(len(prefix)):
            token_id = self.ranks.get(prefix[split_pos:])
            if token_id is not None and prefix[split_pos:] not in self._unmerged:
                preceding_ids = self._encoded[prefix[:split_pos]]
                if not split_pos or self.may_follow(
                    int.from_bytes(preceding_ids[-4:], "little"), token_id
                ):
                    return preceding_ids + token_id.to_bytes(4, "little")
        return b""

    def encode(self, text: str) -> bytes:
        """Encode text as packed ids. A piece in the vocabulary maps to its own id, even if no merge produces it."""
        pieces = map(str.encode, self._split(text))
        if self._unmerged:
            return b"".join(
                self._unmerged.get(piece) or self._encoded[piece] for piece in pieces
            )
        return b"".join(map(self._encoded.__getitem__, pieces))

    def reencode(self, old_ids: bytes, text: str) -> bytes:
        """Incrementally encode ``text`` from the packed ids of an earlier version. Both must use ``SPLIT_PATTERN``.

        Only the span between the safe split points around the changes is re-encoded. Undecodable ids are ignored.
        """
        old = self.decode([old_ids])[0].as_py()
        new = text.encode()
        if not old:
            return self.encode(text)
        prefix_len, suffix_len = _common_prefix_suffix_lengths(old, new)
        left_split = _LAST_SEAM.search(new, 0, prefix_len)
        right_split = _FIRST_SEAM.search(new, len(new) - suffix_len)
        start = left_split.start() + 1 if left_split else 0
        end = right_split.start() + 1 if right_split else len(new)
        token_ends = self._lengths[np.frombuffer(old_ids, "<u4")].cumsum()
        ids_start, ids_end = 4 * np.searchsorted(
            token_ends, [start, end + len(old) - len(new)], "right"
        )
        return (
            old_ids[:ids_start]
            + self.encode(new[start:end].decode())
            + old_ids[ids_end:]
        )

    def decode(self, packed_ids: Sequence[bytes]) -> pa.Array:
        """Decode each packed id sequence to bytes, or to null if it contains an unknown or truncated id."""
        aligned_ids = [ids if len(ids) % 4 == 0 else b"\xff" * 4 for ids in packed_ids]
        ids = np.frombuffer(b"".join(aligned_ids), "<u4")
        tokens = self._token_table.take(pa.array(ids, mask=ids >= len(self.tokens)))
        offsets = np.cumsum([0, *map(len, aligned_ids)]) // 4
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")


class PrefixTable:
    """Dynamic programming table holding the valid last token for each prefix of a pre-tokenized piece."""

    def __init__(self, vocabulary: Vocabulary, content: bytes = b"") -> None:
        self._vocabulary = vocabulary
        self._content = b""
        self._last = []
        self.append(content)

    def append(self, suffix: bytes) -> None:
        """Append bytes to the piece, computing entries only for the new prefixes."""
        vocab, last_ids = self._vocabulary, self._last
        offset = max(0, len(last_ids) - vocab.longest)
        self._content += suffix
        for end, (token, length) in vocab.matcher.iter(
            self._content[offset:].decode("latin-1")
        ):
            if offset + end == len(last_ids) and (
                length > len(last_ids) or vocab.may_follow(last_ids[-length], token)
            ):
                last_ids.append(token)

    def edit(self, content: bytes) -> None:
        """Replace the content, recomputing entries from the first change until they match the old table again."""
        (prefix_len, suffix_len), old_last, lookback = (
            _common_prefix_suffix_lengths(self._content, content),
            self._last,
            self._vocabulary.longest,
        )
        self._content, self._last = content[:prefix_len], old_last[:prefix_len]
        self.append(content[prefix_len : len(content) - suffix_len])
        for remaining in range(suffix_len, 0, -lookback):
            self.append(
                content[len(content) - remaining : len(content) - remaining + lookback]
            )
            if (
                remaining > lookback
                and self._last[-lookback:]
                == old_last[-remaining : lookback - remaining]
            ):
                self._content, self._last = (
                    content,
                    self._last + old_last[lookback - remaining :],
                )
                return

    def ids(self) -> list[int]:
        """Return the token ids of the piece. A piece in the vocabulary maps to its own id."""
        if self._content in self._vocabulary.ranks:
            return [self._vocabulary.ranks[self._content]]
        ids, end = [], len(self._last)
        while end:
            ids.append(self._last[end - 1])
            end -= len(self._vocabulary.tokens[ids[-1]])
        return ids[::-1]


@lru_cache(1)
def _load_vocabulary(rank_file: str, pattern: str) -> Vocabulary:
    return Vocabulary(rank_file, pattern)


def _broadcast_vocabulary(
    spark: SparkSession, ranks_path: str, pattern: str
) -> Callable[[], Vocabulary]:
    """Broadcast a rank file and return a loader that builds the vocabulary once per worker process."""
    rank_file = spark.sparkContext.broadcast(
        FileSystem(spark, ranks_path).read_text(ranks_path)
    )
    return lambda: _load_vocabulary(rank_file.value, pattern)


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decode: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` and add ``ids`` and ``n_tokens`` columns. No special tokens are used.

    If ``decode`` is set, the same pass adds a binary ``decoded`` column for round-trip validation.
    Null and empty texts produce empty ids. Rows are encoded independently, with no deduplication or shuffle.
    Output columns overwrite input columns of the same name.
    """
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks_path, pattern)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = list(map(get_vocabulary().encode, as_strings(texts)))
        columns = [ids, [len(packed) // 4 for packed in ids]]
        return [*columns, get_vocabulary().decode(ids)] if decode else columns

    return add_columns(
        docs,
        ["text"],
        encode_batch,
        "ids binary, n_tokens long" + (", decoded binary" if decode else ""),
    )


def reencode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Incrementally update ``ids`` and ``n_tokens`` for a ``text`` that was extended or edited after encoding.

    The ids must come from :func:`encode_texts` with the same ranks and the default pattern. The result matches a
    full encoding, but reuses the ids before and after the changes. Rows with null or undecodable ids are encoded
    from scratch. Null and empty texts produce empty ids. Rows are processed independently, with no deduplication.
    """
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks_path, SPLIT_PATTERN)

    def reencode_batch(old_ids: pa.Array, texts: pa.Array) -> Columns:
        ids = list(map(get_vocabulary().reencode, as_bytes(old_ids), as_strings(texts)))
        return ids, [len(packed) // 4 for packed in ids]

    return add_columns(
        docs, ["ids", "text"], reencode_batch, "ids binary, n_tokens long"
    )


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is empty for null ids and null for invalid ids."""
    get_vocabulary = _broadcast_vocabulary(df.sparkSession, ranks_path, SPLIT_PATTERN)
    return add_columns(
        df,
        ["ids"],
        lambda ids: [get_vocabulary().decode(as_bytes(ids))],
        "decoded binary",
    )
