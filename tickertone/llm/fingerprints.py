"""Document fingerprinting using content-defined chunking.

A rolling gear hash is computed over the UTF-8 bytes of a text, and a chunk ends where its top bits are zero. The
condition is stricter before the target chunk size and looser after it (normalised chunking, Xia et al., 2016),
which reduces chunk size variance. Boundaries depend only on nearby bytes, so an insertion changes the surrounding
chunks and only shifts the rest. The fingerprint is the set of chunk digests, each weighted by chunk length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    lit,
    split,
    substring_index,
    transform,
)
from xxhash import xxh3_64_hexdigest

from tickertone.llm.arrays import mix64
from tickertone.llm.runtime import Columns, add_columns, as_bytes

# The window size in bytes equals the hash width in bits. The minimum chunk size is at least one window, so a
# chunk's end never depends on bytes before its start.
_WINDOW_SIZE = 16
_GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)


def _gear_hashes(content: bytes) -> np.ndarray:
    """Return the rolling gear hash at each byte, a vectorized form of ``h = (h << 1) + _GEAR_TABLE[byte]``."""
    hashes = _GEAR_TABLE[np.frombuffer(content, np.uint8)]
    shift = 1
    while shift < _WINDOW_SIZE:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes


def split_into_chunks(
    texts: Sequence[bytes], target_size: int
) -> Iterator[list[bytes]]:
    """Yield the chunks of each text. All but a text's last chunk are between 0.25 and 4 times ``target_size``."""
    content = b"".join(texts)
    hashes = _gear_hashes(content)
    threshold = (1 << _WINDOW_SIZE) // target_size
    strict_ends, loose_ends = (
        [*(np.flatnonzero(hashes < cutoff) + 1).tolist(), 1 << 62]
        for cutoff in (threshold // 2, threshold * 2)
    )
    start = 0
    for text in texts:
        chunks, text_end = [], start + len(text)
        while start < text_end:
            end = strict_ends[bisect_left(strict_ends, start + target_size // 4)]
            if end > start + target_size:
                end = loose_ends[bisect_left(loose_ends, start + target_size)]
            end = min(end, start + 4 * target_size, text_end)
            chunks.append(content[start:end])
            start = end
        yield chunks


def _compute_fingerprints(chunk_bytes: int, *columns: pa.Array) -> Columns:
    text_columns = [as_bytes(column) for column in columns]
    distinct_texts = list({text for column in text_columns for text in column})
    fingerprints_by_text = {
        text: ",".join(
            sorted({f"{xxh3_64_hexdigest(chunk)}:{len(chunk)}" for chunk in chunks})
        )
        for text, chunks in zip(
            distinct_texts, split_into_chunks(distinct_texts, chunk_bytes)
        )
    }
    return [[fingerprints_by_text[text] for text in column] for column in text_columns]


def with_fingerprints(
    docs: DataFrame, columns: Mapping[str, str] | None = None, chunk_bytes: int = 64
) -> DataFrame:
    """Add a ``fingerprint`` of each full ``text``, or use ``columns`` to map other input columns to output columns.

    A fingerprint is a sorted, comma-separated list of distinct chunks as ``digest:length``. It depends only on the
    text, so duplicate rows get identical fingerprints, and it is empty for null or empty text. No shuffle is needed.
    Output columns overwrite input columns of the same name.
    """
    if not 4 * _WINDOW_SIZE <= chunk_bytes <= 1 << (_WINDOW_SIZE - 2):
        raise ValueError(
            f"chunk_bytes must be from {4 * _WINDOW_SIZE} to {1 << (_WINDOW_SIZE - 2)}"
        )
    columns = columns or {"text": "fingerprint"}
    schema = ", ".join(f"`{name}` string" for name in columns.values())
    return add_columns(
        docs, list(columns), partial(_compute_fingerprints, chunk_bytes), schema
    )


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the byte-weighted fraction of the chunks in ``fingerprint`` that also appear in ``other``, from 0 to 1.

    An empty or null fingerprint scores 1 if ``other`` is also empty or null, and 0 otherwise.
    """
    source_chunks, other_chunks = (
        split(coalesce(column, lit("")), ",") for column in (fingerprint, other)
    )

    def sum_chunk_bytes(chunks: Column) -> Column:
        lengths = transform(
            chunks, lambda chunk: substring_index(chunk, ":", -1).try_cast("long")
        )
        return aggregate(
            lengths,
            lit(0).cast("long"),
            lambda total, length: total + coalesce(length, lit(1)),
        )

    return sum_chunk_bytes(
        array_intersect(source_chunks, other_chunks)
    ) / sum_chunk_bytes(source_chunks)
