"""Substring deduplication: remove passages found in an earlier document, doubling the window length per level.

A window can only be a duplicate if its sub-windows are. Every full-length window starts as a candidate and is
represented by its minimizer, the short sub-window with the smallest hash. Identical windows have the same
minimizer, and adjacent windows usually share one, so the first level shuffles about one row per twenty words with
no false negatives. Each level keeps the windows that occur in multiple documents and extends only those to twice
their length. The search ends when no candidates remain or the full length is reached: a longer duplicate is the
union of its full-length windows, so further levels would not remove any more words.

Windows are compared by a 96-bit hash. To limit skew, each task resolves its local duplicates before the shuffle,
so even a passage found in a third of all documents reaches its reducer only once per million windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from tickertone.llm.arrays import (
    combine,
    expand_ranges,
    find_true_runs,
    group_start_offsets,
    window_hashes,
    word_hashes,
)
from tickertone.llm.runtime import (
    Batches,
    Columns,
    add_columns,
    as_bytes,
    map_batches,
    pack_extra_columns,
)
from tickertone.operators.scaling import shuffled

_DOCUMENT_KEY = ("rank", "variant")
_MAX_RANK = 2**63 - 1
_MAX_BUFFERED_WINDOWS = 1 << 20
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")

# Duplicate status of a window: seen in no other document, only in later documents, or in an earlier document.
_ALONE, _FIRST, _LATER = 0, 1, 2

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("hash", "i8"),
        ("check", "i4"),
        ("rank", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
    ]
)
_OCCURRENCE_SCHEMA = "hash long, check int, rank long, variant long, start int, count int, echoes array<int>, seen byte"


def level_lengths(min_words: int, levels: int) -> list[int]:
    """Return the window length for each level in ascending order. Each is half the next, rounded up."""
    return sorted({-(-min_words >> level) for level in range(levels)})


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of size ``width``."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width = covered_width + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _spans_to_mask(
    spans: pa.ListArray, doc_offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the word positions covered by ``spans``, for documents starting at ``doc_offsets``."""
    flat_spans = spans.flatten()
    doc_indices = pc.list_parent_indices(spans).to_numpy()
    mask = np.zeros(size, bool)
    mask[
        expand_ranges(
            doc_offsets[doc_indices] + flat_spans.field("start").to_numpy(),
            flat_spans.field("count").to_numpy(),
        )
    ] = True
    return mask


def _extract_level_windows(
    batch: pa.RecordBatch, lengths: Sequence[int], level: int
) -> np.ndarray:
    """Return the windows that represent a batch's remaining candidates at ``level``, in text order."""
    hashed_words, word_counts = word_hashes(as_bytes(batch.column("text")))
    doc_offsets = group_start_offsets(word_counts)
    full_length = lengths[-1]
    candidates = expand_ranges(
        doc_offsets, np.maximum(word_counts - full_length + 1, 0)
    )
    base_hashes = window_hashes(hashed_words, lengths[0])
    parent_starts = starts = _sliding_argmin(base_hashes, full_length - lengths[0] + 1)[
        candidates
    ]
    for length, next_length in pairwise(lengths[: level + 1]):
        can_extend_right = starts + next_length <= candidates + full_length
        parent_starts = starts
        starts = np.where(
            can_extend_right,
            starts,
            np.maximum(candidates, starts + length - next_length),
        )
    if level:
        starts = starts[
            _spans_to_mask(batch.column("spans"), doc_offsets, len(hashed_words))[
                parent_starts
            ]
        ]
    starts = np.flatnonzero(np.bincount(starts))
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    windows = np.empty(len(starts), _OCCURRENCE_DTYPE)
    windows["hash"], windows["check"] = (
        window_hashes(hashed_words, lengths[level])[starts],
        base_hashes[starts],
    )
    windows["rank"], windows["variant"] = (
        batch.column(name).to_numpy()[doc_indices] for name in _DOCUMENT_KEY
    )
    windows["start"] = starts - doc_offsets[doc_indices]
    return windows


def _differs_from_previous(windows: np.ndarray, *fields: str) -> np.ndarray:
    """Return whether each window differs from the previous one in any of ``fields``."""
    return np.r_[
        True,
        np.any([windows[field][1:] != windows[field][:-1] for field in fields], axis=0),
    ][: len(windows)]


def _build_unresolved_rows(windows: np.ndarray, statuses: np.ndarray) -> Columns:
    """Build one row per window and document, with extra start offsets in ``echoes``. Equal windows must be adjacent."""
    is_first = _differs_from_previous(windows, "hash", "check", *_DOCUMENT_KEY)
    offsets = np.append(np.flatnonzero(is_first), len(windows)) - np.arange(
        is_first.sum() + 1
    )
    extra_starts = pa.ListArray.from_arrays(
        offsets, windows["start"][~is_first], mask=pa.array(np.diff(offsets) == 0)
    )
    return [
        *(windows[name][is_first] for name in _OCCURRENCE_DTYPE.names),
        np.ones(is_first.sum(), np.int32),
        extra_starts,
        statuses[is_first],
    ]


def _build_resolved_rows(windows: np.ndarray) -> Columns:
    """Build one row per run of consecutive windows. Runs need no further comparison, so they are hashed by location."""
    run_starts = np.flatnonzero(
        _differs_from_previous(windows, *_DOCUMENT_KEY)
        | (np.diff(windows["start"], prepend=0) != 1)
    )
    runs = windows[run_starts]
    run_lengths = np.diff(run_starts, append=len(windows))
    runs["hash"] = combine(combine(runs["variant"], runs["rank"]), runs["start"])
    return [
        *(runs[name] for name in _OCCURRENCE_DTYPE.names),
        run_lengths,
        [None] * len(runs),
        np.full(len(runs), _LATER),
    ]


def _resolve_local_duplicates(windows: np.ndarray) -> Iterator[Columns]:
    """Resolve duplicates within a task. Only occurrences in a window's earliest document remain unresolved."""
    order = np.argsort(windows["hash"] ^ windows["check"])
    sorted_windows = windows[order]
    ranks = sorted_windows["rank"]
    group_starts = np.flatnonzero(
        _differs_from_previous(sorted_windows, "hash", "check")
    )
    group_sizes = np.diff(group_starts, append=len(windows))
    min_rank, max_rank = (
        np.repeat(ufunc.reduceat(ranks, group_starts), group_sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    is_earliest = ranks == min_rank
    yield _build_unresolved_rows(
        sorted_windows[is_earliest],
        np.where(ranks < max_rank, _FIRST, _ALONE)[is_earliest],
    )
    yield _build_resolved_rows(windows[np.sort(order[~is_earliest])])


def _generate_occurrences(
    lengths: Sequence[int], level: int, batches: Batches
) -> Iterator[Columns]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(_extract_level_windows(batch, lengths, level))
        size += len(buffer[-1])
        if size >= _MAX_BUFFERED_WINDOWS:
            yield from _resolve_local_duplicates(np.concatenate(buffer))
            buffer, size = [], 0
    if size:
        yield from _resolve_local_duplicates(np.concatenate(buffer))


def _find_repeated_spans(
    df: DataFrame, lengths: Sequence[int], level: int
) -> DataFrame:
    """Return duplicate window starts per document. The last level keeps only windows found in an earlier document."""
    occurrences_df = map_batches(
        df, partial(_generate_occurrences, lengths, level), _OCCURRENCE_SCHEMA
    )
    window_spec = Window.partitionBy("hash", "check")
    global_status = when(col("rank") > F.min("rank").over(window_spec), _LATER)
    global_status = global_status.when(
        col("rank") < F.max("rank").over(window_spec), _FIRST
    )
    min_status = _LATER if level == len(lengths) - 1 else _FIRST
    duplicates_df = occurrences_df.withColumn(
        "seen", greatest("seen", global_status)
    ).filter(col("seen") >= min_status)
    starts = coalesce(array_append("echoes", col("start")), array("start"))
    spans = duplicates_df.withColumn("start", explode(starts)).groupBy(*_DOCUMENT_KEY)
    return shuffled(spans.agg(collect_set(struct("start", "count")).alias("spans")))


def _remove_windows(
    text: bytes, start_mask: np.ndarray, min_words: int
) -> tuple[bytes, int]:
    """Remove the windows that start at the flagged words, including each word's trailing whitespace."""
    is_removed = np.zeros(len(start_mask), bool)
    for start, end in zip(*find_true_runs(start_mask)):
        is_removed[start : end - 1 + min_words] = True
    words = _WORD_AND_WHITESPACE.findall(text)
    deduped_text = b"".join(
        b"".join(words[start:end]) for start, end in zip(*find_true_runs(~is_removed))
    )
    return deduped_text.rstrip(), int(is_removed.sum())


def _remove_spans(min_words: int, texts: pa.Array, spans: pa.ListArray) -> Columns:
    output_texts = as_bytes(texts)
    word_counts = np.array([len(text.split()) for text in output_texts])
    doc_offsets = group_start_offsets(word_counts)
    removed_counts = np.zeros_like(word_counts)
    start_mask = _spans_to_mask(spans, doc_offsets, word_counts.sum())
    for row in np.flatnonzero(spans.is_valid()):
        output_texts[row], removed_counts[row] = _remove_windows(
            output_texts[row],
            start_mask[doc_offsets[row] : doc_offsets[row] + word_counts[row]],
            min_words,
        )
    return (
        pa.array(output_texts, pa.binary(), mask=np.asarray(texts.is_null())).view(
            pa.string()
        ),
        word_counts,
        removed_counts,
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, levels: int = 3
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, counted before removal, and ``n_removed``. Words are split on ASCII whitespace and compared
    without normalization. Duplicates are detected on the original input, and passages repeated only within one
    document are kept. Modified texts are trimmed and keep the whitespace after each remaining word; all other
    texts are unchanged.

    Returns one row per input row. Null and empty texts have no words, and texts are searched in full regardless of
    length. Rows with the same ID are never deduplicated against each other, so duplicate rows get identical
    results. Null IDs sort last. Output columns overwrite input columns of the same name.
    """
    if min_words < 1 or levels < 1:
        raise ValueError("min_words and levels must be at least 1")
    lengths = level_lengths(min_words, levels)
    df, restore_columns = pack_extra_columns(docs)
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_RANK))
    df = df.withColumns({"rank": rank, "variant": xxhash64("text")})
    spans_df = _find_repeated_spans(df.select("text", *_DOCUMENT_KEY), lengths, 0)
    # Every level joins the same columns on the same key, so Spark shuffles the texts once and reuses the exchange.
    for level in range(1, len(lengths)):
        spans_df = _find_repeated_spans(
            df.join(spans_df, list(_DOCUMENT_KEY)), lengths, level
        )
    joined_df = df.join(spans_df, list(_DOCUMENT_KEY), "left")
    deduped_df = add_columns(
        joined_df,
        ["text", "spans"],
        partial(_remove_spans, min_words),
        "text string, n_words long, n_removed long",
    )
    return restore_columns(
        deduped_df, n_words=col("n_words"), n_removed=col("n_removed")
    )
