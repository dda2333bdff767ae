"""Best-fit packing of tokenised documents into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, so best-fit decreasing only needs their counts. The plan maps
rank ranges within each length to target sequences. Its size depends on the sequence capacity, not on the
corpus size. Pieces are then ranked within their length and joined to the plan on that rank.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tickertone.llm.bpe import SPLIT_PATTERN, pack_ids
from tickertone.llm.runtime import Batches, Columns, as_strings, keep, map_batches
from tickertone.operators.scaling import shuffled, with_running_total
from tickertone.sources.files import FileSystem

# A whitespace run this long could cause a stack overflow in tiktoken.
_LONG_WHITESPACE_THRESHOLD = 100_000


class Slots(NamedTuple):
    """Slots for ``count`` equal-length pieces in consecutive sequences: ``per_sequence`` each, from ``first_offset``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def _extract_bpe_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return token ranks for a plain byte-level BPE tokenizer with ids in merge order, or None for any other."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    alters_input = definition["normalizer"] or any(
        not token["special"] for token in definition["added_tokens"]
    )
    if model["type"] != "BPE" or model["dropout"] or alters_input or not is_plain:
        return None
    # Byte-level tokenizers map printable bytes to themselves and the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(zip(printable, printable)) | dict(
        enumerate(sorted({*range(256)} - {*printable}), 0x100)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = {
        token: model["vocab"].get(token)
        for token in [*map(chr, byte_decoder), *merged_tokens]
    }
    if None in ids.values() or any(
        ids[previous] >= ids[current] for previous, current in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in ids.items()
    }


@lru_cache(1)
def _load_encoder(definition: str) -> Callable[[str], bytes]:
    """Return a function that encodes text to packed token ids. Special tokens in the input are treated as plain text.

    Uses tiktoken when the tokenizer reduces to a rank table, as it produces the same ids several times faster.
    """
    tokenizer = Tokenizer.from_str(definition)
    ranks = _extract_bpe_ranks(json.loads(definition))
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fast_encoder = ranks and tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    long_whitespace = re.compile(rf"(?<!\s)\s{{{_LONG_WHITESPACE_THRESHOLD}}}")

    def encode(text: str) -> bytes:
        if fast_encoder and (
            len(text) < _LONG_WHITESPACE_THRESHOLD or not long_whitespace.search(text)
        ):
            return pack_ids(fast_encoder.encode_ordinary(text))
        return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    return encode


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``eos_id``, and split only the documents that exceed ``capacity``.

    The first piece holds the remainder; the rest are full. Output columns are ``doc_id``, ``piece`` (zero-based),
    ``start``, ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece with only ``eos_id``.
    Rows are processed independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        FileSystem(spark, tokenizer_path).read_text(tokenizer_path)
    )

    def split_document(doc_id: int | None, text: str) -> Iterator[tuple]:
        ids = _load_encoder(definition.value)(text) + pack_ids([eos_id])
        num_tokens = len(ids) // 4
        for piece, end in enumerate(
            range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity)
        ):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, ids[4 * start : 4 * end]

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), as_strings(batch.column(1)))
            yield list(zip(*(piece for row in rows for piece in split_document(*row))))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select("doc_id", "text"), process_batches, schema)


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a best-fit decreasing packing plan from the piece count for each length.

    Sequences with identical contents are processed together as a run. The best-fitting sequence for a piece is
    also the best fit for the next piece of that length, so it receives as many as fit. Plan size is bounded because
    each length adds at most three runs, and a run holds fewer than sqrt(2 * capacity) distinct lengths.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    runs_by_space: dict[int, list[range]] = defaultdict(list)
    plan, num_sequences = [], 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        num_assigned = 0
        while num_assigned < num_pieces:
            space = min(
                (
                    space
                    for space, runs in runs_by_space.items()
                    if runs and space >= length
                ),
                default=capacity,
            )
            per_sequence = min(space // length, num_pieces - num_assigned)
            sequences_needed = (num_pieces - num_assigned) // per_sequence
            if space == capacity:
                runs_by_space[space].append(
                    range(num_sequences, num_sequences + sequences_needed)
                )
                num_sequences += sequences_needed
            run = runs_by_space[space].pop()
            used = run[:sequences_needed]
            unused = run[sequences_needed:]
            plan.append(
                Slots(
                    length,
                    num_assigned,
                    len(used) * per_sequence,
                    used.start,
                    per_sequence,
                    capacity - space,
                )
            )
            num_assigned += len(used) * per_sequence
            runs_by_space[space - per_sequence * length].append(used)
            if unused:
                runs_by_space[space].append(unused)
    return plan


def assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a zero-based ``sequence_id`` and an ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Sequences are filled contiguously from offset 0. Duplicate rows get separate slots. Other columns
    are passed through, but existing ``sequence_id`` and ``offset`` columns are replaced.

    Lengths can be heavily skewed, so ranks are computed within salted slices of each length and then offset
    by the row count of the preceding slices.
    """
    spark = pieces.sparkSession
    df = pieces.drop("sequence_id", "offset")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("doc_id", "piece"), lit(4 * num_partitions)).alias("slice")
    df = keep(df.select("length", salt, struct("*").alias("row")))
    counts = keep(df.groupBy("length", "slice").count())
    histogram = dict(sorted(counts.groupBy("length").sum("count").collect()))
    rank_offsets = dict(zip(histogram, accumulate(histogram.values(), initial=0)))
    plan = [
        slots._asdict() | {"shorter": rank_offsets[slots.length]}
        for slots in plan_best_fit(histogram, capacity)
    ]
    table = pa.Table.from_pylist(
        plan, pa.schema(dict.fromkeys([*Slots._fields, "shorter"], "int64"))
    )

    slice_ends = with_running_total(counts, ["length", "slice"], "count", "end")
    slice_starts = slice_ends.select(
        "length", "slice", (col("end") - col("count")).alias("earlier")
    )
    ranked = df.join(shuffled(slice_starts), ["length", "slice"])
    window = Window.partitionBy("length", "slice").orderBy(
        "row.doc_id", "row.piece", xxhash64("row")
    )
    ranked = ranked.withColumn(
        "position", col("earlier") + row_number().over(window) - 1
    )
    rank = col("position") - col("shorter")
    slot = rank - col("first_rank")
    joined = ranked.join(broadcast(spark.createDataFrame(table)), "length").filter(
        slot.between(0, col("count") - 1)
    )
    return joined.select(
        "row.*",
        (col("first_sequence") + call_function("div", slot, col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def build_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    sequences = assigned_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids,
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
