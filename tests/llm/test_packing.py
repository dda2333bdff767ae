"""Tests for histogram-based sequence packing, compared with a per-piece best-fit decreasing reference."""

from collections import Counter, defaultdict
from random import Random

import pytest
from tokenizers import Tokenizer

from tests.builders import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_all_strings,
    create_documents_df,
    generate_prose,
    get_vocabulary_path,
    with_conflicting_columns,
)
from tickertone.llm.bpe import pack_ids
from tickertone.llm.packing import (
    _load_encoder,
    assign_slots,
    build_sequences,
    tokenize_and_split,
    plan_best_fit,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def check_contiguous_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_best_fit_decreasing(seed):
    rng = Random(seed)
    capacity = rng.choice([1, 7, 32, 100])
    lengths = [rng.randint(1, rng.randint(1, capacity)) for _ in range(300)]
    placements = [
        (
            slots.first_sequence + sequence_idx,
            slots.first_offset + slot_idx * slots.length,
            slots.length,
        )
        for slots in plan_best_fit(Counter(lengths), capacity)
        for sequence_idx, slot_idx in (
            divmod(i, slots.per_sequence) for i in range(slots.count)
        )
    ]
    assert check_contiguous_bin_loads(placements) == best_fit_loads(lengths, capacity)


def test_plan_size_is_bounded_for_large_counts():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 1025)}, 1024)
        )
        < 10_000
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_best_fit({9: 1}, 8)


def test_assign_slots_handles_ties_duplicates_and_null_ids(spark):
    rng = Random(1)
    rows = [
        (rng.choice([None, *range(40)]), 0, rng.choice([5, 5, rng.randint(1, 32)]))
        for _ in range(600)
    ]
    pieces_df = with_conflicting_columns(
        create_df(spark, "doc_id long, piece int, length long", rows),
        "offset",
        "rank",
        "count",
        "row",
    )
    placements = (
        assign_slots(pieces_df, 32)
        .select("sequence_id", "offset", "length", "rank")
        .collect()
    )
    assert check_contiguous_bin_loads(row[:3] for row in placements) == best_fit_loads(
        [row[2] for row in rows], 32
    )
    assert {row.rank for row in placements} == {"mine"}


def test_sequences_preserve_all_document_token_ids(spark):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_all_strings("a \n'\x1c\xa0", 4),
        "a <|endoftext|>",
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    texts += [generate_prose(rng, size, "south") for size in range(1, 200, 9)]
    placements_df = assign_slots(
        tokenize_and_split(
            create_documents_df(spark, texts),
            str(get_vocabulary_path(TOKENIZER_FILE)),
            64,
            2,
        ),
        64,
    )
    sequences = dict(
        build_sequences(placements_df).select("sequence_id", "ids").collect()
    )
    reconstructed = defaultdict(bytes)
    for piece in sorted(placements_df.collect()):
        assert 4 * piece.start == len(reconstructed[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    expected = [
        pack_ids([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for text in texts
    ]
    assert list(reconstructed.values()) == expected
    assert max(map(len, sequences.values())) == 4 * 64


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = Random(3)
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    texts = [
        tokenizer.decode(rng.choices(range(49_000), k=4)).replace(" ", "")
        for _ in range(20_000)
    ]
    encode = _load_encoder(get_vocabulary_path(name).read_text())
    for text in [*texts, "".join(map(chr, range(0x3000))), f"a{' ' * 1_100_000}b"]:
        assert encode(text) == pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_and_split(
        create_documents_df(spark, []), str(get_vocabulary_path(TOKENIZER_FILE)), 64, 2
    )
    assert assign_slots(pieces_df, 64).collect() == []
