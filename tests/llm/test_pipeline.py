"""End-to-end pipeline tests on a corpus with one injected case per stage. The credential is fake."""

import struct
from collections import defaultdict
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import column, create_df, write_parquet_file
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_prose,
    get_vocabulary_path,
    with_conflicting_columns,
)
from tickertone.llm.runtime import keep

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_output_sequences_reflect_every_stage(spark, tmp_path):
    rng = Random(1)
    clean_docs = {
        doc_id: generate_prose(rng, 200, ("north", "south")[doc_id % 2])
        for doc_id in range(80)
    }
    duplicate_passage = " ".join(clean_docs[2].split()[:60])
    unique_texts = [generate_prose(rng, 70) for _ in range(2)]
    injected_docs = {
        100: generate_prose(rng, 200, "west"),
        101: f"{clean_docs[0]} sk",
        102: f"{duplicate_passage}\n{unique_texts[0]}",
        103: duplicate_passage,
        104: f"{unique_texts[1]} token={'0af3' * 8}",
    }
    rows = [
        (doc_id, text, ("north", "south")[doc_id % 2], "web", len(text))
        for doc_id, text in clean_docs.items()
    ]
    write_parquet_file(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        rows + [(*row, None, None, None) for row in injected_docs.items()],
    )

    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        ids_by_doc[piece.doc_id] += struct.unpack(f"<{piece.length}I", piece.ids)
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == clean_docs | {
        102: unique_texts[0],
        104: f"{unique_texts[1]} token=[REDACTED]",
    }


@pytest.mark.parametrize(
    ("name", "survivors"),
    list(
        zip(
            STAGE_NAMES,
            [[1, 1, 2, None], [1, 2, 3, 4, None], *[[1, 1, 2, 3, 4, None]] * 3],
            strict=True,
        )
    ),
)
def test_stage_handles_nulls_duplicates_long_text_and_conflicting_columns(
    spark, name, survivors
):
    rng = Random(2)
    duplicate_row = (1, generate_prose(rng, 70), "north", "web", 1)
    rows = [
        duplicate_row,
        duplicate_row,
        (2, generate_prose(rng, 60_000), None, None, None),
    ]
    rows += [(3, None, "north", "web", 0), (4, "", None, "", 0)]
    rows.append((None, generate_prose(rng, 3000), "north", None, None))
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        "rejected",
        "score",
        "rest",
        "node",
        "n_words",
        "length",
    )
    result_df = keep(dict(corpus_pipeline.STAGES)[name](spark, docs_df, ""))
    if name == STAGE_NAMES[-1]:
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert {row[5:] for row in result_df.collect()} == {("mine",) * 7}
    assert sorted(column(result_df, "doc_id"), key=str) == survivors


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_parquet_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
