"""Test the built-in queries on sample tables against reference SQL, library output or held-out labels."""

import re
import zlib
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import avg, col, regexp_extract
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import create_documents_df, in_order, get_vocabulary_path
from tickertone.llm import queries, statements
from tickertone.llm.bpe import pack_ids


@pytest.fixture
def docs(spark, data_dir):
    return queries.read_table(spark, data_dir, "documents")


def fraction_matching(df, condition):
    return df.agg(avg(condition.cast("int"))).first()[0]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, statements.SUBSTRING_DEDUP),
        (queries.jaccard_groups, statements.JACCARD_GROUPS),
    ],
    ids=["substring_dedup", "jaccard_groups"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(query(spark, data_dir), connection.sql(statement).fetchall())


def test_encoding_and_packing_match_tokenizers_library(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    texts = dict(docs.select("doc_id", "text").collect())
    ids_by_doc = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(ids_by_doc[doc_id]),
            sha256(pack_ids(ids_by_doc[doc_id])).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)

    pieces = queries.packed_pieces(spark, data_dir).collect()
    total_tokens = sum(len(token_ids) + 1 for token_ids in ids_by_doc.values())
    for piece in pieces:
        expected_ids = [*ids_by_doc[piece.doc_id], 2][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(pack_ids(expected_ids))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})
    )


def test_language_accuracy_on_held_out_data(spark, data_dir, docs):
    held_out_df = (
        queries.language_predictions(spark, data_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        fraction_matching(
            held_out_df, (col("lang_pred") == col("lang")) & ~col("rejected")
        )
        > 0.99
    )


def test_quality_verdicts_match_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        fraction_matching(
            verdicts_df.filter(~col("base_failed")),
            col("kept") == (col("quality") == 1),
        )
        > 0.99
    )


def test_toxicity_accuracy_on_held_out_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        fraction_matching(
            scored_df.filter("held_out"), col("predicted") == col("toxic")
        )
        > 0.97
    )


def test_spans_locate_secrets_and_flag_rate_is_low(spark, data_dir, docs):
    rows = queries.secret_findings(spark, data_dir).join(docs, "doc_id").collect()
    flagged = [row for row in rows if row.spans]
    assert 0 < len(flagged) < len(rows) / 20
    for row in flagged:
        assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()
        for kind, start, end in (span.split(":") for span in row.spans.split(",")):
            if kind == "assign":
                assert re.match(
                    r'(?i)(password|passwd|secret|token|api_?key) = "',
                    row.text[int(start) : int(end)],
                )
            else:
                assert row.text[: int(start)].endswith(' = "')


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ("\U0001f600 API_KEY': 'abc.12'", (1, 0, 0), "assign:2:19"),
        (
            f"passwd={'0' * 24} token: AKIA{'Z' * 16}",
            (2, 1, 1),
            "assign:0:31,hex:7:31,assign:32:59,access:39:59",
        ),
        ("password = abcde", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    create_documents_df(spark, [text for text, _, _ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = in_order(
        queries.secret_findings(spark, str(tmp_path)),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == [
        (*counts, sha256(spans.encode()).hexdigest()) for _, counts, spans in cases
    ]


def test_secret_counts_and_digests_match_regex_reference_on_edge_cases(spark, tmp_path):
    # These credential fragments are fake.
    fragments = [
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "\u017fecret",
        "AKIA",
        "ABCD1234" * 2,
        "0af3bc" * 3,
        "0af3bc",
    ]
    rng = Random(1)
    special_chars = "\"' :==\n\t\0é\U0001f600."
    texts = [
        "".join(rng.choices([*fragments, *special_chars], k=length))
        for length in [*range(600), 200_000]
    ]
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }

    def compute_expected(text):
        matches_per_rule = [
            [
                match
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            ]
            for pattern, min_length in rules.values()
        ]
        spans = [
            (kind, *match.span())
            for kind, matches in zip(rules, matches_per_rule)
            for match in matches
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )
        return (
            *map(len, matches_per_rule),
            sha256(serialized_spans.encode()).hexdigest(),
        )

    texts[1::50] = [None] * len(texts[1::50])
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = in_order(
        queries.secret_findings(spark, str(tmp_path)),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == [compute_expected(text or "") for text in texts]


def test_page_extraction_removes_footers_and_keeps_headings(spark, data_dir):
    pages_df = queries.page_main_text(spark, data_dir).join(
        queries.read_table(spark, data_dir, "pages"), "page_id"
    )
    first_word = regexp_extract("html", r"<h1>(\w*)", 1)
    assert (
        fraction_matching(
            pages_df, col("text").startswith(first_word) & ~col("text").contains("©")
        )
        == 1
    )
