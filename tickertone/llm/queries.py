"""Queries that run each operator with its production parameters, given a Spark session and an input directory.

Large outputs are reported as digests, so that runs can be compared without storing full texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tickertone.llm.bpe import encode_texts
from tickertone.llm.extraction import with_main_text
from tickertone.llm.jaccard import with_duplicate_groups
from tickertone.llm.language import train_language_model, with_language
from tickertone.llm.packing import assign_slots, tokenize_and_split
from tickertone.llm.quality import with_quality_verdict, extract_words
from tickertone.llm.secret_scan import (
    PATTERNS,
    TAGGED,
    train_secret_tagger,
    with_secrets,
)
from tickertone.llm.substrings import remove_repeated_passages
from tickertone.llm.toxicity import train_toxicity_model, with_toxicity
from tickertone.operators.scaling import repartition_if_small
from tickertone.sources.tables import Tables

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def _read_documents(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read ``doc_id``, ``text`` and any extra ``columns`` from the documents table for row-wise processing."""
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *columns),
        "doc_id",
    )


def resolve_tokenizer_path(name: str, base_dir: str | None = None) -> str:
    """Return the URI of a tokenizer file in ``base_dir`` (default: TOKENIZER_DIR). Paths without a scheme are local."""
    base_dir = base_dir or os.environ["TOKENIZER_DIR"]
    return (
        f"{base_dir.rstrip('/')}/{name}"
        if "://" in base_dir
        else f"file://{Path(base_dir, name).absolute()}"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's id hashes to ``fold`` out of ``num_folds``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of full matches, and all pattern and tagger spans."""
    docs = _read_documents(spark, data_dir)

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return with_secrets(docs, train_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda secret: secret["kind"] != TAGGED)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_matches(TAGGED),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding site boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).drop("html")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = _read_documents(spark, data_dir, _in_fold(2, 4).alias("held_out"), "lang")
    return with_language(
        docs.drop("lang"), train_language_model(docs.filter(~col("held_out")))
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and ``kept`` flag."""
    return with_quality_verdict(_read_documents(spark, data_dir)).drop(
        "text", "clean_text", "failed_rules"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return encode_texts(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.tiktoken"),
        decode=True,
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = concat_ws(" ", extract_words(col("text")))
    deduplicated = remove_repeated_passages(docs, min_words=50)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by linking pairs with at least 0.85 Jaccard similarity on four-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_duplicate_groups(docs, shingle_words=4, threshold=0.85).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token ids."""
    docs = _read_documents(spark, data_dir)
    pieces = tokenize_and_split(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return assign_slots(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the 20% marked ``held_out`` are excluded from training."""
    held_out = _in_fold(0, 5)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return with_toxicity(docs, model).drop("text")
