"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input data directory. All but the
last preserve the document columns, including any extra columns. Every stage handles nulls in any column,
duplicate rows and empty input, which produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tickertone.llm.jaccard import drop_near_duplicates
from tickertone.llm.language import train_language_model, with_language
from tickertone.llm.packing import assign_slots, tokenize_and_split
from tickertone.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    read_table,
    resolve_tokenizer_path,
)
from tickertone.llm.runtime import pack_extra_columns
from tickertone.llm.secret_scan import mask_secrets, train_secret_tagger
from tickertone.llm.substrings import remove_repeated_passages
from tickertone.scratch import releasing_staged, scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are rejected by every language model trained on ``lang``.

    ``lang`` is nullable. If it is all null, only texts without letters are dropped. Duplicates get the same result.
    """
    packed_df, restore_columns = pack_extra_columns(docs)
    return restore_columns(
        with_language(packed_df, train_language_model(docs)).filter(~col("rejected"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Exact duplicate rows are also deduplicated. Null and empty texts are never grouped and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts are kept. Duplicates get the same result.
    """
    packed_df, restore_columns = pack_extra_columns(docs)
    deduplicated_df = remove_repeated_passages(packed_df, min_words=50)
    all_words_removed = (col("n_removed") == col("n_words")) & (col("n_words") > 0)
    return restore_columns(
        deduplicated_df.filter(~all_words_removed), n_chars=length("text").cast("long")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each text and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    packed_df, restore_columns = pack_extra_columns(docs)
    return restore_columns(
        mask_secrets(packed_df, train_secret_tagger(packed_df)),
        n_chars=length("text").cast("long"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each text into chunks of token ``ids`` and assign them to sequence slots. Null is treated as empty."""
    chunks_df = tokenize_and_split(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return assign_slots(
        chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared scratch storage as Parquet and read back. Its staging tables are removed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with releasing_staged(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
