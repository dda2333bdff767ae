"""Tests for batch splitting, caching and column passthrough. The malformed text is synthetic."""

import pyarrow as pa
from pyspark.sql.functions import col, lit

from tickertone.llm import runtime
from tickertone.llm.runtime import (
    BoundedCache,
    add_columns,
    as_strings,
    pack_extra_columns,
)


def test_splits_batches_by_size_on_row_boundaries(monkeypatch):
    monkeypatch.setattr(runtime, "BATCH_BYTES", 10)
    batch = pa.record_batch({"text": ["abcd", None, "abcd", "x" * 50, "a", "b"]})
    assert [chunk.num_rows for chunk in runtime._split_batches(iter([batch]))] == [
        3,
        1,
        2,
    ]


def test_cache_respects_size_limit_and_retains_oldest_entries():
    cache = BoundedCache(str.upper, limit_bytes=10_000)
    assert all(cache[f"word{i}"] == f"WORD{i}" for i in range(1000))
    assert len(cache) < 60 and "word0" in cache


def test_passes_through_columns_of_any_name_and_type(spark):
    extra_columns = [
        "map('k', array(1)) AS `a.b`",
        "current_timestamp() AS c1",
        "NULL AS twin",
        "1.5 AS twin",
        "id AS rest",
    ]
    docs_df = spark.range(1).selectExpr(
        "id AS DOC_ID",
        "CAST(X'61FF' AS STRING) AS text",
        *extra_columns,
        "'old' AS Size",
    )
    docs_df = docs_df.withColumn("c1", lit("2025-03-09 12:00:00").cast("timestamp"))

    def compute_lengths(texts):
        return [[len(text) for text in as_strings(texts)]]

    packed_df, restore = pack_extra_columns(docs_df)
    restored_df = restore(
        add_columns(packed_df, ["text"], compute_lengths, "size int"), size=col("size")
    )
    for result_df in (
        add_columns(docs_df, ["text"], compute_lengths, "size int"),
        restored_df,
    ):
        assert result_df.dtypes[:-1] == docs_df.dtypes[:-1]
        assert tuple(result_df.drop("text").first()) == (
            *docs_df.drop("text").first()[:-1],
            2,
        )
