"""Tests for publishing table versions and opening news stores."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tests.builders import (
    LEGACY_STORE_SCHEMA,
    column,
    create_df,
    make_store_row,
    write_parquet_file,
)
from tests.comparing import assert_same_rows
from tickertone.sources.store import (
    NewsStore,
    StoreNotFoundError,
    adopt_store,
    read_store,
)
from tickertone.sources.versions import (
    ConcurrentWriteError,
    PartitionSpec,
    VersionedTable,
)

SCHEMA = "name string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.replace(
        create_df(spark, SCHEMA, [("a", 1), ("b", 2)]),
        PartitionSpec(col("name")),
        step=1,
    )
    return table


def test_self_overwrite_preserves_earlier_versions(spark, table):
    table.replace(table.read().withColumn("amount", col("amount") * 10))
    assert_same_rows(VersionedTable(spark, table.path).read(), [("a", 10), ("b", 20)])
    assert_same_rows(
        VersionedTable(spark, table.path, number=1).read(), [("a", 1), ("b", 2)]
    )


def test_append_supports_schema_evolution(spark, table):
    table.append(create_df(spark, "note string, name string", [("new", "c")]))
    assert_same_rows(table.read(), [("a", 1, None), ("b", 2, None), ("c", None, "new")])


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn(
                "amount", raise_error(lit("broken")).cast("bigint")
            ),
            step=2,
        )
    reopened = VersionedTable(spark, table.path)
    assert reopened.notes == {"step": 1}
    reopened.append(create_df(spark, SCHEMA, [("c", 3)]))
    assert_same_rows(reopened.read(), [("a", 1), ("b", 2), ("c", 3)])


def test_stale_writer_raises_concurrent_write_error(spark, table):
    stale_writer = VersionedTable(spark, table.path)
    table.append(create_df(spark, SCHEMA, [("c", 3)]))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(create_df(spark, SCHEMA, [("d", 4)]))
    assert sorted(column(VersionedTable(spark, table.path).read(), "name")) == [
        "a",
        "b",
        "c",
    ]


def test_upsert_rewrites_only_affected_partitions_and_can_empty_one(spark, table):
    def sum_and_drop_zeros(df):
        return (
            df.groupBy("name")
            .agg(F.sum("amount").alias("amount"))
            .filter("amount <> 0")
        )

    table.upsert(
        create_df(spark, SCHEMA, [("b", -2), ("c", 5)]),
        PartitionSpec(col("name")),
        sum_and_drop_zeros,
    )
    assert_same_rows(table.read(version_column="version"), [("a", 1, 1), ("c", 5, 2)])


def test_version_is_obsolete_once_all_its_partitions_are_replaced(spark, table):
    first_version_path = table.current.path
    table.replace_parts(
        create_df(spark, SCHEMA, [("a", 5)]), PartitionSpec(col("name"))
    )
    assert table.obsolete_folders() == []
    table.replace_parts(
        create_df(spark, SCHEMA, [("b", 6)]), PartitionSpec(col("name"))
    )
    assert table.obsolete_folders() == [first_version_path]


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    copied_table = VersionedTable(
        spark, str(shutil.copytree(table.path, tmp_path / "copy"))
    )
    assert all(
        folder.startswith(copied_table.path) for folder in copied_table.folders()
    )
    assert_same_rows(copied_table.read(), table.read())


def test_missing_store_raises_if_required_and_is_empty_otherwise(spark, tmp_path):
    with pytest.raises(StoreNotFoundError):
        read_store(spark, str(tmp_path / "absent"))
    assert read_store(spark, str(tmp_path / "absent"), must_exist=False).isEmpty()


def test_unversioned_files_are_read_and_adopted_without_modification(spark, tmp_path):
    source_path = write_parquet_file(
        tmp_path / "old" / "rows.parquet", LEGACY_STORE_SCHEMA, [make_store_row(1)]
    )
    original_bytes = Path(source_path).read_bytes()
    assert column(read_store(spark, source_path), "ingest_seq") == [1]
    with pytest.raises(FileExistsError):
        NewsStore(spark, str(tmp_path / "old"))

    store = adopt_store(spark, source_path, str(tmp_path / "store")).table
    store.append(create_df(spark, LEGACY_STORE_SCHEMA, [make_store_row(2)]))
    assert sorted(column(read_store(spark, store.path), "ingest_seq")) == [1, 2]
    assert Path(source_path).read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        adopt_store(spark, source_path, store.path)
