"""Helpers for running vectorised code on executors in size-bounded batches and materialising intermediate tables."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tickertone.scratch import scratch_path, stage
from tickertone.sources.files import FileSystem

# Limit the text per batch, since vectorised code needs tens of bytes of memory per input byte.
BATCH_BYTES = 1 << 19

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]

_shipped_app_ids: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_path(spark, package_dir.name)}.zip"
    fs = FileSystem(spark, path)
    fs.create_bytes(path, buffer.getvalue())
    sc.addPyFile(fs.absolute(path))
    _shipped_app_ids.add(sc.applicationId)


def _split_batches(batches: Batches) -> Batches:
    """Split batches at row boundaries after every ``BATCH_BYTES`` of text."""
    for batch in batches:
        sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            (sizes.cumsum() - sizes) // BATCH_BYTES,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts.tolist(), counts.tolist()):
            yield batch.slice(start, count)


def map_batches(
    rows: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition. It must yield columns, as lists or arrays, in schema order."""
    _ship_library(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(_split_batches(batches)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _with_positional_names(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])


def add_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Append the columns ``func`` computes from the Arrow arrays of ``input_cols``, replacing any of the same name."""
    added_schema = StructType.fromDDL(schema)
    added_names = {name.lower() for name in added_schema.names}
    names = [name.lower() for name in rows.columns]
    input_indices = [names.index(name.lower()) for name in input_cols]
    passthrough_indices = [i for i, name in enumerate(names) if name not in added_names]
    fields = [*(rows.schema[i] for i in passthrough_indices), *added_schema]

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield [
                *(batch.column(i) for i in passthrough_indices),
                *func(*(batch.column(i) for i in input_indices)),
            ]

    output_schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    return map_batches(
        _with_positional_names(rows), process_batches, output_schema
    ).toDF(*[field.name for field in fields])


def pack_extra_columns(docs: DataFrame) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Pack all columns except ``doc_id`` and ``text`` into a ``rest`` struct to avoid clashing with temporary columns.

    Also returns a function that restores the original columns and adds or replaces any passed as keyword arguments.
    """
    names = docs.columns
    df = _with_positional_names(docs)
    core_cols = {
        f"c{[name.lower() for name in names].index(required)}": required
        for required in ("doc_id", "text")
    }
    extra_cols = [column for column in df.columns if column not in core_cols]
    rest = struct(*extra_cols) if extra_cols else lit(True)

    def restore_columns(result: DataFrame, **overrides: Column) -> DataFrame:
        original_cols = [
            col(core_cols.get(column, f"rest.{column}")) for column in df.columns
        ]
        output_cols = [
            overrides.pop(name.lower(), column).alias(name)
            for name, column in zip(names, original_cols)
        ]
        return result.select(
            *output_cols, *[column.alias(name) for name, column in overrides.items()]
        )

    return (
        df.select(
            *[col(column).alias(name) for column, name in core_cols.items()],
            rest.alias("rest"),
        ),
        restore_columns,
    )


def keep(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a compressed table in the shared scratch directory and clean up its shuffle files."""
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(rows, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sample_by_hash(
    rows: DataFrame, size: int, key: Column, *columns: Column | str
) -> DataFrame:
    """Return ``columns`` for up to ``size`` rows with the smallest ``key`` hashes. Duplicates count once.

    Rows are pre-filtered by a hash threshold, so the sort scales with the sample size rather than the table size.
    """
    unit_hash = shiftrightunsigned(xxhash64(key), 11) / 2**53
    candidates = (
        rows.where(unit_hash * rows.count() < 4 * size)
        .select(unit_hash.alias("lot"), *columns)
        .distinct()
    )
    return candidates.orderBy(*candidates.columns).limit(size).drop("lot")


def as_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow array to UTF-8 byte strings, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class BoundedCache(dict):
    """A cache of ``compute`` results keyed by argument, limited to roughly ``limit_bytes``.

    When full, it evicts the newest half, since the most frequent words in a corpus are among the first seen.
    """

    def __init__(
        self, compute: Callable[[Any], Any], limit_bytes: int = 96 << 20
    ) -> None:
        super().__init__()
        self._compute = compute
        self._limit = limit_bytes
        self._size = 0

    @staticmethod
    def _entry_bytes(key: Sequence) -> int:
        return 150 + 4 * len(key)

    def __missing__(self, key: Sequence) -> Any:
        if self._size > self._limit:
            while self._size > self._limit // 2:
                self._size -= self._entry_bytes(self.popitem()[0])
        value = self[key] = self._compute(key)
        self._size += self._entry_bytes(key)
        return value
