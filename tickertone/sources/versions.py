"""Versioned output with manifest-based commits.

A job writes to a new folder such as ``v000007`` and commits by writing its manifest last. Readers use the
highest version that has a manifest. A job that fails midway therefore leaves the previous output readable, and
a job can read the same table it replaces. Files are never overwritten and are only deleted on request. Each
location supports one writer at a time; a writer fails if another has committed in the meantime.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from tickertone.scratch import materialize_with_metrics
from tickertone.sources.files import PARQUET_CODEC, FileSystem

_MANIFEST = "_manifest.json"
_PARTITION_COLUMN = "part_name"

# Partition for rows written without a partition spec.
DEFAULT_PARTITION = "all"

# Folders of at least this size do not benefit from compaction.
TARGET_FOLDER_BYTES = 256 << 20
# Maximum number of small folders an appending job may leave in a partition before compacting them.
MAX_SMALL_FOLDERS = 8
# At this many rows per file, a shuffle to merge files costs more than it saves.
MIN_ROWS_PER_FILE = 20_000

PartitionFolders = dict[str, list[str]]


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the location while this one was working from an older version."""


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    manifest: dict[str, Any] = field(default_factory=dict)

    @property
    def listed_folders(self) -> list[str]:
        """All partition and side table folders referenced by the manifest."""
        side_folders = [
            side_table["folders"]
            for side_table in self.manifest.get("sides", {}).values()
        ]
        return [
            folder
            for folders in [*self.manifest.get("parts", {}).values(), *side_folders]
            for folder in folders
        ]


class VersionedFolder:
    """A location whose content is replaced as a whole. ``current`` is pinned when it is opened."""

    def __init__(
        self, spark: SparkSession, path: str, number: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, self.path)
        self.current = self._latest() if number is None else self._published(number)

    def _numbers(self) -> list[int]:
        names = self.files.names_in(self.path)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name))

    def _folder(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def _published(self, number: int) -> Version | None:
        manifest_path = f"{self._folder(number)}/{_MANIFEST}"
        if not self.files.exists(manifest_path):
            return None
        return Version(
            number,
            self._folder(number),
            json.loads(self.files.read_text(manifest_path)),
        )

    def _latest(self) -> Version | None:
        return next(filter(None, map(self._published, reversed(self._numbers()))), None)

    def holds_other_files(self) -> bool:
        """Return whether the location contains anything besides version folders and hidden files."""
        visible_names = [
            name for name in self.files.names_in(self.path) if name[0] not in "._"
        ]
        return len(visible_names) > len(self._numbers())

    def _resolved(self, folders: list[str]) -> list[str]:
        return [
            self.path + folder[1:] if folder.startswith("./") else folder
            for folder in folders
        ]

    def _replaced(self, keep_versions: int) -> dict[str, list[str]]:
        """Map each expired version folder to its subfolders that retained versions still reference."""
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept")
        numbers = [
            number
            for number in reversed(self._numbers())
            if number <= self.require().number
        ]
        retained = list(
            islice(filter(None, map(self._published, numbers)), keep_versions)
        )
        referenced_paths = self._resolved(
            [folder for version in retained for folder in version.listed_folders]
        )
        expired = map(
            self._folder, sorted({*numbers} - {version.number for version in retained})
        )
        return {
            folder: [path for path in referenced_paths if path.startswith(f"{folder}/")]
            for folder in expired
        }

    def obsolete_folders(self, keep_versions: int = 1) -> list[str]:
        """List the folders of expired versions and abandoned drafts that no retained version references."""
        return [
            folder
            for folder, referenced_paths in self._replaced(keep_versions).items()
            if not referenced_paths
        ]

    def reclaim(self, keep_versions: int = 1) -> None:
        """Delete files written by this process that the latest ``keep_versions`` versions do not reference.

        Files from earlier processes are left in place; :meth:`obsolete_folders` lists them. A version's manifest
        is deleted first, so an interruption never leaves an incomplete version that appears readable.
        """
        for folder, referenced_paths in self._replaced(keep_versions).items():
            self.files.release(folder, referenced_paths)

    def require(self) -> Version:
        """Return the current version, or raise ``FileNotFoundError`` if there is none."""
        if self.current is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return self.current

    @contextmanager
    def publishing(self) -> Iterator[Version]:
        """Yield a draft version to write to, and commit it if the block exits without an error."""
        number = max(self._numbers(), default=0) + 1
        draft = Version(number, self._folder(number))
        self.files.claim(draft.path)
        yield draft
        if self._latest() != self.current:
            raise ConcurrentWriteError(
                f"{self.path} changed while this job was running; run it again"
            )
        self.files.create_text(
            f"{draft.path}/{_MANIFEST}", json.dumps(draft.manifest, indent=1)
        )
        self.current = self._published(number)


@dataclass(frozen=True)
class PartitionSpec:
    """Defines how rows are partitioned, e.g. by month or ticker. ``name`` must yield valid folder names.

    Rows are rebalanced into evenly sized files per partition, unless ``in_order`` is set to preserve their order.
    Partitions listed in ``in_place`` are written by the tasks that hold their rows, without a shuffle.
    """

    name: Column
    in_order: bool = False
    in_place: Collection[str] = ()

    def fitted_to(self, rows: DataFrame) -> PartitionSpec:
        """Return a spec that skips the shuffle for partitions already clustered enough to avoid small files.

        ``rows`` must be deterministic, as it is evaluated once here and twice on write. The name of each
        qualifying partition is collected to the driver.
        """
        task_counts = (
            rows.select(
                self.name.alias(_PARTITION_COLUMN), spark_partition_id().alias("task")
            )
            .groupBy(_PARTITION_COLUMN, "task")
            .count()
        )
        clustered = (
            task_counts.groupBy(_PARTITION_COLUMN)
            .agg(avg("count").alias("rows"))
            .filter(col("rows") >= MIN_ROWS_PER_FILE)
        )
        return replace(
            self, in_place=[row[_PARTITION_COLUMN] for row in clustered.collect()]
        )

    def write(
        self, rows: DataFrame, path: str, file_format: str = "parquet", **options: str
    ) -> None:
        """Write one ``part_name=NAME`` folder per partition."""
        with_partition = rows.withColumn(_PARTITION_COLUMN, self.name)
        if self.in_order:
            indexed = with_partition.withColumn("_place", monotonically_increasing_id())
            output = indexed.sortWithinPartitions(_PARTITION_COLUMN, "_place").drop(
                "_place"
            )
        elif self.in_place:
            skip_shuffle = col(_PARTITION_COLUMN).isin(*self.in_place).eqNullSafe(True)
            output = with_partition.filter(skip_shuffle).union(
                with_partition.filter(~skip_shuffle).hint(
                    "rebalance", _PARTITION_COLUMN
                )
            )
        else:
            output = with_partition.hint("rebalance", _PARTITION_COLUMN)
        output.write.save(path, file_format, partitionBy=_PARTITION_COLUMN, **options)


class VersionedTable(VersionedFolder):
    """A Parquet table whose manifest lists its folders, so that a version writes only what changed.

    Small metadata is committed with the rows as ``notes``; larger auxiliary data goes in side tables.
    """

    @property
    def notes(self) -> dict[str, Any]:
        return self.current.manifest["notes"] if self.current else {}

    @property
    def _parts(self) -> PartitionFolders:
        return self.current.manifest["parts"] if self.current else {}

    @property
    def _sides(self) -> dict[str, dict[str, Any]]:
        return self.current.manifest.get("sides", {}) if self.current else {}

    @property
    def part_names(self) -> list[str]:
        return list(self._parts)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current version's data folders, optionally limited to ``partitions``."""
        names = self._parts if partitions is None else partitions
        return self._resolved(
            [folder for name in names for folder in self._parts.get(name, [])]
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        version_column: str | None = None,
    ) -> DataFrame:
        """Read the table, or only ``partitions``, optionally adding the version that wrote each row."""
        schema = StructType.fromJson(self.require().manifest["schema"])
        rows = self.spark.read.schema(schema).parquet(*self.folders(partitions))
        if version_column is None:
            return rows
        version_number = regexp_extract(
            "_metadata.file_path", r".*/v(\d+)/rows/", 1
        ).try_cast("int")
        return rows.withColumn(version_column, version_number)

    def read_side(self, name: str) -> DataFrame | None:
        """Read a side table, or return None if it does not exist."""
        if side_table := self._sides.get(name):
            return self._open(side_table["schema"], side_table["folders"])
        return None

    def adopt(self, source_path: str, schema: StructType) -> None:
        """Register existing Parquet data as the table's content. The files are never copied or modified."""
        with self.publishing() as draft:
            _update_manifest(
                draft,
                schema,
                {
                    DEFAULT_PARTITION: [
                        FileSystem(self.spark, source_path).absolute(source_path)
                    ]
                },
                {},
                {},
            )

    def replace(
        self,
        rows: DataFrame,
        partition_spec: PartitionSpec | None = None,
        side_builders: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
        kept_sides: Collection[str] = (),
        **notes: Any,
    ) -> None:
        """Replace the table's content with ``rows``, dropping existing side tables not in ``kept_sides``.

        Each function in ``side_builders`` derives a side table from the rows read back after the write.
        """
        with self.publishing() as draft:
            written = self._write(rows, partition_spec, draft)
            retained = {
                name: side_table
                for name, side_table in self._sides.items()
                if name in kept_sides
            }
            schema = rows.schema.jsonValue()
            folders = sum(written.values(), [])
            derived = {
                name: build(self._open(schema, folders))
                for name, build in (side_builders or {}).items()
            }
            _update_manifest(
                draft,
                rows.schema,
                written,
                self._grown(retained, derived, draft),
                notes,
            )

    def append(
        self,
        rows: DataFrame,
        partition_spec: PartitionSpec | None = None,
        side_rows: Mapping[str, DataFrame] | None = None,
        **notes: Any,
    ) -> None:
        """Append ``rows``, merging any new columns into the schema, and append ``side_rows`` to the side tables."""
        with self.publishing() as draft:
            written = self._write(rows, partition_spec, draft)
            updated_partitions = {
                name: self._parts.get(name, []) + folders
                for name, folders in written.items()
            }
            side_tables = self._grown(self._sides, side_rows or {}, draft)
            _update_manifest(
                draft,
                self._widened(rows.schema),
                self._parts | updated_partitions,
                side_tables,
                notes,
            )

    def replace_parts(
        self,
        rows: DataFrame,
        partition_spec: PartitionSpec,
        partitions_to_clear: Collection[str] = (),
        **notes: Any,
    ) -> None:
        """Clear ``partitions_to_clear`` and overwrite the partitions present in ``rows``; others keep their files."""
        retained = {
            name: self._parts[name]
            for name in self._parts.keys() - set(partitions_to_clear)
        }
        with self.publishing() as draft:
            _update_manifest(
                draft,
                self._widened(rows.schema),
                retained | self._write(rows, partition_spec, draft),
                self._sides,
                notes,
            )

    def compact(self, max_small_folders: int = 1) -> list[str]:
        """Compact partitions and side tables that exceed ``max_small_folders``, and return their names.

        Rows and notes are unchanged. Folders that have reached the target size and files registered by
        :meth:`adopt` are not rewritten. No version is committed if there is nothing to compact.
        """

        def find_folders_to_compact(folders: list[str]) -> list[str]:
            candidates = [folder for folder in folders if folder.startswith("./")]
            if len(candidates) > max_small_folders:
                candidates = [
                    folder
                    for folder in candidates
                    if self.files.usage(self.path + folder[1:]).bytes
                    < TARGET_FOLDER_BYTES
                ]
            return candidates if len(candidates) > max_small_folders else []

        def replace_folders(
            folders: list[str], old: list[str], new: list[str]
        ) -> list[str]:
            return [folder for folder in folders if folder not in old] + new

        partitions, side_tables = dict(self._parts), dict(self._sides)
        partitions_to_compact = {
            name: candidates
            for name, folders in partitions.items()
            if (candidates := find_folders_to_compact(folders))
        }
        sides_to_compact = {
            name: candidates
            for name, side_table in side_tables.items()
            if (candidates := find_folders_to_compact(side_table["folders"]))
        }
        if not partitions_to_compact and not sides_to_compact:
            return []
        with self.publishing() as draft:
            rows = self._open(
                self.require().manifest["schema"],
                sum(partitions_to_compact.values(), []),
            )
            written = (
                self._write(rows, PartitionSpec(_partition_from_file_path()), draft)
                if partitions_to_compact
                else {}
            )
            partitions |= {
                name: replace_folders(partitions[name], old, written.get(name, []))
                for name, old in partitions_to_compact.items()
            }
            for name, old in sides_to_compact.items():
                new = self._write(
                    self._open(side_tables[name]["schema"], old).hint("rebalance"),
                    None,
                    draft,
                    name,
                )
                side_tables[name] = side_tables[name] | {
                    "folders": replace_folders(
                        side_tables[name]["folders"], old, new[DEFAULT_PARTITION]
                    )
                }
            _update_manifest(draft, rows.schema, partitions, side_tables, self.notes)
        return [*partitions_to_compact, *sides_to_compact]

    def upsert(
        self,
        changes: DataFrame,
        partition_spec: PartitionSpec,
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``changes``.

        The affected partition names are recorded in the notes under ``touched``.
        """
        changes, metrics = materialize_with_metrics(
            changes, parts=collect_set(partition_spec.name)
        )
        affected_partitions = sorted(metrics["parts"])
        rows = (
            self.read(affected_partitions).select(*changes.columns).union(changes)
            if self.current
            else changes
        )
        self.replace_parts(
            merge_fn(rows),
            partition_spec,
            affected_partitions,
            touched=affected_partitions,
            **notes,
        )

    def _widened(self, schema: StructType) -> StructType:
        current_schema = (
            StructType.fromJson(self.current.manifest["schema"])
            if self.current
            else StructType()
        )
        return StructType(
            current_schema.fields
            + [column for column in schema if column.name not in current_schema.names]
        )

    def _open(self, schema: dict[str, Any], folders: list[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            *self._resolved(folders)
        )

    def _write(
        self,
        rows: DataFrame,
        partition_spec: PartitionSpec | None,
        draft: Version,
        table_name: str = "rows",
    ) -> PartitionFolders:
        """Write ``rows`` and return each partition's folders as relative paths, so the table can be moved."""
        folder = f"{draft.path}/{table_name}"
        relative_path = "." + folder.removeprefix(self.path)
        if partition_spec is None:
            rows.write.parquet(folder, compression=PARQUET_CODEC)
            return {DEFAULT_PARTITION: [relative_path]}
        partition_spec.write(rows, folder, compression=PARQUET_CODEC)
        names = [
            name
            for name in self.files.names_in(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{relative_path}/{name}"]
            for name in names
        }

    def _grown(
        self,
        side_tables: dict[str, Any],
        side_rows: Mapping[str, DataFrame],
        draft: Version,
    ) -> dict[str, Any]:
        """Append ``side_rows`` to the side tables and return the updated manifest entries."""
        updated = dict(side_tables)
        for name, rows in side_rows.items():
            folders = (
                side_tables.get(name, {}).get("folders", [])
                + self._write(rows, None, draft, name)[DEFAULT_PARTITION]
            )
            updated[name] = {"schema": rows.schema.jsonValue(), "folders": folders}
        return updated


def _partition_from_file_path() -> Column:
    name = regexp_extract(
        "_metadata.file_path", rf"/{_PARTITION_COLUMN}=([^/]+)/[^/]+\z", 1
    )
    return when(name == "", DEFAULT_PARTITION).otherwise(name)


def _update_manifest(
    draft: Version,
    schema: StructType,
    partitions: PartitionFolders,
    side_tables: dict[str, Any],
    notes: dict[str, Any],
) -> None:
    draft.manifest.update(
        schema=schema.jsonValue(),
        parts=dict(sorted(partitions.items())),
        sides=side_tables,
        notes=notes,
    )
