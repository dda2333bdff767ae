"""Shared streaming utilities: a file source and exactly-once micro-batch writes.

No stream uses a watermark, because news can arrive arbitrarily late and must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.scratch import releasing_staged, stage
from tickertone.sources.versions import VersionedTable


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Tables record their last committed batch ID to detect replays after a restart."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def notes(self) -> dict[str, Any]:
        return {"stream_id": self.stream_id, "increment": self.number}

    def is_new_to(self, table: VersionedTable) -> bool:
        """Whether the table still lacks this increment. It must not come from another checkpoint."""
        if table.current is None:
            return True
        if table.notes.get("stream_id") != self.stream_id:
            raise RuntimeError(
                f"{table.path} was built under another checkpoint and would count rows twice"
            )
        return table.notes["increment"] < self.number


@dataclass(frozen=True)
class Feed:
    """A landing folder and the checkpoint that tracks which of its files have been read.

    If ``poll_every`` is set, the stream keeps running; otherwise it processes the available files and stops.
    """

    spark: SparkSession
    landing_path: str
    checkpoint_path: str
    file_format: str = "parquet"
    files_per_increment: int | None = None
    poll_every: str | None = None

    def read(self, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup="true", mode="FAILFAST"
        )
        if self.files_per_increment:
            reader = reader.option("maxFilesPerTrigger", self.files_per_increment)
        return reader.load(self.landing_path, self.file_format)

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch of ``stream``."""

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = self.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(MicroBatch(batch_df, stream_id, batch_id))

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint_path
        )
        return writer.trigger(**trigger).foreachBatch(dispatch_batch).start()

    def start_stateful(
        self, stream: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Like :meth:`start`, but run a stateful stream in update mode, emitting only changed rows.

        Each batch is materialized exactly once, even if ``process_batch`` ignores it, as Spark's state store requires.
        This also moves the rows out of the stream's own session, where adaptive query execution is disabled.
        """

        def stage_and_process(batch: MicroBatch) -> None:
            with releasing_staged(self.spark):
                process_batch(replace(batch, rows=stage(batch.rows, self.spark)))

        return self.start(stream, stage_and_process, "update")
