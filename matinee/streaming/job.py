"""Base classes for streaming jobs with an output folder, checkpointing and exactly-once results."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Event, Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matinee.sources.scratch import scratch_scope
from matinee.sources.versioned import SummaryTable, VersionedTable

_POLL_SECONDS = 0.02
# Table versions to retain, so that active readers can finish before their files are deleted.
_RETAINED_VERSIONS = 16


class StopRequested(Exception):
    """Raised to reject a micro-batch, unprocessed, when Spark starts it after a stop request."""


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and output in `folder` and resumes from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._is_stopping = Event()
        self._in_batch = Lock()

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by sink name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval `every` (e.g. '1 minute'), or `availableNow` by default."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return [
            writer.trigger(**trigger).start(checkpointLocation=self.checkpoint(name))
            for name, writer in self.writers(stream).items()
        ]

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Start the job and block until it terminates or is stopped by `request_stop`."""
        queries = self.start(stream, every)
        try:
            while not self._is_stopping.wait(_POLL_SECONDS):
                if all([query.awaitTermination(0.001) for query in queries]):
                    break
        except StreamingQueryException as error:
            if StopRequested.__name__ not in str(error):
                raise
        finally:
            self._is_stopping.set()
            self._await_batch()
            for query in queries:
                query.stop()
            self._is_stopping.clear()

    def drain(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.run(stream)

    def request_stop(self) -> None:
        """Signal `run` to return, from any thread. A running batch with external side effects finishes first."""
        self._is_stopping.set()

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named sink."""
        return f"{self.folder}/checkpoints/{name}"

    def file_sink(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a Parquet writer that appends to `<folder>/<name>`. Spark's commit log makes it exactly-once."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def _await_batch(self) -> None:
        with self._in_batch:
            return


class TableJob(StreamJob):
    """A streaming job that incrementally updates tables from each micro-batch.

    A watermark would drop late records, and a state store without one grows unbounded, so state is
    stored in tables, mostly partitioned by day. Writes are append-only and proportional to the
    batch size. The job periodically deletes files that compaction has replaced.
    """

    SINK = "tables"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables: list[VersionedTable] = []
        self._is_stepping = False
        self._failure: Exception | None = None

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, so a retry after any interruption completes the work."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {self.SINK: stream.writeStream.foreachBatch(self._take)}

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        self._failure = None
        super().run(stream, every)
        if self._failure is not None:
            raise self._failure

    def step(self, stream: DataFrame) -> None:
        """Process one micro-batch and stop, leaving the remaining data for the next run."""
        self._is_stepping = True
        try:
            self.run(stream)
        finally:
            self._is_stepping = False

    def table(
        self, name: str, schema: str, partition_by: Column | None = None
    ) -> VersionedTable:
        """Register and return a versioned table at `<folder>/<name>`."""
        self.tables.append(
            VersionedTable(self.spark, f"{self.folder}/{name}", schema, partition_by)
        )
        return self.tables[-1]

    def summary_table(
        self,
        name: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Column | None = None,
    ) -> SummaryTable:
        """Register and return an incremental aggregate table at `<folder>/<name>`."""
        table = SummaryTable(
            self.spark, f"{self.folder}/{name}", schema, combine, partition_by
        )
        self.tables.append(table)
        return table

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._in_batch:
            if self._is_stopping.is_set():
                raise StopRequested
            try:
                with scratch_scope(self.spark):
                    self.apply(batch_df, batch_id)
            except Exception as error:
                # Save the error: Spark would not report a batch that fails during a graceful stop.
                self._failure = error
                raise
            if (batch_id + 1) % _RETAINED_VERSIONS == 0:
                for table in self.tables:
                    table.expire(_RETAINED_VERSIONS)
            if self._is_stepping:
                self.request_stop()
