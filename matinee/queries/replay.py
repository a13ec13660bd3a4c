"""Replay archived tables into landing directories for file-based and streaming jobs.

Rows are replayed unchanged. Each replay runs in two batches with a job restart in between,
simulating a backfill that is too large for a single run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from matinee.plans.feeds import union_feeds
from matinee.sources.scratch import scratch_path
from matinee.sources.storage import Folder
from matinee.sources.streams import line_stream, record_stream, request_stream
from matinee.sources.tables import read_table
from matinee.streaming.job import StreamJob

# Maps each streamable table to its arrival time column and stream reader.
_STREAMS = {
    "action_lines": ("file_date", line_stream),
    "lookup_requests": ("requested_at", request_stream),
    "price_records": ("arrived_at", record_stream),
    "trade_records": ("arrived_at", record_stream),
}


class LandingZone:
    """An initially empty landing directory for a table. Raw lines are written as text, other rows as Parquet."""

    def __init__(self, spark: SparkSession, data_dir: str, table: str):
        self._table = table
        self._rows = read_table(spark, data_dir, table)
        self.path = scratch_path(spark, table)
        Folder(spark, self.path).create()

    def land(self, condition: Column | None = None) -> str:
        """Append the rows matching `condition` (all rows by default) and return the directory path."""
        df = self._rows if condition is None else self._rows.filter(condition)
        if "line" in df.columns:
            df.select("line").write.mode("append").text(self.path)
        else:
            df.write.mode("append").parquet(self.path)
        return self.path

    def land_by_day(self) -> str:
        """Append all lines to `file_date=YYYY-MM-DD` partitions and return the directory path."""
        self._rows.write.mode("append").partitionBy("file_date").text(self.path)
        return self.path

    def land_as_json(self, column_mapping: Mapping[str, str]) -> None:
        """Append all records as JSON Lines with string values, naming the fields according to `column_mapping`."""
        records_df = self._rows.withColumn(
            "seq_no", col("seq_no").cast("string")
        ).withColumnsRenamed(column_mapping)
        writer = records_df.write.mode("append").option("timeZone", "UTC")
        writer.json(self.path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        _, reader = _STREAMS[self._table]
        return reader(self._rows.sparkSession, self.path, files_per_batch)

    def halves(self) -> tuple[Column, Column]:
        """Return two filter conditions that split the table at the midpoint of its arrival time range."""
        arrival_col, _ = _STREAMS[self._table]
        arrival_seconds = unix_seconds(col(arrival_col).cast("timestamp"))
        midpoint = (
            self._rows.agg(
                (F.min(arrival_seconds) + F.max(arrival_seconds)) / 2
            ).first()[0]
            or 0
        )
        return arrival_seconds <= midpoint, arrival_seconds > midpoint


def replay(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., StreamJob],
    *tables: str,
    **job_kwargs,
) -> DataFrame:
    """Run a streaming job over one table or the union of the two feeds, and return its result."""
    job_dir = scratch_path(spark, "stream")
    landing_zones = [LandingZone(spark, data_dir, table) for table in tables]
    for condition in landing_zones[0].halves():
        for zone in landing_zones:
            zone.land(condition)
        streams = [zone.stream() for zone in landing_zones]
        job = job_factory(spark, job_dir, **job_kwargs)
        job.drain(streams[0] if len(streams) == 1 else union_feeds(*streams))
    return job.result()
