"""Streaming jobs that forward feed records without validating their payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, octet_length, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from matinee.functions.times import MINUTE, period_start, utc_date
from matinee.operators.delivery import Receiver, deliver
from matinee.operators.joins import lookup_join
from matinee.sources.scratch import materialize
from matinee.sources.storage import Folder
from matinee.sources.tables import RECORD_SCHEMA
from matinee.streaming.job import TableJob

_DEDUP_KEY = ["partition_key", "payload"]


class Consumer(TableJob):
    """Deliver every record to a receiver in small groups and store the delivered records in a table.

    The receiver runs in executor tasks. A graceful stop finishes the current batch with no
    redelivery. After a failure the table is still written exactly once, but the failed batch is
    redelivered, so the receiver should deduplicate on `seq_no`, as `DeduplicatingReceiver` does.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        receiver: Receiver,
        group_size: int = 100,
    ):
        super().__init__(spark, folder)
        self._receiver = receiver
        self._group_size = group_size
        self._delivered = self.table("delivered", RECORD_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._delivered.append(
            deliver(batch_df, self._receiver, self._group_size), batch_id
        )

    def result(self) -> DataFrame:
        return self._delivered.read()


class TailConsumer(TableJob):
    """Consume both feeds from the latest offset, keeping only records that arrive after the first start.

    The offset is captured once. Spark checkpoints it as the end of batch 0 before anything is skipped.
    If the first start was interrupted before that checkpoint, nothing is skipped, to avoid data loss.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "feed string, seq_no bigint, shard_id string, arrived_at timestamp, payload string"
        self._delivered = self.table("delivered", schema)
        self._n_skipped_batches = 0

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        markers = Folder(self.spark, self.folder)
        checkpoint = Folder(self.spark, self.checkpoint(self.SINK))
        if not markers.has("attached"):
            if not checkpoint.names():
                # Only the once trigger reads the whole backlog in one batch, ignoring source rate limits.
                noop_writer = stream_df.writeStream.foreachBatch(
                    lambda *_: None
                ).trigger(once=True)
                noop_writer.start(checkpointLocation=checkpoint.path).awaitTermination()
            markers.publish("attached", "1" if checkpoint.has("offsets/0") else "0")
        self._n_skipped_batches = int(markers.read_text("attached") or 0)
        return super().start(stream_df, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self._n_skipped_batches:
            self._delivered.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._delivered.read()


class DeduplicateRecords(TableJob):
    """Deduplicate records by producer and payload, keeping the first and counting the occurrences.

    Duplicates can arrive arbitrarily far apart, but identical payloads contain the same date, so
    partitioning by that date co-locates them and each batch scans only a few partitions. No partition
    is rewritten: duplicates of records from earlier batches are appended to a small separate table.
    """

    _SCHEMA = "seq_no bigint, partition_key string, payload string, arrived_at timestamp, n_copies bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        payload_date = regexp_extract(
            "payload", r"[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
        ).try_cast("date")
        self._records = self.table(
            "records", self._SCHEMA, coalesce(payload_date.cast("string"), lit("none"))
        )
        self._resends = self.table("resends", self._SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(
            _merge_duplicates(batch_df.withColumn("n_copies", lit(1)))
        )
        stored_df = self._records.read(self._records.partitions_of(records_df))
        existing_keys_df = materialize(
            lookup_join(
                stored_df.select(*_DEDUP_KEY), records_df, _DEDUP_KEY, "left_semi"
            )
        )
        # Commit the resends first: once the records are stored, a replay would treat them all as duplicates.
        self._resends.append(
            lookup_join(records_df, existing_keys_df, _DEDUP_KEY, "left_semi"), batch_id
        )
        self._records.append(
            lookup_join(records_df, existing_keys_df, _DEDUP_KEY, "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        records_df = self._records.read()
        resends_df = _merge_duplicates(self._resends.read())
        merged_df = _merge_duplicates(
            records_df.join(resends_df, _DEDUP_KEY, "left_semi").unionByName(resends_df)
        )
        return (
            records_df.join(resends_df, _DEDUP_KEY, "left_anti")
            .unionByName(merged_df)
            .select(*records_df.columns)
        )


class ShardLoad(TableJob):
    """Count records and bytes per shard per minute for both feeds.

    A producer with a constant partition key creates a hot shard; this exposes it before it reaches capacity.
    No records are dropped as late, however far one feed lags behind the other.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "feed string, shard_id string, window_start timestamp, n_records bigint, n_bytes bigint"
        self._minutes = self.summary_table(
            "minutes", schema, self._combine, utc_date("window_start")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        metric_columns = {
            "window_start": period_start("arrived_at", MINUTE),
            "n_records": lit(1),
            "n_bytes": octet_length("partition_key") + octet_length("payload"),
        }
        self._minutes.add(batch_df.withColumns(metric_columns), batch_id)

    def result(self) -> DataFrame:
        return self._minutes.totals()

    @staticmethod
    def _combine(metrics_df: DataFrame) -> DataFrame:
        by_minute = metrics_df.groupBy("feed", "shard_id", "window_start")
        return by_minute.agg(
            *[F.sum(name).alias(name) for name in ("n_records", "n_bytes")]
        )


def _merge_duplicates(records_df: DataFrame) -> DataFrame:
    return records_df.groupBy(*_DEDUP_KEY).agg(
        F.min("seq_no").alias("seq_no"),
        min_by("arrived_at", "seq_no").alias("arrived_at"),
        F.sum("n_copies").alias("n_copies"),
    )
