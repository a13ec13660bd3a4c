"""Streaming hit-rate metrics for lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from matinee.functions.times import HOUR, period_start, utc_date
from matinee.operators.joins import anti_join_history, lookup_join
from matinee.plans.lookup import decode_requests, count_stored_items
from matinee.sources.scratch import materialize
from matinee.streaming.job import TableJob


class LookupHitRate(TableJob):
    """Count requests, requests that return recommendations, and movies returned per hour.

    A retry has the same timestamp as the original request, so deduplication reads only that day's partition.
    """

    _COUNTS = ("n_requests", "n_found", "n_items")

    def __init__(self, spark: SparkSession, folder: str, store: DataFrame):
        super().__init__(spark, folder)
        self._store = store
        self._seen = self.table(
            "seen",
            "request_id bigint, requested_at timestamp",
            utc_date("requested_at"),
        )
        schema = (
            "hour_start timestamp, n_requests bigint, n_found bigint, n_items bigint"
        )
        self._hours = self.summary_table("hours", schema, self._combine)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = materialize(decode_requests(batch_df))
        seen_requests = self._seen.read(self._seen.partitions_of(requests))
        new_requests = materialize(
            anti_join_history(requests, seen_requests, "request_id")
        )
        requested_recs = lookup_join(
            self._store,
            new_requests.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        increments = lookup_join(
            new_requests, count_stored_items(requested_recs), "user_id", "left"
        ).select(
            period_start("requested_at", HOUR).alias("hour_start"),
            lit(1).alias("n_requests"),
            col("n_items").isNotNull().cast("int").alias("n_found"),
            coalesce("n_items", lit(0)).alias("n_items"),
        )
        # Write the hourly counts first: once the requests are stored, a replay would drop them as duplicates.
        self._hours.add(increments, batch_id)
        self._seen.append(new_requests, batch_id)

    def result(self) -> DataFrame:
        return self._hours.totals().withColumn(
            "hit_rate", col("n_found") / col("n_requests")
        )

    def _combine(self, hourly_counts: DataFrame) -> DataFrame:
        return hourly_counts.groupBy("hour_start").agg(
            *[F.sum(c).alias(c) for c in self._COUNTS]
        )
