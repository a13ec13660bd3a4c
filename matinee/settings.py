"""Tuning settings read from the Spark configuration. They affect query plans but never results."""

from __future__ import annotations

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.matinee.broadcastBytes"
LARGE_GROUP_SIZE = "spark.matinee.largeGroupSize"
STORE_BUCKETS = "spark.matinee.storeBuckets"

_TASK_BYTES = 64 << 20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured, uncompressed size in bytes for the broadcast side of a join.

    Returns -1 (no broadcasting) if Spark's automatic broadcast joins are disabled in the session.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_large_group_threshold(spark: SparkSession) -> int:
    """Return the size above which a group (e.g. a genre, cast or crawler history) is not expanded into pairs."""
    return int(spark.conf.get(LARGE_GROUP_SIZE, "256"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the number of tasks needed to sort or group `n_bytes` of uncompressed data without spilling."""
    return max(get_shuffle_partitions(spark), n_bytes // _TASK_BYTES)


def get_store_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a new bucketed table. The count is fixed once the table is created."""
    return int(
        spark.conf.get(STORE_BUCKETS, None)
        or max(8, get_shuffle_partitions(spark) // 8)
    )
