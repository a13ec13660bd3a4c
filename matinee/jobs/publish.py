"""Replicate the recommendation store to the key-value service that serves live lookups."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from matinee.jobs.running import running
from matinee.operators.delivery import Receiver, deliver
from matinee.plans.actions import USER_ITEM_KEY
from matinee.sources.keyed import BucketedTable, open_existing_store
from matinee.sources.storage import Folder

# monotonically_increasing_id() starts each partition's IDs at a multiple of this value.
_IDS_PER_TASK = 1 << 33


def publish_store(
    spark: SparkSession,
    job_name: str,
    store_path: str,
    progress_path: str,
    receiver: Receiver,
    capacity: float | None = None,
    factor: float = 1.5,
    n_writers: int | None = None,
    group_size: int = 25,
    n_parts: int = 1,
    max_parts: int | None = None,
) -> int:
    """Send the store's changes since the last completed run to a receiver and return the row count.

    The receiver gets (user_id, item_id, change_type) rows in batches of at most `group_size`.
    `n_writers` tasks (one per core by default) share a rate limit of `factor` times the service's
    `capacity` in rows per second. Work is distributed in chunks of pairs rather than by user, so a
    user with many pairs does not skew the load on one writer.

    Progress is checkpointed after each of `n_parts` parts, and `max_parts` limits the parts per run.
    An interrupted run resumes from its first incomplete part before sending any newer changes.
    Inserts and deletes are idempotent, so resending them is safe.
    """
    n_writers = n_writers or spark.sparkContext.defaultParallelism
    rate_limit = capacity and capacity * factor / n_writers
    store = open_existing_store(spark, store_path)
    n_changes = 0
    with running(spark, job_name):
        for changes, markers, marker_name in islice(
            _iter_pending_parts(store, progress_path, n_parts), max_parts
        ):
            n_changes += deliver(
                _distribute_to_writers(changes, n_writers, group_size),
                receiver,
                group_size,
                rate_limit,
            ).count()
            markers.publish(marker_name, job_name)
    return n_changes


def _distribute_to_writers(
    changes: DataFrame, n_writers: int, chunk_size: int
) -> DataFrame:
    """Assign chunks of adjacent rows to writers round-robin.

    Adjacent rows compress well. The input is file-backed, so a retry produces the same assignment.
    """
    chunk_id = floor(monotonically_increasing_id() % _IDS_PER_TASK / chunk_size)
    writer_id = pmod(chunk_id + spark_partition_id(), n_writers).cast("int")
    return (
        changes.withColumn("writer", writer_id)
        .repartitionById(n_writers, "writer")
        .drop("writer")
    )


def _iter_pending_parts(
    store: BucketedTable, progress_path: str, n_parts: int
) -> Iterator[tuple[DataFrame, Folder, str]]:
    """Yield (changes, marker folder, marker name) for each pending part.

    The caller must publish the marker before requesting the next part.
    """
    started_markers, part_markers, sent_markers = (
        Folder(store.spark, f"{progress_path}/{name}")
        for name in ("begun", "parts", "sent")
    )
    if (latest_version := store.version) > _get_latest_version(started_markers):
        started_markers.publish(str(latest_version), "")
    for version in sorted(
        set(started_markers.names()) - set(sent_markers.names()), key=int
    ):
        version_range = _get_latest_version(sent_markers), int(version)
        get_changes = cache(partial(store.changes_between, *version_range))
        for part, (buckets, is_in_part) in enumerate(
            _split_into_parts(store.partitions_changed(*version_range), n_parts),
            start=1,
        ):
            markers, marker_name = (
                (sent_markers, version)
                if part == n_parts
                else (part_markers, f"{version}-{part}-of-{n_parts}-by-bucket")
            )
            if not markers.has(marker_name):
                yield get_changes(buckets).filter(is_in_part), markers, marker_name


def _split_into_parts(
    buckets: list[str], n_parts: int
) -> Iterator[tuple[tuple[str, ...], Column]]:
    """Yield each part's buckets and a predicate that selects its pairs from them.

    Buckets are assigned whole, so no part reads or compares another part's rows. A bucket is split
    across parts only when there are more parts than buckets.
    """
    n_groups = max(min(len(buckets), n_parts), 1)
    for group in range(n_groups):
        n_splits = len(range(group, n_parts, n_groups))
        for split in range(n_splits):
            is_in_part = (
                lit(True)
                if n_splits == 1
                else pmod(xxhash64(*USER_ITEM_KEY), n_splits) == split
            )
            yield tuple(buckets[group::n_groups]), is_in_part


def _get_latest_version(markers: Folder) -> int:
    return max(map(int, markers.names()), default=0)
