"""Versioned Parquet tables that can be updated while other jobs read them.

Spark cannot overwrite a Parquet folder it is reading, and an interrupted overwrite loses the data.
Each commit therefore writes to a new folder, then publishes a small numbered manifest listing the
table's folders. Data is never modified in place. A table supports a single writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from matinee.sources.scratch import materialize
from matinee.sources.storage import Folder, TemporaryFolder

_WHOLE_TABLE = ""
# When a partition exceeds this many folders, its newest folders are compacted into one.
_MAX_FOLDERS = 32

# Data folders written by this process, keyed by table path and folder name. It may delete only these.
_owned_folders: dict[str, dict[str, TemporaryFolder]] = {}


class Version(NamedTuple):
    """A table snapshot listing the data folders of each partition, oldest first.

    `added` lists folders known to contain only rows that were not in the previous version.
    """

    number: int
    batch_id: int | None
    folders: dict[str, list[str]]
    n_buckets: int | None = None
    added: Sequence[str] = ()

    def folders_of(self, partitions: Collection[str] | None = None) -> set[str]:
        """Return the data folders of the given partitions (all by default)."""
        names = self.folders if partitions is None else partitions
        return {folder for name in names for folder in self.folders.get(name, [])}


class VersionedTable:
    """A table with atomic commits, so readers never see a partial write.

    With `partition_by`, a low-cardinality, non-null expression, writes rewrite only the affected
    partitions. A write with a `batch_id` is skipped if that batch is already committed, which
    makes micro-batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._versions = Folder(spark, f"{path}/versions")
        self._latest = self._load(_find_latest_version(self._versions))

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits."""
        return self._current().number

    @property
    def last_batch(self) -> int | None:
        """The ID of the last committed batch, if any."""
        return self._current().batch_id

    @property
    def partitions(self) -> list[str]:
        """The names of the non-empty partitions."""
        return list(self._current().folders)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions (all by default). Later commits do not affect it."""
        return self._read(self._current().folders_of(partitions))

    def partitions_changed(self, from_version: int, to_version: int) -> list[str]:
        """Return the sorted names of the partitions whose folders differ between two versions."""
        before = self._load(from_version).folders
        after = self._load(to_version).folders
        return sorted(
            name
            for name in before.keys() | after.keys()
            if before.get(name) != after.get(name)
        )

    def rewritten_between(
        self,
        from_version: int,
        to_version: int,
        partitions: Collection[str] | None = None,
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Diff two versions by folder, returning the rows of removed, rewritten and insert-only (`added`) folders."""
        snapshot = self._load(to_version)
        before = self._load(from_version).folders_of(partitions)
        after = snapshot.folders_of(partitions)
        added = (
            after & set(snapshot.added if to_version == from_version + 1 else ())
            if before - after
            else after - before
        )
        return (
            self._read(before - after),
            self._read(after - before - added),
            self._read(added),
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` belong to."""
        if self._partition() is None:
            return {_WHOLE_TABLE}
        return {row[0] for row in df.select(self._partition()).distinct().collect()}

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append `df` and return the appended rows, read back from storage."""
        snapshot = self._current()
        if _is_batch_committed(snapshot, batch_id):
            return self._read([])
        written_folders = self._write(df)
        if written_folders or batch_id is not None or snapshot.number == 0:
            self._publish(snapshot, snapshot.folders, written_folders, batch_id)
            self._compact()
        return self._read(written_folders.values())

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
        adding: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`.

        `adding` holds extra rows that must be new to the table. They go to separate folders in the same commit.
        """
        snapshot = self._current()
        if not _is_batch_committed(snapshot, batch_id):
            replaced = snapshot.folders if partitions is None else partitions
            retained = {
                name: folders
                for name, folders in snapshot.folders.items()
                if name not in replaced
            }
            self._publish(
                snapshot,
                retained,
                self._write(df),
                batch_id,
                None if adding is None else self._write(adding),
            )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> set[str]:
        """Upsert `df` and return the affected partitions.

        `combine` reduces rows to one per key. It is applied to the new rows, then to their union with the stored rows.
        """
        updates_df = (
            combine(df) if self._partition() is None else materialize(combine(df))
        )
        affected_partitions = self.partitions_of(updates_df)
        self.overwrite(
            combine(self.read(affected_partitions).unionByName(updates_df)),
            affected_partitions,
            batch_id,
        )
        return affected_partitions

    def expire(self, keep_versions: int = 1) -> None:
        """Delete data written by this process that the last `keep_versions` versions do not reference.

        Data left by earlier processes is not deleted; use `list_superseded_folders` to find it.
        """
        owned = _owned_folders.get(self.path, {})
        for name, partition_dir in _find_unreferenced_folders(
            self.spark, self.path, list(owned), keep_versions
        ):
            (owned[name] if partition_dir else owned.pop(name)).remove(partition_dir)

    def _current(self) -> Version:
        while self._versions.has(_version_file_name(self._latest.number + 1)):
            self._latest = self._load(self._latest.number + 1)
        return self._latest

    def _load(self, number: int) -> Version:
        if number == 0:
            return Version(0, None, {})
        return Version(
            **json.loads(self._versions.read_text(_version_file_name(number)))
        )

    def _read(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Stage `df` in a new, uncommitted folder and return the folder of each non-empty partition."""
        target = TemporaryFolder(self.spark, f"{self.path}/data")
        name = target.path.rpartition("/")[2]
        _owned_folders.setdefault(self.path, {})[name] = target
        is_bulk = self._is_bulk(df)
        df = df.select(*self.schema.names).to(self.schema)
        if self._partition() is None:
            observation = Observation()
            observed_df = self._arranged(df).observe(
                observation, count("*").alias("n_rows")
            )
            observed_df.write.mode("append").parquet(target.path)
            return {_WHOLE_TABLE: f"data/{name}"} if observation.get["n_rows"] else {}
        partitioned_df = df.select(self._partition().alias("part"), "*")
        if not is_bulk:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        self._arranged(partitioned_df).write.mode("append").partitionBy("part").parquet(
            target.path
        )
        return {
            unquote(subdir.removeprefix("part=")): f"data/{name}/{subdir}"
            for subdir in target.names()
        }

    def _partition(self) -> Column | None:
        """Return the expression for a row's partition name, or None if the table is unpartitioned."""
        return None if self._partition_by is None else self._partition_by.cast("string")

    def _is_bulk(self, df: DataFrame) -> bool:
        """Return whether each task has enough rows to write a file to every partition without a shuffle."""
        return False

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Hook for sorting rows within each task before writing. A no-op by default."""
        return df

    def _folded(self, df: DataFrame) -> DataFrame:
        """Hook for transforming rows during compaction. A no-op by default."""
        return df

    def _publish(
        self,
        base: Version,
        kept: dict[str, list[str]],
        written_folders: dict[str, str],
        batch_id: int | None,
        added: dict[str, str] | None = None,
    ) -> None:
        folders, added = dict(kept), added or {}
        for name, folder in [*written_folders.items(), *added.items()]:
            folders[name] = [*folders.get(name, []), folder]
        batch_id = base.batch_id if batch_id is None else batch_id
        snapshot = base._replace(
            number=base.number + 1,
            batch_id=batch_id,
            folders=folders,
            added=[*added.values()],
        )
        self._versions.publish(
            _version_file_name(snapshot.number),
            json.dumps(snapshot._asdict(), indent=1),
        )
        self._latest = snapshot

    def _compact(self) -> None:
        """Compact small appends, skipping leading folders that are larger than all newer ones combined."""
        snapshot = self._current()
        retained, to_compact = dict(snapshot.folders), []
        for name, folders in snapshot.folders.items():
            if len(folders) <= _MAX_FOLDERS:
                continue
            sizes = [
                Folder(self.spark, f"{self.path}/{folder}").n_bytes()
                for folder in folders
            ]
            n_retained = 0
            while n_retained < len(folders) - 2 and sizes[n_retained] > sum(
                sizes[n_retained + 1 :]
            ):
                n_retained += 1
            retained[name] = folders[:n_retained]
            to_compact += folders[n_retained:]
        if to_compact:
            self._publish(
                snapshot,
                retained,
                self._write(self._folded(self._read(to_compact))),
                None,
            )


class SummaryTable(VersionedTable):
    """An aggregate table whose update cost depends on the batch size, not on the table's history.

    Each batch appends partial aggregates. Rows with the same key are merged on read, and merged
    permanently during compaction. `combine` reduces rows to one per key, and must return the same
    result regardless of how its input is split into batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Column | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self._combine = combine

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Aggregate `df` and append the partial aggregates."""
        self.append(self._combine(df), batch_id)

    def totals(self) -> DataFrame:
        """Return the merged aggregates, one row per key."""
        return self._combine(self.read())

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._combine(df)


def list_superseded_folders(
    spark: SparkSession, path: str, n_versions: int = 1
) -> list[str]:
    """List the data folders not referenced by the table's last `n_versions` versions, for a retention policy."""
    unreferenced = _find_unreferenced_folders(
        spark, path, Folder(spark, f"{path}/data").names(), n_versions
    )
    return [
        f"{path}/data/{name}/{subdir}" if subdir else f"{path}/data/{name}"
        for name, subdir in unreferenced
    ]


def _find_unreferenced_folders(
    spark: SparkSession, path: str, names: list[str], n_versions: int
) -> list[tuple[str, str | None]]:
    """Return (name, None) for unreferenced folders in `names`, (name, subdir) for the rest's unreferenced partitions."""
    if n_versions < 1:
        raise ValueError(f"at least the current version must be kept, not {n_versions}")
    versions = Folder(spark, f"{path}/versions")
    latest_version = _find_latest_version(versions)
    referenced_subdirs = {}
    for number in range(max(latest_version - n_versions, 0) + 1, latest_version + 1):
        for folder in Version(
            **json.loads(versions.read_text(_version_file_name(number)))
        ).folders_of():
            _, name, *subdir = folder.split("/")
            referenced_subdirs.setdefault(name, set()).update(subdir)
    unreferenced = [(name, None) for name in names if name not in referenced_subdirs]
    for name in filter(referenced_subdirs.get, names):
        subdirs = Folder(spark, f"{path}/data/{name}").names()
        unreferenced += [
            (name, subdir)
            for subdir in subdirs
            if subdir not in referenced_subdirs[name]
        ]
    return unreferenced


def _find_latest_version(versions: Folder) -> int:
    """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
    bound = 1
    while versions.has(_version_file_name(bound)):
        bound *= 2
    return bisect_left(
        range(1, bound),
        True,
        bound // 2,
        key=lambda n: not versions.has(_version_file_name(n)),
    )


def _is_batch_committed(version: Version, batch_id: int | None) -> bool:
    return (
        batch_id is not None
        and version.batch_id is not None
        and batch_id <= version.batch_id
    )


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
