"""Bucketed tables with set semantics: all columns form the composite key."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, pmod, when, xxhash64

from matinee.operators.joins import anti_join_history, lookup_join
from matinee.operators.sets import SUBPARTITION_COLUMN, subpartition_by_owner
from matinee.settings import get_store_bucket_count
from matinee.sources.scratch import (
    fits_broadcast,
    is_empty,
    is_materialized,
    materialize,
    size_of,
    filter_materialized,
)
from matinee.sources.tables import PAIR_SCHEMA
from matinee.sources.versioned import VersionedTable

INSERT = "insert"
DELETE = "delete"

_MIN_ROWS_PER_FILE = 50_000


class BucketedTable(VersionedTable):
    """A versioned table with no duplicate rows and no null values.

    Rows are hash-bucketed on the `bucket_by` column, so small changes and lookups touch only a few
    buckets. A bucket skewed by a hot key is split across multiple files and tasks.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket_by: str):
        super().__init__(spark, path, schema)
        if self._latest.number == 0:
            self._latest = self._latest._replace(
                n_buckets=get_store_bucket_count(spark)
            )
        self._bucket_by = bucket_by

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the rows of `df` hash to."""
        return self.read(self.partitions_of(df) if self.version else [])

    def upsert(self, df: DataFrame, are_distinct: bool = False) -> DataFrame:
        """Insert and return the rows not already in the table. For a small batch, `missing` reads less data.

        Set `are_distinct` if the input is already deduplicated, to avoid a full shuffle.
        """
        return self.append(
            self._as_keys(df, are_distinct).join(
                self.read(), self.schema.names, "left_anti"
            )
        )

    def extend(self, df: DataFrame, are_distinct: bool = False) -> DataFrame:
        """Upsert a batch of any size, reading only its buckets. For a small batch, a semi join prefilters them."""
        keys = self.schema.names
        df = materialize(df.select(*keys).dropna())
        if are_distinct and self.version == 0:
            return self.append(df)
        existing_df = self.near(df)
        if fits_broadcast(df):
            existing_df = lookup_join(existing_df, df, keys, "left_semi")
        return self.append(
            materialize(
                self._compared(existing_df, df).filter(col("change_type") == INSERT)
            )
        )

    def missing(
        self, df: DataFrame, are_distinct: bool = False, owners: DataFrame | None = None
    ) -> DataFrame:
        """Materialize and return the distinct rows of `df` that are not in the table.

        `owners` is an optional smaller DataFrame containing every `bucket_by` value in `df`. If given,
        it is scanned instead of `df` to determine which buckets to read.
        """
        df = materialize(self._as_keys(df, are_distinct))
        if self.version == 0 or is_empty(df):
            return df
        return materialize(
            anti_join_history(
                df, self.near(df if owners is None else owners), self.schema.names
            )
        )

    def sync(self, df: DataFrame) -> DataFrame:
        """Atomically update the table to match `df` and return the inserts and deletes."""
        is_insert, is_delete = (
            col("change_type") == change_type for change_type in (INSERT, DELETE)
        )
        metrics = Observation()
        changes_df = materialize(
            self._compared(self.read(), df).observe(
                metrics, count_if(is_insert).alias("n_inserts")
            )
        )
        self.change(
            filter_materialized(changes_df, is_insert, metrics.get["n_inserts"]),
            changes_df.filter(is_delete),
        )
        return changes_df

    def change(self, inserts: DataFrame, deletes: DataFrame) -> None:
        """Atomically insert new rows and apply deletes. Only buckets with deletes are rewritten."""
        affected_keys_df = materialize(deletes.select(self._bucket_by).distinct())
        if is_empty(affected_keys_df):
            self.append(inserts)
        else:
            affected_buckets = self.partitions_of(affected_keys_df)
            self.overwrite(
                self._without(self.read(affected_buckets), deletes, affected_keys_df),
                affected_buckets,
                adding=inserts,
            )

    def changes_between(
        self, from_version: int, to_version: int, buckets: Collection[str] | None = None
    ) -> DataFrame:
        """Return the inserts and deletes between two versions as a plain file scan.

        Covers the given `buckets`, or all buckets by default. Directories shared by both versions are
        skipped, and rows known to be new are neither compared nor copied.
        """
        old_df, new_df, added_df = self.rewritten_between(
            from_version, to_version, buckets
        )
        inserts = added_df.withColumn("change_type", lit(INSERT))
        return (
            materialize(_diff_rows(old_df, new_df)).unionByName(inserts)
            if old_df.inputFiles()
            else inserts
        )

    def _compared(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Diff the existing rows against the incoming rows in one shuffle. Incoming rows may contain duplicates."""
        keys, is_new = self.schema.names, col("is_new")
        combined_df = (
            incoming_df.select(*keys, lit(True).alias("is_new"))
            .dropna()
            .union(existing_df.select(*keys, lit(False)))
        )
        return (
            subpartition_by_owner(combined_df, self._bucket_by, keys)
            .groupBy(*keys, SUBPARTITION_COLUMN)
            .agg(bool_or(is_new).alias("is_new"), bool_or(~is_new).alias("is_old"))
            .filter(is_new != col("is_old"))
            .select(*keys, when(is_new, INSERT).otherwise(DELETE).alias("change_type"))
        )

    def _without(
        self, df: DataFrame, deletes: DataFrame, affected_keys_df: DataFrame
    ) -> DataFrame:
        """Return `df` minus `deletes`. If the affected bucket keys can be broadcast, only their rows are shuffled."""
        if not fits_broadcast(affected_keys_df):
            return df.join(deletes, self.schema.names, "left_anti")
        affected_df, unaffected_df = (
            lookup_join(df, affected_keys_df, self._bucket_by, how)
            for how in ("left_semi", "left_anti")
        )
        return unaffected_df.unionByName(
            affected_df.join(deletes, self.schema.names, "left_anti")
        )

    def _partition(self) -> Column | None:
        n_buckets = self._current().n_buckets
        return (
            None
            if n_buckets is None
            else pmod(xxhash64(self._bucket_by), n_buckets).cast("string")
        )

    def _is_bulk(self, df: DataFrame) -> bool:
        if not is_materialized(df):
            return False
        n_full_tasks = size_of(df).n_rows // (
            _MIN_ROWS_PER_FILE * (self._current().n_buckets or 1)
        )
        return n_full_tasks > 0 and n_full_tasks >= df.rdd.getNumPartitions()

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Sorting improves compression and lets point lookups skip nearly all Parquet pages.
        return df.sortWithinPartitions(*df.columns)

    def _as_keys(self, df: DataFrame, are_distinct: bool = False) -> DataFrame:
        keys_df = df.select(*self.schema.names).dropna()
        return keys_df if are_distinct else keys_df.distinct()


def open_recommendation_store(spark: SparkSession, path: str) -> BucketedTable:
    """Open the table of (user_id, item_id) pairs that serves recommendation lookups."""
    return BucketedTable(spark, path, PAIR_SCHEMA, bucket_by="user_id")


def open_existing_store(spark: SparkSession, path: str) -> BucketedTable:
    """Open the store for reading. Fail fast if it is missing, rather than returning 404 for every lookup."""
    store = open_recommendation_store(spark, path)
    if store.version == 0:
        raise FileNotFoundError(f"no recommendation store at {path}")
    return store


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the (user_id, item_id) pairs from an existing store."""
    return open_existing_store(spark, path).read()


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of `old` and `new`, with a `change_type` for each row."""
    return (
        new.withColumn("is_new", lit(True))
        .join(old.withColumn("is_old", lit(True)), new.columns, "full")
        .filter(col("is_new").isNull() | col("is_old").isNull())
        .select(
            *new.columns,
            when(col("is_new"), INSERT).otherwise(DELETE).alias("change_type"),
        )
    )
