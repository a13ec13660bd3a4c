"""Materialize intermediate results as tables in the cluster's checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and replaces
the planner's size estimates with a measured size that broadcast decisions can rely on.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from matinee.functions.evaluation import quoted
from matinee.settings import get_broadcast_threshold
from matinee.sources.storage import TemporaryFolder

_VALUE_OVERHEAD = 16
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Size(NamedTuple):
    """A table's row count and estimated in-memory size in bytes."""

    n_rows: int
    n_bytes: int


class _MaterializedTable(NamedTuple):
    size: Size
    folder: TemporaryFolder


_tables: WeakKeyDictionary[DataFrame, _MaterializedTable] = WeakKeyDictionary()
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Only a local session may lack one. It is given the machine's temporary folder and left unchanged.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is valid until the enclosing `scratch_scope` or the application ends."""
    return f"{_current_folder(spark).path}/{uuid.uuid4().hex}-{label}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables of a job or micro-batch when the context exits."""
    folder = TemporaryFolder(spark, checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write `rows` to a scratch table and read it back. Already materialized input is reused.

    With `partition_by`, a new table is always written, partitioned by that column, which is moved to the end.
    """
    if rows in _tables and partition_by is None:
        return rows
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, _current_folder(spark).path)
    observation = Observation()
    row_bytes_sql = " + ".join(
        _estimate_bytes_sql(quoted(field.name), field.dataType) for field in rows.schema
    )
    observed_df = rows.observe(
        observation,
        F.expr("count(*) AS n_rows"),
        F.expr(f"sum({row_bytes_sql}) AS n_bytes"),
    )
    writer = observed_df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    with _shuffle_file_cleanup(spark):
        writer.parquet(folder.path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    metrics = observation.get
    _tables[materialized_df] = _MaterializedTable(
        Size(metrics["n_rows"], metrics["n_bytes"] or 0), folder
    )
    return materialized_df


def project(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select or rename columns. If `df` is materialized, the result shares its files and measured size."""
    projected_df = df.select(*columns)
    if df in _tables:
        _tables[projected_df] = _tables[df]
    return projected_df


def filter_materialized(df: DataFrame, condition: Column, n_rows: int) -> DataFrame:
    """Filter a materialized DataFrame and register the result as materialized, with a row count of `n_rows`.

    No data is copied: the result shares the source's files and uses its byte size as an upper bound.
    """
    filtered_df = df.filter(condition)
    source = _tables[df]
    _tables[filtered_df] = _MaterializedTable(
        Size(n_rows, source.size.n_bytes), source.folder
    )
    return filtered_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. They must not be read afterwards."""
    for df in dfs:
        _tables.pop(df).folder.remove()


def is_materialized(rows: DataFrame) -> bool:
    """Return whether `rows` is materialized and therefore has a measured size."""
    return rows in _tables


def size_of(df: DataFrame) -> Size:
    """Return the size of a materialized DataFrame, as measured at write time."""
    return _tables[df].size


def partition_folders(df: DataFrame) -> dict[str, str]:
    """Map each partition value to a folder URI that tasks can open. `df` must be materialized with `partition_by`."""
    folder = _tables[df].folder
    uri = folder.uri
    return {name.partition("=")[2]: f"{uri}/{name}" for name in folder.names()}


def is_empty(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is empty, without triggering a Spark job."""
    return size_of(df).n_rows == 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is materialized and its measured size is within the broadcast threshold."""
    return rows in _tables and size_of(rows).n_bytes <= get_broadcast_threshold(
        rows.sparkSession
    )


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Spark would otherwise retain the files long after the write."""
    previous_value = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_value)


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope.get() or _application_folder(spark)


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, parent)
        _application_folders[key].remove_at_exit()
    return _application_folders[key]


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of `expr` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        size_sql = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        field_sizes = (
            _estimate_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        size_sql = " + ".join(field_sizes)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size_sql = f"{_VALUE_OVERHEAD}L * array_size({expr})"
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({expr}, 0L, (total, x) -> total + {_estimate_bytes_sql('x', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        size_sql = f"octet_length(cast({expr} AS string))"
    else:
        size_sql = "0"
    return f"{_VALUE_OVERHEAD}L + coalesce({size_sql}, 0)"
