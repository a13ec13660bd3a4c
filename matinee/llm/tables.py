"""Readers for the archived tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.sources.storage import Folder
from matinee.sources.tables import table_path

_BYTES_PER_TASK = 1 << 18
_SMALL_INPUT_BYTES = 64 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars).

    Small inputs are repartitioned: Spark would read a small file in one task, and text processing is slow.
    """
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    n_bytes = Folder(spark, path).n_bytes()
    n_partitions = min(
        spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK
    )
    if n_bytes <= _SMALL_INPUT_BYTES and len(docs.inputFiles()) < n_partitions:
        return docs.repartition(n_partitions, "doc_id")
    return docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (item_id, text) that must be excluded from training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` of every document labelled as good quality and not labelled as toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )
