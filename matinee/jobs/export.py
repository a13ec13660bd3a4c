"""Export recommendations as globally sorted files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from matinee.jobs.running import validate_output_paths, running
from matinee.plans.actions import USER_ITEM_KEY
from matinee.settings import estimate_task_count
from matinee.sources.files import safe_overwrite_writer
from matinee.sources.keyed import read_store
from matinee.sources.scratch import materialize, size_of
from matinee.sources.tables import PAIR_SCHEMA

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in numeric order.
_MAX_FILES = 100_000


def export_sorted(pairs: DataFrame, path: str) -> None:
    """Write pairs to Parquet, globally sorted by user and item when read in file name order.

    Range partitioning uses both columns, so one user's pairs may span many files. The file count
    scales with the data size so that each partition can be sorted in memory.
    """
    # Range partitioning samples the input in a separate pass, so materialize to avoid computing it twice.
    pairs = materialize(pairs.select(*USER_ITEM_KEY))
    n_files = min(
        estimate_task_count(pairs.sparkSession, size_of(pairs).n_bytes), _MAX_FILES
    )
    partitioned = pairs.repartitionByRange(n_files, *USER_ITEM_KEY)
    safe_overwrite_writer(
        partitioned.sortWithinPartitions(*USER_ITEM_KEY), path
    ).parquet(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported pairs and add a global `row_no` in file name order.

    Only the file list is sorted and broadcast, and an export has at most 100,000 files.
    """
    pairs = spark.read.schema(PAIR_SCHEMA).parquet(path)
    indexed_pairs = pairs.select(
        *USER_ITEM_KEY, "_metadata.file_name", "_metadata.row_index"
    )
    row_offset = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    file_offsets = (
        indexed_pairs.groupBy("file_name")
        .count()
        .select("file_name", row_offset.alias("n_before"))
    )
    row_no = col("n_before") + col("row_index") + 1
    return indexed_pairs.join(broadcast(file_offsets), "file_name").select(
        *USER_ITEM_KEY, row_no.alias("row_no")
    )


def export_store(
    spark: SparkSession, job_name: str, store_path: str, output_path: str
) -> None:
    """Export the store as globally sorted Parquet files, overwriting any previous export."""
    validate_output_paths(spark, [output_path], [store_path])
    with running(spark, job_name):
        export_sorted(read_store(spark, store_path), output_path)
