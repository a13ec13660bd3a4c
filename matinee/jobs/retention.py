"""Helpers for cleaning up old table versions. Jobs only delete data they wrote in the same run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from matinee.sources.versioned import list_superseded_folders


def list_superseded(
    spark: SparkSession, table_path: str, keep_versions: int = 10
) -> None:
    """Print the data folders not referenced by a table's latest versions. Run only between writes."""
    for folder in list_superseded_folders(spark, table_path, keep_versions):
        print(folder)
