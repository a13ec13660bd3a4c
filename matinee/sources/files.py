"""Readers and writers for directories of text and JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from matinee.sources.storage import Folder
from matinee.sources.tables import FACT_SCHEMA, MOVIE_SCHEMA


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise `FileExistsError` if `path` contains anything but job output."""
    unexpected_files = [
        name
        for name in Folder(df.sparkSession, path).names()
        if not name.startswith("part-")
    ]
    if unexpected_files:
        raise FileExistsError(
            f"will not replace {path}: it holds {unexpected_files[0]}, which is no job's output"
        )
    return df.write.mode("overwrite")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files into a `line` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the `line` column as text files, overwriting `path`."""
    safe_overwrite_writer(lines_df.select("line"), path).text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write `df` as JSON Lines, overwriting `path` so that reruns are idempotent."""
    safe_overwrite_writer(df, path).json(path)


def write_fact_lines(facts_df: DataFrame, path: str) -> None:
    """Overwrite `path` with gzipped JSON Lines. Facts compress well because users, actors and types repeat."""
    safe_overwrite_writer(facts_df, path).json(path, compression="gzip")


def read_movie_detail(spark: SparkSession, path: str) -> DataFrame:
    """Read a movie detail directory. The explicit schema skips schema inference and allows an empty directory."""
    return spark.read.schema(MOVIE_SCHEMA).json(path)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of analytics facts."""
    return spark.read.schema(FACT_SCHEMA).json(path)
