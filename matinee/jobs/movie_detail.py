"""Jobs that convert catalog files into the movie detail dataset used by the action jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from matinee.jobs.running import validate_output_paths, running
from matinee.plans.movies import MOVIE_COLUMNS, decode_movie_json, decode_movies
from matinee.sources.files import read_lines, write_json_lines, write_lines
from matinee.sources.scratch import materialize


def build_movie_detail(
    spark: SparkSession, job_name: str, input_path: str, output_path: str
) -> None:
    """Parse the delimited catalog and write movie details as JSON Lines.

    Each non-blank line produces one row. The job needs no shuffle, and a rerun overwrites the output.
    """
    validate_output_paths(spark, [output_path], [input_path])
    with running(spark, job_name):
        write_json_lines(decode_movies(read_lines(spark, input_path)), output_path)


def import_movie_json(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    output_path: str,
    quarantine_path: str,
) -> None:
    """Convert external JSON Lines files to the movie detail schema and quarantine corrupt records."""
    validate_output_paths(spark, [output_path, quarantine_path], [input_path])
    with running(spark, job_name):
        decoded = decode_movie_json(read_lines(spark, input_path))
        decoded = materialize(
            decoded.withColumn("line", when(col("corrupt"), col("line")))
        )
        write_lines(decoded.filter("corrupt"), quarantine_path)
        write_json_lines(
            decoded.filter(~col("corrupt")).select(*MOVIE_COLUMNS), output_path
        )
