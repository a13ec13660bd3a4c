"""Setup, cleanup and path validation shared by all batch jobs."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from matinee.sources.scratch import scratch_scope
from matinee.sources.storage import Folder

log = logging.getLogger(__name__)


@contextmanager
def running(spark: SparkSession, job_name: str) -> Iterator[None]:
    """Set the Spark job description, log the elapsed time, and clean up scratch tables on exit."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(job_name)
    start_time = time.monotonic()
    try:
        with scratch_scope(spark):
            yield
    finally:
        sc.setJobDescription(previous_description)
    log.info("%s finished in %.1f s", job_name, time.monotonic() - start_time)


def validate_output_paths(
    spark: SparkSession, output_paths: Sequence[str], protected_paths: Sequence[str]
) -> None:
    """Refuse output folders whose replacement would destroy an input or another output."""
    folders = [Folder(spark, path) for path in [*output_paths, *protected_paths]]
    for output in folders[: len(output_paths)]:
        for other in folders:
            if other is not output and output.holds(other):
                raise ValueError(f"replacing {output.path} would destroy {other.path}")
