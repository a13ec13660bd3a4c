"""Incrementally load analytics facts from new action files."""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.jobs.running import running
from matinee.jobs.user_actions import parse_and_quarantine_actions, write_facts
from matinee.sources.files import read_lines, read_movie_detail
from matinee.sources.storage import Folder
from matinee.sources.tables import FACT_SCHEMA


class Run(NamedTuple):
    """A run's number and the URIs of the action files it processes."""

    number: int
    files: list[str]


class IncrementalAnalytics:
    """Writes each run's facts to `facts/run_no=N` and a manifest of its input files to `finished/N`.

    Writing the manifest commits the run. An interrupted run has no manifest, so the next run reuses
    its number and overwrites any partial output. Action files must not change after they land.
    """

    def __init__(self, spark: SparkSession, actions_path: str, output_path: str):
        self._spark = spark
        self._actions_path = actions_path
        self._output_path = output_path
        self._facts = Folder(spark, f"{output_path}/facts")
        self._finished = Folder(spark, f"{output_path}/finished")

    def run(self, movies: DataFrame) -> Run:
        """Append facts for all files not yet processed by a committed run."""
        run = self.next_run()
        self.write(run, movies)
        self._finished.publish(f"{run.number:06d}", "\n".join(run.files))
        return run

    def next_run(self) -> Run:
        """Plan the next run. Committed manifests are read on the executors rather than the driver."""
        n_committed = len(self._finished.names())
        files = read_lines(self._spark, self._actions_path).inputFiles()
        if n_committed and files:
            all_files = self._spark.createDataFrame(pa.table({"line": files}))
            files = [
                row.line
                for row in all_files.subtract(
                    read_lines(self._spark, self._finished.path)
                ).collect()
            ]
        return Run(n_committed + 1, sorted(files))

    def write(self, run: Run, movies: DataFrame) -> None:
        """Write a run's facts and quarantined lines without committing the run."""
        if run.files:
            lines = read_lines(self._spark, [_escape_glob(uri) for uri in run.files])
            actions = parse_and_quarantine_actions(
                lines, f"{self._output_path}/quarantine/run_no={run.number}"
            )
            write_facts(actions, movies, f"{self._facts.path}/run_no={run.number}")

    def read(self) -> DataFrame:
        """Return (user_id, actor, movie_type, run_no) rows from committed runs."""
        n_committed = len(self._finished.names())
        self._facts.create()
        facts = self._spark.read.schema(f"{FACT_SCHEMA}, run_no int").json(
            self._facts.path
        )
        return facts.filter(col("run_no") <= n_committed)


def extend_analytics(
    spark: SparkSession,
    job_name: str,
    actions_path: str,
    movie_detail_path: str,
    output_path: str,
) -> None:
    """Append facts for action files not yet processed by a committed run."""
    with running(spark, job_name):
        analytics = IncrementalAnalytics(spark, actions_path, output_path)
        analytics.run(read_movie_detail(spark, movie_detail_path))


def _escape_glob(uri: str) -> str:
    """Decode the URI and escape glob metacharacters, since Spark treats paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
