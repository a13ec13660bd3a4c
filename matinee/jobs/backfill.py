"""Backfill analytics facts for late-arriving movies. Actions stay pending until their movie is in the catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, size

from matinee.jobs.running import running
from matinee.operators.joins import catalog_join, lookup_join
from matinee.plans.actions import decode_actions
from matinee.plans.facts import FACT_COLUMNS, select_fact_arrays, explode_facts
from matinee.plans.movies import decode_movies
from matinee.sources.files import write_fact_lines
from matinee.sources.scratch import materialize
from matinee.sources.storage import Folder
from matinee.sources.tables import FACT_SCHEMA, PAIR_SCHEMA
from matinee.sources.versioned import VersionedTable

_LINE_SCHEMA = (
    "item_id string, actors array<string>, movie_type array<string>, usable_from date"
)
_RELEASE_SCHEMA = (
    "item_id string, file_date date, released_on date, n_actions bigint, n_facts bigint"
)


class LateMovieBackfill:
    """Reads `file_date=YYYY-MM-DD` partitions and writes facts to `facts/run_no=N`.

    An action is released on the first date, on or after its arrival, when its movie has a complete
    catalog row. Its facts come from the rows delivered up to that date. A run records its end date
    before starting and commits by saving the pending actions, so an interrupted run is simply retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        actions_path: str,
        catalog_path: str,
        output_path: str,
    ):
        self._spark = spark
        self._actions_path = actions_path
        self._catalog_path = catalog_path
        self._begun = Folder(spark, f"{output_path}/begun")
        self._facts = Folder(spark, f"{output_path}/facts")
        self._lines = VersionedTable(spark, f"{output_path}/usable_lines", _LINE_SCHEMA)
        self._releases = VersionedTable(
            spark, f"{output_path}/releases", _RELEASE_SCHEMA
        )
        self._parked = VersionedTable(
            spark, f"{output_path}/parked", f"{PAIR_SCHEMA}, file_date date"
        )

    def run(self, last_day: date) -> None:
        """Process partitions through `last_day`. Both inputs must be complete up to that date."""
        while self._begun.has(
            str(run_no := self._n_finished() + 1)
        ) or last_day > self._last_day_of(run_no - 1):
            if not self._begun.has(str(run_no)):
                self._begun.publish(str(run_no), last_day.isoformat())
            self._take(run_no)

    def facts(self) -> DataFrame:
        """Return (user_id, actor, movie_type, run_no) rows from committed runs."""
        self._facts.create()
        facts = self._spark.read.schema(f"{FACT_SCHEMA}, run_no int").json(
            self._facts.path
        )
        return facts.filter(col("run_no") <= self._n_finished())

    def report(self) -> DataFrame:
        """Return action counts, fact counts and the release date (null if pending) per movie and arrival date."""
        pending = (
            self._parked.read()
            .groupBy("item_id", "file_date")
            .agg(count("*").alias("n_actions"))
        )
        return self._releases.read().unionByName(
            pending.withColumn("n_facts", lit(0)), allowMissingColumns=True
        )

    def _take(self, run_no: int) -> None:
        movies = decode_movies(
            self._deliveries(self._catalog_path, run_no), keep=["file_date"]
        )
        self._lines.append(
            select_fact_arrays(movies, "file_date").withColumnRenamed(
                "file_date", "usable_from"
            ),
            run_no,
        )
        catalog = self._lines.read()
        first_usable_dates = materialize(
            catalog.groupBy("item_id").agg(F.min("usable_from").alias("opening"))
        )
        actions = decode_actions(
            self._deliveries(self._actions_path, run_no)
        ).unionByName(self._parked.read())
        enriched = materialize(
            lookup_join(actions, first_usable_dates, "item_id", "left")
        )
        released = enriched.dropna(subset="opening").withColumn(
            "released_on", greatest("file_date", "opening")
        )

        is_usable = col("usable_from") <= col("released_on")
        facts = explode_facts(
            catalog_join(released, catalog, "item_id").filter(is_usable)
        )
        write_fact_lines(
            facts.select(*FACT_COLUMNS), f"{self._facts.path}/run_no={run_no}"
        )
        counts = released.groupBy("item_id", "file_date", "released_on").agg(
            count("*").alias("n_actions")
        )
        n_facts = F.sum(col("n_actions") * size("actors") * size("movie_type")).alias(
            "n_facts"
        )
        releases = (
            lookup_join(catalog, counts, "item_id")
            .filter(is_usable)
            .groupBy(*counts.columns)
            .agg(n_facts)
        )
        self._releases.append(releases, run_no)
        self._parked.overwrite(enriched.filter(isnull("opening")), batch_id=run_no)

    def _deliveries(self, path: str, run_no: int) -> DataFrame:
        start, end = (f"file_date={self._last_day_of(n)}" for n in (run_no - 1, run_no))
        partition_paths = [
            f"{path}/{name}"
            for name in Folder(self._spark, path).names()
            if start < name <= end
        ]
        if not partition_paths:
            return self._spark.createDataFrame([], "line string, file_date date")
        return (
            self._spark.read.option("basePath", path)
            .text(partition_paths)
            .withColumnRenamed("value", "line")
        )

    def _n_finished(self) -> int:
        return self._parked.last_batch or 0

    def _last_day_of(self, run_no: int) -> date:
        return (
            date.fromisoformat(self._begun.read_text(str(run_no)))
            if run_no
            else date.min
        )


def backfill_analytics(
    spark: SparkSession,
    job_name: str,
    actions_path: str,
    catalog_path: str,
    last_day: str,
    output_path: str,
) -> None:
    """Append facts for partitions through a date (YYYY-MM-DD), deferring actions whose movie has not arrived."""
    with running(spark, job_name):
        LateMovieBackfill(spark, actions_path, catalog_path, output_path).run(
            date.fromisoformat(last_day)
        )
