"""Maintain the catalog table, which holds the latest record for each movie."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.jobs.running import running
from matinee.plans.catalog import get_latest_movies, aggregate_line_dates
from matinee.sources.files import read_lines
from matinee.sources.tables import MOVIE_SCHEMA
from matinee.sources.versioned import VersionedTable


class MovieCatalog:
    """Movie table keyed by id. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{MOVIE_SCHEMA}, first_date date, last_date date, line string"
        self._table = VersionedTable(spark, path, schema)

    def merge(self, lines: DataFrame) -> None:
        """Upsert (line, file_date) rows, keeping the latest record for each movie."""
        updates = aggregate_line_dates(lines)
        self._table.overwrite(
            get_latest_movies(
                self._table.read().select(*updates.columns).union(updates)
            )
        )

    def read(self) -> DataFrame:
        """Return movie details with each movie's first-seen and last-seen dates."""
        return self._table.read().drop("line")


def merge_delivery(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    file_date: str,
    catalog_path: str,
) -> None:
    """Upsert the catalog files for one date (YYYY-MM-DD) into the catalog table."""
    delivery_date = lit(date.fromisoformat(file_date))
    with running(spark, job_name):
        lines = read_lines(spark, input_path).withColumn("file_date", delivery_date)
        MovieCatalog(spark, catalog_path).merge(lines)
