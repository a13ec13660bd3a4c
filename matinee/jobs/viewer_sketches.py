"""Daily HyperLogLog sketches for estimating each movie's distinct viewers over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hll_union_agg

from matinee.plans.estimates import (
    build_daily_viewer_sketches,
    estimate_rolling_viewers,
)
from matinee.sources.versioned import VersionedTable


class ViewerSketches:
    """A versioned table with one HyperLogLog sketch (at most 8 KB) per movie and day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "item_id string, file_date date, sketch binary"
        self._table = VersionedTable(spark, path, schema, col("file_date"))

    def add(self, actions: DataFrame) -> None:
        """Merge (user_id, item_id, file_date) rows into the sketches. This is idempotent."""
        self._table.merge(build_daily_viewer_sketches(actions), _merge_sketches)

    def weekly_viewers(self) -> DataFrame:
        """Estimate distinct viewers over a trailing 7-day window for each movie and day with actions."""
        return estimate_rolling_viewers(self._table.read(), days=7)


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("item_id", "file_date").agg(
        hll_union_agg("sketch").alias("sketch")
    )
