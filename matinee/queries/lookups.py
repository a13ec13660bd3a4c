"""Queries for serving and evaluating recommendation lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.replies import run_all
from matinee.plans import lookup
from matinee.plans.backtest import run_nightly_backtest
from matinee.plans.movies import decode_movies
from matinee.queries.inputs import (
    ACTIONS_CTE,
    FACTS_CTE,
    MOVIES_CTE,
    REQUESTS_CTE,
    STORE_CTE,
    read_actions,
    read_timed_actions,
)
from matinee.queries.replay import LandingZone
from matinee.sources.scratch import scratch_path
from matinee.sources.tables import read_table, table_path

_STATUS = "CASE WHEN items IS NULL THEN 404 ELSE 200 END AS status_code"
_LISTS = "(SELECT user_id, list_sort(list(item_id)) AS items FROM {} GROUP BY user_id)"


def recommend_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response per request: 200 with the user's stored recommendations, or 404 if there are none."""
    return lookup.build_responses(*_read_requests_and_store(spark, data_dir))


RECOMMEND_LOOKUP_SQL = f"""
WITH {REQUESTS_CTE}, {STORE_CTE}
SELECT request_id, user_id, {_STATUS}, coalesce(items, []) AS item_ids
FROM requests LEFT JOIN {_LISTS.format("store")} USING (user_id)
"""


def raw_files_to_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalogue, action and lookup jobs from raw files, stopping and resuming after the catalogue stage."""
    output_path = scratch_path(spark, "run")
    paths = [
        LandingZone(spark, data_dir, "movie_lines").land(),
        LandingZone(spark, data_dir, "action_lines").land(),
        table_path(data_dir, "lookup_requests"),
        output_path,
    ]
    run_all(spark, "raw files to replies", *paths, last_stage="catalog")
    run_all(spark, "raw files to replies", *paths)
    return spark.read.parquet(f"{output_path}/replies").drop("user_id")


RAW_FILES_TO_REPLIES_SQL = f"""
WITH {FACTS_CTE}, {REQUESTS_CTE}
SELECT request_id, {_STATUS}, coalesce(items, []) AS item_ids
FROM requests LEFT JOIN {_LISTS.format("pairs")} USING (user_id)
"""


def lookup_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response per request from stored recommendations, falling back to the ten most watched movies."""
    requests, stored_recs = _read_requests_and_store(spark, data_dir)
    return lookup.build_responses_with_fallback(
        requests, stored_recs, read_actions(spark, data_dir)
    )


LOOKUP_WITH_FALLBACK_SQL = f"""
WITH {ACTIONS_CTE}, {REQUESTS_CTE}, {STORE_CTE},
popular AS (SELECT item_id, count(*) AS n FROM views GROUP BY ALL ORDER BY n DESC, item_id LIMIT 10)
SELECT request_id, CASE WHEN items IS NULL THEN 'popular' ELSE 'stored' END AS origin,
       coalesce(items, (SELECT list(item_id ORDER BY n DESC, item_id) FROM popular), []) AS item_ids
FROM requests LEFT JOIN {_LISTS.format("store")} USING (user_id)
"""


def lookup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of served requests followed by an action on a recommended movie within 24 hours."""
    requests, stored_recs = _read_requests_and_store(spark, data_dir)
    return lookup.compute_daily_conversion(
        requests, stored_recs, read_timed_actions(spark, data_dir)
    )


LOOKUP_CONVERSION_SQL = f"""
WITH {ACTIONS_CTE}, {REQUESTS_CTE},
converted AS (
    SELECT request_id
    FROM requests JOIN actions USING (user_id) SEMI JOIN stored_recs USING (user_id, item_id)
    WHERE acted_at > requested_at AND acted_at <= requested_at + INTERVAL 24 HOURS
)
SELECT *, n_converted / nullif(n_served, 0) AS conversion
FROM (SELECT CAST(requested_at AS DATE) AS request_date, count(*) AS n_requests,
             count(*) FILTER (user_id IN (SELECT user_id FROM stored_recs)) AS n_served,
             count(*) FILTER (request_id IN (FROM converted)) AS n_converted
      FROM requests GROUP BY request_date)
"""


def lookup_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a nightly rebuild, counting the recommendations it would have served and missed per request."""
    movies = decode_movies(
        read_table(spark, data_dir, "movie_lines"), keep=["file_date"]
    )
    return run_nightly_backtest(
        read_table(spark, data_dir, "lookup_requests"),
        read_actions(spark, data_dir),
        movies,
    )


LOOKUP_BACKTEST_SQL = f"""
WITH {MOVIES_CTE}, {ACTIONS_CTE}, {REQUESTS_CTE},
dated AS (
    SELECT user_id, item_id, feature, min(since) AS since
    FROM (SELECT user_id, item_id, greatest(a.file_date, m.file_date) AS since,
                 unnest(['a' || x FOR x IN actors] || ['t' || x FOR x IN movie_type]) AS feature
          FROM actions a JOIN movies m ON item_id = id WHERE actors <> [] AND movie_type <> [])
    GROUP BY ALL
),
pairs AS (
    SELECT u.user_id, i.item_id, min(greatest(u.since, i.since)) AS since
    FROM (SELECT user_id, feature, min(since) AS since FROM dated GROUP BY ALL) u
    JOIN (SELECT item_id, feature, min(since) AS since FROM dated GROUP BY ALL) i USING (feature)
    GROUP BY ALL
)
SELECT request_id, count(*) FILTER (since < CAST(requested_at AS DATE)) AS n_served,
       count(*) FILTER (since = CAST(requested_at AS DATE)) AS n_missed
FROM requests LEFT JOIN pairs USING (user_id) GROUP BY request_id
"""


def _read_requests_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lookup_requests"), read_table(
        spark, data_dir, "stored_recs"
    )
