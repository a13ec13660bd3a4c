"""Streaming jobs over user actions and lookup requests, replayed from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.queries.inputs import (
    ACTIONS_CTE,
    FACTS_CTE,
    REQUESTS_CTE,
    STORE_CTE,
    read_movies,
)
from matinee.queries.replay import replay
from matinee.sources.tables import read_table
from matinee.streaming.actions import (
    ActionAnalytics,
    HeavyHitterMovies,
    RecommendUpsert,
    TrendingMovies,
)
from matinee.streaming.lookups import LookupHitRate


def stream_action_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count facts and distinct users per actor and type as action files arrive."""
    return replay(
        spark,
        data_dir,
        ActionAnalytics,
        "action_lines",
        movies=read_movies(spark, data_dir),
    )


STREAM_ACTION_ANALYTICS_SQL = f"""
WITH {FACTS_CTE}
SELECT actor, movie_type, count(*) AS n_facts, count(DISTINCT user_id) AS n_users
FROM facts GROUP BY ALL
"""


def stream_recommend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recommendations from the action stream and return the store's contents."""
    return replay(
        spark,
        data_dir,
        RecommendUpsert,
        "action_lines",
        movies=read_movies(spark, data_dir),
    )


STREAM_RECOMMEND_UPSERT_SQL = f"WITH {FACTS_CTE} SELECT user_id, item_id FROM pairs"


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by action count in each hourly window."""
    return replay(spark, data_dir, TrendingMovies, "action_lines")


STREAM_TRENDING_MOVIES_SQL = f"""
WITH {ACTIONS_CTE}
SELECT hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start ORDER BY n_actions DESC, item_id) AS INT)
           AS rank_no,
       item_id, n_actions
FROM (SELECT date_trunc('hour', acted_at) AS hour_start, item_id, count(*) AS n_actions
      FROM actions WHERE acted_at IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 10
"""


def approx_hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter movies (at least 0.2% of the action stream) using a fixed-size sketch."""
    return replay(spark, data_dir, HeavyHitterMovies, "action_lines")


def stream_lookup_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly hit rate of recommendation lookups, deduplicating retried requests."""
    stored_recs_df = read_table(spark, data_dir, "stored_recs")
    return replay(
        spark, data_dir, LookupHitRate, "lookup_requests", store=stored_recs_df
    )


STREAM_LOOKUP_HIT_RATE_SQL = f"""
WITH {REQUESTS_CTE}, {STORE_CTE}
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests, count(n) AS n_found,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_items, count(n) / count(*) AS hit_rate
FROM requests LEFT JOIN (SELECT user_id, count(*) AS n FROM store GROUP BY ALL) USING (user_id)
GROUP BY hour_start
"""
