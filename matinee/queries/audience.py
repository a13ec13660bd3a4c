"""Queries for viewer behaviour and taste profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.viewer_sketches import ViewerSketches
from matinee.plans import audience, estimates, tastes
from matinee.plans.actions import decode_action_kinds
from matinee.queries.inputs import (
    ACTIONS_CTE,
    FACTS_CTE,
    MOVIES_CTE,
    read_actions,
    read_index,
    read_movies,
    read_timed_actions,
)
from matinee.sources.scratch import scratch_path
from matinee.sources.tables import read_table


def user_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts and distinct movies per user and feature (actor or movie type)."""
    return tastes.build_taste_profiles(read_index(spark, data_dir))


USER_TASTE_PROFILES_SQL = f"""
WITH {FACTS_CTE}
SELECT user_id, kind, feature, count(*) AS n_facts, count(DISTINCT item_id) AS n_items
FROM fact_features GROUP BY ALL
"""


def user_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's favourite actor and movie type, with distinct movie, actor and type counts."""
    return tastes.compute_favourites(read_index(spark, data_dir))


USER_FAVOURITES_SQL = f"""
WITH {FACTS_CTE},
best AS (
    SELECT user_id,
           first(feature ORDER BY n DESC, feature) FILTER (kind = 'actor') AS top_actor,
           first(feature ORDER BY n DESC, feature) FILTER (kind = 'type') AS top_type
    FROM (SELECT user_id, kind, feature, count(DISTINCT item_id) AS n FROM fact_features GROUP BY ALL)
    GROUP BY user_id
)
SELECT user_id, top_actor, top_type, count(DISTINCT item_id) AS n_items,
       count(DISTINCT actor) AS n_actors, count(DISTINCT movie_type) AS n_types
FROM facts JOIN best USING (user_id) GROUP BY ALL
"""


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every movie in the catalogue by distinct user count."""
    lines = read_table(spark, data_dir, "movie_lines")
    return audience.movie_popularity(read_actions(spark, data_dir), lines)


MOVIE_POPULARITY_SQL = f"""
WITH {MOVIES_CTE}, {ACTIONS_CTE}
SELECT id, name, count(user_id) AS n_actions, count(DISTINCT user_id) AS n_users,
       rank() OVER (ORDER BY count(DISTINCT user_id) DESC) AS rank_no
FROM (SELECT id, first(name ORDER BY file_date DESC, line DESC) AS name FROM movies GROUP BY id)
LEFT JOIN actions ON item_id = id
GROUP BY id, name
"""


def type_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie type's daily action count with its average over the previous seven days."""
    return audience.type_daily_trend(
        read_timed_actions(spark, data_dir), read_movies(spark, data_dir)
    )


TYPE_DAILY_TREND_SQL = f"""
WITH {MOVIES_CTE}, {ACTIONS_CTE},
daily AS (
    SELECT feature AS movie_type, CAST(acted_at AS DATE) AS action_date,
           count(*) AS n_actions, count(DISTINCT user_id) AS n_users
    FROM actions JOIN movie_features ON item_id = id
    WHERE kind = 'type' AND acted_at IS NOT NULL GROUP BY ALL
)
SELECT d.*, CAST(coalesce(sum(b.n_actions), 0) AS BIGINT) AS n_week_before,
       7 * d.n_actions / sum(b.n_actions) AS trend
FROM daily d
LEFT JOIN daily b ON b.movie_type = d.movie_type AND d.action_date - b.action_date BETWEEN 1 AND 7
GROUP BY d.movie_type, d.action_date, d.n_actions, d.n_users
"""


def type_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of movie types watched by the same users."""
    return audience.type_affinity(
        read_actions(spark, data_dir), read_movies(spark, data_dir)
    )


TYPE_AFFINITY_SQL = f"""
WITH {FACTS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY movie_type) AS size
    FROM (SELECT DISTINCT user_id, movie_type FROM facts)
)
SELECT a.movie_type AS type_a, b.movie_type AS type_b, count(*) AS n_both,
       count(*) * (SELECT count(DISTINCT user_id) FROM facts) / (a.size * b.size) AS lift
FROM members a JOIN members b ON a.user_id = b.user_id AND a.movie_type < b.movie_type
GROUP BY type_a, type_b, a.size, b.size HAVING n_both >= 5
"""


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions, starting a new session after more than 30 minutes of inactivity."""
    return audience.viewing_sessions(read_timed_actions(spark, data_dir))


VIEWING_SESSIONS_SQL = f"""
WITH {ACTIONS_CTE},
marked AS (
    SELECT *, epoch(acted_at) - epoch(lag(acted_at) OVER (PARTITION BY user_id ORDER BY acted_at)) AS gap
    FROM actions WHERE acted_at IS NOT NULL
)
SELECT user_id, min(acted_at) AS started_at, max(acted_at) AS ended_at,
       count(*) AS n_actions, count(DISTINCT item_id) AS n_items
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY acted_at) AS session_no
      FROM marked)
GROUP BY user_id, session_no
"""


def viewing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per movie at each funnel step: open, then play, then finish."""
    return audience.viewing_funnel(
        decode_action_kinds(read_table(spark, data_dir, "action_lines"))
    )


VIEWING_FUNNEL_SQL = """
WITH steps AS (
    SELECT DISTINCT f[1] AS user_id, f[2] AS item_id, f[3] AS time, f[4] AS kind
    FROM (SELECT string_split(line, '_!_') AS f FROM action_lines) WHERE regexp_full_match(f[3], '[0-9]{10}')
)
SELECT o.item_id, count(DISTINCT o.user_id) AS n_opened, count(DISTINCT p.user_id) AS n_played,
       count(DISTINCT f.user_id) AS n_finished, n_finished / n_opened AS finish_rate
FROM (FROM steps WHERE kind = 'open') o
LEFT JOIN (FROM steps WHERE kind = 'play') p ON p.user_id = o.user_id AND p.item_id = o.item_id AND p.time >= o.time
LEFT JOIN (FROM steps WHERE kind = 'finish') f ON f.user_id = p.user_id AND f.item_id = p.item_id AND f.time >= p.time
GROUP BY o.item_id
"""


def watched_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five movies most often watched right after each movie, for 'up next' recommendations."""
    return audience.watched_next(read_timed_actions(spark, data_dir))


WATCHED_NEXT_SQL = f"""
WITH {ACTIONS_CTE},
steps AS (
    SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY min(acted_at), item_id) AS next_id
    FROM actions WHERE acted_at IS NOT NULL GROUP BY user_id, item_id
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY n_users DESC, next_id) AS INT) AS rank_no,
       next_id, n_users
FROM (SELECT item_id, next_id, count(*) AS n_users FROM steps WHERE next_id IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 5
"""


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more movies, with a minimum support of 20 users."""
    return audience.frequent_movie_sets(read_actions(spark, data_dir))


FREQUENT_MOVIE_SETS_SQL = f"""
WITH RECURSIVE {ACTIONS_CTE},
held AS (
    SELECT user_id, [item_id] AS item_ids FROM views
    UNION ALL
    (SELECT h.user_id, list_append(h.item_ids, v.item_id)
     FROM held h JOIN views v ON h.user_id = v.user_id AND h.item_ids[-1] < v.item_id
     QUALIFY count(*) OVER (PARTITION BY h.item_ids, v.item_id) >= 20)
)
SELECT item_ids, count(*) AS n_users FROM held WHERE len(item_ids) > 1 GROUP BY item_ids
"""


def approx_feature_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count for each actor and each movie type."""
    return estimates.estimate_feature_audience(
        read_actions(spark, data_dir), read_movies(spark, data_dir)
    )


def approx_weekly_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct viewers over a rolling week from stored daily sketches."""
    sketches = ViewerSketches(spark, scratch_path(spark, "viewer_sketches"))
    sketches.add(read_actions(spark, data_dir))
    return sketches.weekly_viewers()
