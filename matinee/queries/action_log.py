"""Queries for the action log and the analytics facts derived from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from matinee.jobs.backfill import LateMovieBackfill
from matinee.jobs.incremental_analytics import IncrementalAnalytics
from matinee.jobs.movie_detail import build_movie_detail
from matinee.jobs.user_actions import archive_actions, build_analytics
from matinee.plans import audits, facts
from matinee.queries.inputs import (
    ACTIONS_CTE,
    FACTS_CTE,
    MOVIES_CTE,
    NOT_BLANK_SQL,
    read_actions,
    read_movies,
    read_timed_actions,
)
from matinee.queries.replay import LandingZone
from matinee.sources.files import read_facts
from matinee.sources.scratch import scratch_path
from matinee.sources.storage import Folder
from matinee.sources.tables import read_table


def decode_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the action log into a table, quarantine malformed lines, and return both sets of rows."""
    lines = read_table(spark, data_dir, "action_lines")
    return archive_actions(
        lines, scratch_path(spark, "actions"), scratch_path(spark, "quarantine")
    )


DECODE_ACTIONS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT user_id, item_id, NULL AS rejected_line, file_date FROM actions
UNION ALL
SELECT NULL, NULL, line, file_date FROM action_lines WHERE {NOT_BLANK_SQL} AND NOT contains(line, '_!_')
"""


def actions_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join actions to movie details, leaving nulls for unknown movies."""
    return facts.join_movies(
        read_actions(spark, data_dir), read_movies(spark, data_dir)
    )


ACTIONS_WITH_MOVIES_SQL = f"""
WITH {MOVIES_CTE}, {ACTIONS_CTE}
SELECT user_id, item_id, name, actors, movie_type FROM actions LEFT JOIN movies ON item_id = id
"""


def user_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (user, actor, type) facts from the action files, write them as JSON, and read them back."""
    detail_path = scratch_path(spark, "movie_detail")
    analytics_path = scratch_path(spark, "user_movie_analytics")
    build_movie_detail(
        spark,
        "movie detail",
        LandingZone(spark, data_dir, "movie_lines").land(),
        detail_path,
    )
    actions_path = LandingZone(spark, data_dir, "action_lines").land()
    build_analytics(
        spark,
        "user analytics",
        actions_path,
        detail_path,
        analytics_path,
        scratch_path(spark, "quarantine"),
    )
    return read_facts(spark, analytics_path)


USER_ANALYTICS_JOB_SQL = (
    f"WITH {FACTS_CTE} SELECT user_id, actor, movie_type FROM facts"
)


def user_analytics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts incrementally in three runs, interrupting and retrying the second.

    The first run loads all but the last day, the second loads the last day, and the third finds no new data.
    """
    max_date_df = read_table(spark, data_dir, "action_lines").select(F.max("file_date"))
    is_last_day = col("file_date") == max_date_df.first()[0]
    landing_zone = LandingZone(spark, data_dir, "action_lines")
    movies = read_movies(spark, data_dir)
    analytics = IncrementalAnalytics(
        spark, landing_zone.path, scratch_path(spark, "user_movie_analytics")
    )
    landing_zone.land(~is_last_day)
    analytics.run(movies)
    landing_zone.land(is_last_day)
    analytics.write(analytics.next_run(), movies)
    analytics.run(movies)
    analytics.run(movies)
    return (
        analytics.read()
        .groupBy("run_no", *facts.FACT_COLUMNS)
        .agg(count("*").alias("n_facts"))
    )


USER_ANALYTICS_INCREMENTAL_SQL = f"""
WITH {FACTS_CTE}
SELECT CASE WHEN file_date < (SELECT max(file_date) FROM action_lines) THEN 1 ELSE 2 END AS run_no,
       user_id, actor, movie_type, count(*) AS n_facts
FROM facts GROUP BY run_no, user_id, actor, movie_type
"""


def late_movie_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill actions for late-arriving movies over two runs, and report when each action was released."""
    tables = ("action_lines", "movie_lines")
    paths = [LandingZone(spark, data_dir, table).land_by_day() for table in tables]
    backfill = LateMovieBackfill(spark, *paths, scratch_path(spark, "backfill"))
    file_dates = sorted(
        {
            name.removeprefix("file_date=")
            for path in paths
            for name in Folder(spark, path).names()
        }
    )
    for end_date in file_dates[len(file_dates) // 2 :][:1] + file_dates[-1:]:
        backfill.run(date.fromisoformat(end_date))
    return backfill.report()


LATE_MOVIE_BACKFILL_SQL = f"""
WITH {MOVIES_CTE}, {ACTIONS_CTE},
usable AS (SELECT id, file_date AS since, len(actors) * len(movie_type) AS n FROM movies WHERE n > 0),
released AS (
    SELECT item_id, file_date, count(*) AS n_actions,
           (SELECT min(greatest(since, file_date)) FROM usable WHERE id = item_id) AS released_on
    FROM actions GROUP BY item_id, file_date
)
SELECT item_id, file_date, released_on, n_actions, CAST(n_actions * coalesce(sum(n), 0) AS BIGINT) AS n_facts
FROM released LEFT JOIN usable ON id = item_id AND since <= released_on
GROUP BY item_id, file_date, released_on, n_actions
"""


def action_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the action lines per day that reach the recommender, and the dropped lines by reason."""
    lines = read_table(spark, data_dir, "action_lines")
    return audits.action_loss_audit(lines, read_movies(spark, data_dir))


ACTION_LOSS_AUDIT_SQL = f"""
WITH {MOVIES_CTE},
outcomes AS (
    SELECT file_date,
           CASE WHEN line IS NULL OR NOT {NOT_BLANK_SQL} THEN 'blank'
                WHEN item IS NULL THEN 'one_field'
                WHEN item NOT IN (SELECT id FROM movies) THEN 'unknown_movie'
                WHEN item NOT IN (SELECT id FROM movies WHERE actors <> [] AND movie_type <> [])
                    THEN 'incomplete_movie'
                ELSE 'used' END AS outcome
    FROM (SELECT *, string_split(line, '_!_')[2] AS item FROM action_lines)
)
SELECT file_date, outcome, count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY file_date) AS day_share
FROM outcomes GROUP BY file_date, outcome
"""


def unusable_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies in the action log that cannot be recommended because they are unknown or incomplete."""
    return audits.unusable_movies(
        read_actions(spark, data_dir), read_movies(spark, data_dir)
    )


UNUSABLE_MOVIES_SQL = f"""
WITH {FACTS_CTE}
SELECT item_id,
       CASE WHEN item_id IN (SELECT id FROM movies) THEN 'incomplete' ELSE 'unknown' END AS reason,
       count(*) AS n_actions, count(DISTINCT user_id) AS n_users, min(file_date) AS first_date
FROM actions ANTI JOIN facts USING (item_id)
GROUP BY item_id
"""


def action_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delays per action date, showing how long late data keeps changing that day's reports."""
    return audits.compute_delivery_delays(read_timed_actions(spark, data_dir))


ACTION_DELIVERY_DELAYS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT *, sum(n_actions) OVER (PARTITION BY action_date ORDER BY days_late)
          / sum(n_actions) OVER (PARTITION BY action_date) AS landed_share
FROM (SELECT CAST(acted_at AS DATE) AS action_date, CAST(file_date - action_date AS INT) AS days_late,
             count(*) AS n_actions
      FROM actions WHERE acted_at IS NOT NULL GROUP BY ALL)
"""


def suspected_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that interact with far more movies than the median user and so skew recommendations."""
    return audits.find_suspected_crawlers(read_actions(spark, data_dir))


SUSPECTED_CRAWLERS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT *, n_items / median(n_items) OVER () AS times_median
FROM (SELECT user_id, count(DISTINCT item_id) AS n_items, count(*) AS n_actions FROM actions GROUP BY ALL)
QUALIFY times_median >= 5
"""


def actor_type_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of fact, distinct user and distinct movie counts over actor and movie type."""
    return facts.actor_type_cube(
        read_actions(spark, data_dir), read_movies(spark, data_dir)
    )


ACTOR_TYPE_CUBE_SQL = f"""
WITH {FACTS_CTE}
SELECT ['actor_type', 'actor', 'type', 'all'][grouping(actor, movie_type) + 1] AS grain,
       actor, movie_type, count(*) AS n_facts,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM facts GROUP BY CUBE (actor, movie_type)
"""


def top_actors_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five actors per movie type by distinct user count."""
    return facts.top_actors_per_type(
        read_actions(spark, data_dir), read_movies(spark, data_dir)
    )


TOP_ACTORS_PER_TYPE_SQL = f"""
WITH {FACTS_CTE}
SELECT movie_type,
       CAST(row_number() OVER (PARTITION BY movie_type ORDER BY n_users DESC, actor) AS INT) AS rank_no,
       actor, n_users
FROM (SELECT movie_type, actor, count(DISTINCT user_id) AS n_users FROM facts GROUP BY ALL)
QUALIFY rank_no <= 5
"""
