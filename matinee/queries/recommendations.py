"""Queries for content-based recommendations and the recommendation store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matinee.jobs.erasure import erase, get_facts_table
from matinee.jobs.export import export_sorted, read_export
from matinee.jobs.incremental_recommend import IncrementalRecommender
from matinee.jobs.movie_detail import build_movie_detail
from matinee.jobs.publish import publish_store
from matinee.jobs.user_actions import process_actions
from matinee.plans import audits, estimates, reach, recommend, tastes
from matinee.plans.actions import USER_ITEM_KEY, decode_actions, split_holdout
from matinee.plans.facts import expand_facts
from matinee.plans.movies import ACTOR, TYPE, decode_movies
from matinee.queries.inputs import (
    ACTIONS_CTE,
    FACTS_CTE,
    JSON_MOVIES_CTE,
    MOVIES_CTE,
    STORE_CTE,
    facts_sql,
    read_actions,
    read_index,
    read_movies,
    read_supplier_movies,
)
from matinee.queries.replay import LandingZone
from matinee.sources.inbox import DeduplicatingReceiver
from matinee.sources.keyed import BucketedTable, open_recommendation_store
from matinee.sources.scratch import scratch_path
from matinee.sources.tables import PAIR_SCHEMA, read_table


def recommend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each user with every movie that has a viewer and shares an actor or type with the user's history."""
    return recommend.build_recommended_pairs(read_index(spark, data_dir))


RECOMMEND_PAIRS_SQL = f"WITH {FACTS_CTE} SELECT user_id, item_id FROM pairs"


def user_action_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user action job end to end from text files and return the store after the upsert."""
    detail_path = scratch_path(spark, "movie_detail")
    store = _restore_store(spark, data_dir)
    build_movie_detail(
        spark,
        "movie detail",
        LandingZone(spark, data_dir, "movie_lines").land(),
        detail_path,
    )
    process_actions(
        spark,
        "user actions",
        actions_path=LandingZone(spark, data_dir, "action_lines").land(),
        movie_detail_path=detail_path,
        analytics_path=scratch_path(spark, "user_movie_analytics"),
        quarantine_path=scratch_path(spark, "quarantine"),
        store_path=store.path,
    )
    return store.read()


USER_ACTION_JOB_SQL = (
    f"{RECOMMEND_PAIRS_SQL} UNION SELECT user_id, item_id FROM stored_recs"
)


def recommend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run report with the total recommendation count and the first ten pairs."""
    return reach.preview_pairs(read_index(spark, data_dir))


RECOMMEND_REPORT_SQL = f"""
WITH {FACTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY user_id, item_id) AS INT) AS row_no,
       user_id, item_id, count(*) OVER () AS total_pairs
FROM pairs QUALIFY row_no <= 10
"""


def recommend_by_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations based only on actors, with the shared actor count for each pair."""
    scored_df = recommend.score_pairs(read_index(spark, data_dir, ACTOR))
    return scored_df.withColumnRenamed("score", "shared_actors")


RECOMMEND_BY_ACTOR_SQL = f"""
WITH {FACTS_CTE}
SELECT user_id, item_id, count(*) AS shared_actors FROM matches WHERE kind = 'actor' GROUP BY ALL
"""


def recommend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations based only on movie types."""
    return recommend.build_recommended_pairs(read_index(spark, data_dir, TYPE))


RECOMMEND_BY_TYPE_SQL = f"""
WITH {FACTS_CTE} SELECT DISTINCT user_id, item_id FROM matches WHERE kind = 'type'
"""


def recommend_with_json_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return recommendations for both suppliers' movies. A null feature adds a null item to the result."""
    movies_df = read_movies(spark, data_dir).unionByName(
        read_supplier_movies(spark, data_dir)
    )
    index = tastes.TasteIndex.build(read_actions(spark, data_dir), movies_df)
    store = open_recommendation_store(spark, scratch_path(spark, "store"))
    store.upsert(recommend.build_recommended_pairs(index), are_distinct=True)
    return store.read().unionByName(recommend.find_unmatched_users(index))


RECOMMEND_WITH_JSON_MOVIES_SQL = f"""
WITH {MOVIES_CTE}, {JSON_MOVIES_CTE}, {ACTIONS_CTE},
all_movies AS (
    SELECT id, actors, movie_type FROM movies UNION ALL SELECT id, actors, movie_type FROM json_movies
),
{facts_sql(movies="all_movies")}
SELECT user_id, item_id FROM pairs
UNION SELECT user_id, NULL FROM facts WHERE actor IS NULL OR movie_type IS NULL
"""


def recommend_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recommendations as globally sorted files and read them back with row numbers."""
    path = scratch_path(spark, "export")
    export_sorted(recommend_pairs(spark, data_dir), path)
    return read_export(spark, path)


RECOMMEND_SORTED_EXPORT_SQL = f"""
WITH {FACTS_CTE}
SELECT user_id, item_id, row_number() OVER (ORDER BY user_id, item_id) AS row_no FROM pairs
"""


def recommend_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store from all but the last day, then load that day incrementally and return the new pairs."""
    action_lines_df = read_table(spark, data_dir, "action_lines")
    movie_lines_df = read_table(spark, data_dir, "movie_lines")
    last_day = action_lines_df.select(F.max("file_date")).first()[0]
    is_new = col("file_date") >= lit(last_day)
    recommender = IncrementalRecommender(spark, scratch_path(spark, "recommender"))
    recommender.add(
        decode_actions(action_lines_df.filter(~is_new)),
        decode_movies(movie_lines_df.filter(~is_new)),
    )
    return recommender.add(
        decode_actions(action_lines_df.filter(is_new)),
        decode_movies(movie_lines_df.filter(is_new)),
    )


RECOMMEND_INCREMENTAL_SQL = f"""
WITH {FACTS_CTE},
old_actions AS (FROM actions WHERE file_date < (SELECT max(file_date) FROM action_lines)),
old_movies AS (FROM movies WHERE file_date < (SELECT max(file_date) FROM action_lines)),
{facts_sql("old_actions", "old_movies", prefix="old_")}
FROM pairs EXCEPT FROM old_pairs
"""


def recommend_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the store to match the recomputed recommendations and return the inserts and deletes."""
    return _restore_store(spark, data_dir).sync(recommend_pairs(spark, data_dir))


RECOMMEND_STORE_SYNC_SQL = f"""
WITH {FACTS_CTE}
SELECT *, 'insert' AS change_type FROM (FROM pairs EXCEPT FROM stored_recs)
UNION ALL SELECT *, 'delete' FROM (FROM stored_recs EXCEPT FROM pairs)
"""


def recommend_store_publish(
    spark: SparkSession, data_dir: str, capacity: float = 1_000_000
) -> DataFrame:
    """Return the rows delivered by three publish runs: a snapshot, an interrupted and resumed delta, and a no-op."""
    store = _restore_store(spark, data_dir)
    checkpoint_path = scratch_path(spark, "progress")
    sink = DeduplicatingReceiver(
        spark,
        scratch_path(spark, "inbox"),
        f"{PAIR_SCHEMA}, change_type string",
        USER_ITEM_KEY,
        "user_id",
    )
    publish = partial(
        publish_store,
        spark,
        "publish",
        store.path,
        checkpoint_path,
        capacity=capacity,
        group_size=2000,
    )
    publish(sink.receiver(run_no=1))
    store.sync(recommend_pairs(spark, data_dir))
    publish(sink.receiver(run_no=2), n_parts=2, max_parts=1)
    publish(sink.receiver(run_no=2), n_parts=2)
    publish(sink.receiver(run_no=3))
    return sink.received().select("run_no", *USER_ITEM_KEY, "change_type")


RECOMMEND_STORE_PUBLISH_SQL = f"""
SELECT DISTINCT 1 AS run_no, user_id, item_id, 'insert' AS change_type FROM stored_recs
UNION ALL SELECT 2, * FROM ({RECOMMEND_STORE_SYNC_SQL})
"""


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users on the deletion list from the facts table and the store, and return the removed pairs."""
    actions_df = read_actions(spark, data_dir)
    movies_df = read_movies(spark, data_dir)
    index = tastes.TasteIndex.build(actions_df, movies_df)
    facts_table = get_facts_table(spark, scratch_path(spark, "facts"))
    store = _restore_store(spark, data_dir)
    facts_table.overwrite(expand_facts(actions_df, movies_df))
    store.upsert(recommend.build_recommended_pairs(index), are_distinct=True)
    return erase(
        read_table(spark, data_dir, "user_deletions"), index, facts_table, store
    )


USER_ERASURE_SQL = f"""
WITH {FACTS_CTE},
left_actions AS (FROM actions ANTI JOIN user_deletions USING (user_id)),
{facts_sql("left_actions", prefix="left_")},
removed AS (
    SELECT *, 'erased' AS reason FROM (FROM pairs UNION FROM stored_recs) SEMI JOIN user_deletions USING (user_id)
    UNION ALL
    SELECT *, 'unsupported' FROM (FROM pairs EXCEPT FROM left_pairs) ANTI JOIN user_deletions USING (user_id)
)
SELECT user_id, item_id, reason, count(actor) AS n_facts
FROM removed LEFT JOIN facts USING (user_id, item_id) GROUP BY ALL
"""


def stored_recs_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's stored recommendations that reference withdrawn or already watched movies."""
    stored_recs_df = read_table(spark, data_dir, "stored_recs")
    return audits.audit_store(
        stored_recs_df, read_actions(spark, data_dir), read_movies(spark, data_dir)
    )


STORED_RECS_AUDIT_SQL = f"""
WITH {MOVIES_CTE}, {ACTIONS_CTE}, {STORE_CTE}
SELECT s.user_id, count(*) AS n_stored,
       count(*) FILTER (s.item_id NOT IN (SELECT id FROM movies)) AS n_unknown,
       count(v.item_id) AS n_seen, s.user_id IN (SELECT user_id FROM views) AS has_actions
FROM store s LEFT JOIN views v ON s.user_id = v.user_id AND s.item_id = v.item_id
GROUP BY s.user_id
"""


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for movies the user has not interacted with yet."""
    return recommend.score_unseen_pairs(read_index(spark, data_dir), with_score=False)


RECOMMEND_UNSEEN_SQL = f"WITH {FACTS_CTE} FROM pairs EXCEPT FROM views"


def recommend_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unseen movies, ranked by the number of shared actors and types."""
    return reach.recommend_top_k_unseen(read_index(spark, data_dir))


RECOMMEND_TOP_TEN_SQL = f"""
WITH {FACTS_CTE}
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INT) AS rank_no,
       item_id, score
FROM (SELECT user_id, item_id, count(*) AS score FROM matches GROUP BY ALL)
ANTI JOIN views USING (user_id, item_id)
QUALIFY rank_no <= 10
"""


def recommend_without_common_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations based only on actors and types with at most ten watched movies."""
    index = recommend.drop_common_features(read_index(spark, data_dir), max_items=10)
    return recommend.build_recommended_pairs(index)


RECOMMEND_WITHOUT_COMMON_FEATURES_SQL = f"""
WITH {FACTS_CTE},
common AS (SELECT kind, feature FROM fact_features GROUP BY ALL HAVING count(DISTINCT item_id) > 10)
SELECT DISTINCT user_id, item_id FROM matches ANTI JOIN common USING (kind, feature)
"""


def recommend_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each unseen recommendation with its shared features and a 'because you watched' movie."""
    return recommend.explain_recommendations(read_index(spark, data_dir))


RECOMMEND_REASONS_SQL = f"""
WITH {FACTS_CTE},
sources AS (SELECT user_id, kind, feature, min(item_id) AS source FROM fact_features GROUP BY ALL)
SELECT user_id, item_id,
       coalesce(list_sort(list(feature) FILTER (kind = 'actor')), []) AS shared_actors,
       coalesce(list_sort(list(feature) FILTER (kind = 'type')), []) AS shared_types,
       min(source) AS because_item
FROM matches JOIN sources USING (user_id, kind, feature) ANTI JOIN views USING (user_id, item_id)
GROUP BY user_id, item_id
"""


def cold_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate users for each cold-start movie (one with no user actions)."""
    return recommend.find_cold_start_audience(
        read_index(spark, data_dir), read_movies(spark, data_dir)
    )


COLD_MOVIE_AUDIENCE_SQL = f"""
WITH {FACTS_CTE}
SELECT id AS item_id, user_id, count(*) AS score
FROM movie_features
JOIN (SELECT DISTINCT user_id, kind, feature FROM fact_features) USING (kind, feature)
WHERE id NOT IN (SELECT item_id FROM actions)
GROUP BY ALL
"""


def recommend_holdout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recommendation precision and recall, using the last week's new actions as the holdout set."""
    train_df, holdout_df = split_holdout(
        read_table(spark, data_dir, "action_lines"), days=7
    )
    index = tastes.TasteIndex.build(
        decode_actions(train_df), read_movies(spark, data_dir)
    )
    return reach.evaluate_holdout(index, decode_actions(holdout_df))


RECOMMEND_HOLDOUT_QUALITY_SQL = f"""
WITH {MOVIES_CTE}, {ACTIONS_CTE},
earlier AS (FROM actions WHERE file_date <= (SELECT max(file_date) - 7 FROM action_lines)),
{facts_sql(actions="earlier")},
offered AS (FROM pairs EXCEPT SELECT user_id, item_id FROM earlier),
later AS (FROM views EXCEPT SELECT user_id, item_id FROM earlier)
SELECT *, n_hits / nullif(n_recommended, 0) AS hit_precision, n_hits / nullif(n_later, 0) AS hit_recall
FROM (SELECT (SELECT count(*) FROM offered) AS n_recommended,
             (SELECT count(*) FROM later) AS n_later,
             (SELECT count(*) FROM (FROM offered INTERSECT FROM later)) AS n_hits)
"""


def recommend_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users each catalogue movie is recommended to."""
    return reach.compute_exposure(
        read_index(spark, data_dir), read_movies(spark, data_dir)
    )


RECOMMEND_EXPOSURE_SQL = f"""
WITH {FACTS_CTE}
SELECT id, count(p.user_id) AS n_recommended, count(p.user_id) - count(v.user_id) AS n_new
FROM (SELECT DISTINCT id FROM movies)
LEFT JOIN pairs p ON p.item_id = id
LEFT JOIN views v ON v.user_id = p.user_id AND v.item_id = p.item_id
GROUP BY id
"""


def feature_movie_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each actor and type to its candidate movies."""
    return tastes.build_feature_movie_index(read_index(spark, data_dir))


FEATURE_MOVIE_INDEX_SQL = f"""
WITH {FACTS_CTE}
SELECT kind, feature, list_sort(list(DISTINCT item_id)) AS item_ids, count(DISTINCT item_id) AS n_items
FROM fact_features GROUP BY kind, feature
"""


def feature_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate pairs per actor and type to identify the features that drive join fan-out."""
    return tastes.compute_feature_fanout(read_index(spark, data_dir))


FEATURE_FANOUT_SQL = f"""
WITH {FACTS_CTE}
SELECT *, n_users * n_items AS n_pairs, n_users * n_items / sum(n_users * n_items) OVER () AS pair_share
FROM (SELECT kind, feature, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
      FROM fact_features GROUP BY ALL)
"""


def approx_recommend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the recommendation count per user, for sizing the store in advance."""
    return estimates.estimate_recommendation_counts(read_index(spark, data_dir))


def _restore_store(spark: SparkSession, data_dir: str) -> BucketedTable:
    store = open_recommendation_store(spark, scratch_path(spark, "store"))
    store.upsert(read_table(spark, data_dir, "stored_recs"))
    return store
