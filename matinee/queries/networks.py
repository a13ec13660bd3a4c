"""Similarity and graph queries over movies, users and actors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.plans import costars, neighbours
from matinee.queries.inputs import ACTIONS_CTE, MOVIES_CTE, read_actions, read_movies

_NEAREST = """
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM members),
nearest AS (
    SELECT id,
           CAST(row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other_id) AS INT) AS rank_no,
           other_id, n_shared, similarity
    FROM (SELECT a.id, b.id AS other_id, count(*) AS n_shared,
                 count(*) / (a.size + b.size - count(*)) AS similarity
          FROM sized a JOIN sized b ON a.element = b.element AND a.id <> b.id
          GROUP BY a.id, b.id, a.size, b.size)
    QUALIFY rank_no <= 10
)"""

_CO_WATCHED = f"{ACTIONS_CTE}, members AS (SELECT item_id AS id, user_id AS element FROM views), {_NEAREST}"


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by Jaccard similarity of actors and types."""
    return neighbours.similar_movies(read_movies(spark, data_dir))


SIMILAR_MOVIES_SQL = f"""
WITH {MOVIES_CTE}, members AS (SELECT id, [kind, feature] AS element FROM movie_features), {_NEAREST}
FROM nearest
"""


def co_watched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by Jaccard similarity of viewers."""
    return neighbours.co_watched_movies(read_actions(spark, data_dir))


CO_WATCHED_MOVIES_SQL = f"""
WITH {_CO_WATCHED}
SELECT id AS item_id, rank_no, other_id, n_shared AS n_common, similarity FROM nearest
"""


def recommend_from_co_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unseen movies per user with item-based collaborative filtering."""
    return neighbours.recommend_from_co_watching(read_actions(spark, data_dir))


RECOMMEND_FROM_CO_WATCHING_SQL = f"""
WITH {_CO_WATCHED}
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INT) AS rank_no,
       item_id, score
FROM (SELECT user_id, other_id AS item_id, count(*) AS score
      FROM views JOIN nearest ON views.item_id = id GROUP BY user_id, other_id)
ANTI JOIN views USING (user_id, item_id)
QUALIFY rank_no <= 10
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs whose histories have a Jaccard similarity of at least 0.5, with no false negatives."""
    return neighbours.similar_users(read_actions(spark, data_dir))


APPROX_SIMILAR_USERS_SQL = f"""
WITH {ACTIONS_CTE},
histories AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM views QUALIFY size >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM histories a JOIN histories b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY user_a, user_b, a.size, b.size HAVING similarity >= 0.5
"""


def related_movies_by_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related movies, including indirectly related ones, using random walks over shared features."""
    return neighbours.related_by_walk(read_movies(spark, data_dir))


def movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of movies linked by shared actors or types."""
    return neighbours.movie_clusters(read_movies(spark, data_dir))


def actor_costars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-star pairs with counts of their shared movies and those movies' distinct viewers."""
    return costars.build_costar_pairs(
        read_actions(spark, data_dir), read_movies(spark, data_dir)
    )


ACTOR_COSTARS_SQL = f"""
WITH {MOVIES_CTE}, {ACTIONS_CTE},
casts AS (SELECT id, feature AS actor FROM movie_features WHERE kind = 'actor' AND feature <> '')
SELECT a.actor AS actor_a, b.actor AS actor_b,
       count(DISTINCT a.id) AS n_movies, count(DISTINCT user_id) AS n_users
FROM casts a JOIN casts b ON a.id = b.id AND a.actor < b.actor LEFT JOIN views ON item_id = a.id
GROUP BY actor_a, actor_b
"""


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the co-star graph."""
    return costars.compute_actor_pagerank(read_movies(spark, data_dir))


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most co-stars."""
    return costars.compute_degrees_of_separation(read_movies(spark, data_dir))


def actor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect actor communities in the co-star graph."""
    return costars.detect_communities(read_movies(spark, data_dir))
