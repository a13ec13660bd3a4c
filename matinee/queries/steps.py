"""Intermediate pipeline steps between raw files and recommendations, for tracing data lineage."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode

from matinee.plans import facts, reach, recommend
from matinee.plans.actions import USER_ITEM_KEY
from matinee.plans.movies import ACTOR, TYPE, stack_feature_lists, drop_blank_lines
from matinee.queries.inputs import (
    ACTIONS_CTE,
    FACTS_CTE,
    MOVIES_CTE,
    NOT_BLANK_SQL,
    read_actions,
    read_index,
    read_movies,
)
from matinee.queries.replay import LandingZone
from matinee.sources.files import read_lines


def scan_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-blank catalogue lines from text files, as the jobs do."""
    return drop_blank_lines(
        read_lines(spark, LandingZone(spark, data_dir, "movie_lines").land())
    )


SCAN_ITEM_LINES_SQL = f"SELECT line FROM movie_lines WHERE {NOT_BLANK_SQL}"


def scan_action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-blank action log lines from text files, as the jobs do."""
    return drop_blank_lines(
        read_lines(spark, LandingZone(spark, data_dir, "action_lines").land())
    )


SCAN_ACTION_LINES_SQL = f"SELECT line FROM action_lines WHERE {NOT_BLANK_SQL}"


def split_list_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each catalogue record's actor and type arrays into one row per element, with its position."""
    feature_lists_df = read_movies(spark, data_dir).select("id", stack_feature_lists())
    return feature_lists_df.select(
        "id", "kind", posexplode("features").alias("pos", "element")
    )


SPLIT_LIST_FIELD_SQL = f"""
WITH {MOVIES_CTE}
SELECT id, kind, CAST(unnest(range(len(elements))) AS INT) AS pos, unnest(elements) AS element
FROM (SELECT id, 'actor' AS kind, actors AS elements FROM movies
      UNION ALL SELECT id, 'type', movie_type FROM movies)
"""


def explode_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join actions to movies and explode the actors, before movies without types are dropped."""
    joined_df = facts.join_movies(
        read_actions(spark, data_dir), read_movies(spark, data_dir)
    )
    return joined_df.select(*USER_ITEM_KEY, explode("actors").alias("actor"))


EXPLODE_ACTORS_SQL = f"""
WITH {MOVIES_CTE}, {ACTIONS_CTE}
SELECT user_id, item_id, unnest(actors) AS actor FROM actions JOIN movies ON item_id = id
"""


def explode_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics facts, each with the ID of its source movie."""
    return facts.expand_facts(
        read_actions(spark, data_dir), read_movies(spark, data_dir)
    )


EXPLODE_TYPES_SQL = (
    f"WITH {FACTS_CTE} SELECT user_id, item_id, actor, movie_type FROM facts"
)


def distinct_item_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (item_id, actor) pairs of watched movies, used for candidate generation."""
    features_df = read_index(spark, data_dir, ACTOR).item_features
    return features_df.select("item_id", col("feature").alias("actor"))


DISTINCT_ITEM_ACTOR_SQL = f"WITH {FACTS_CTE} SELECT DISTINCT item_id, actor FROM facts"


def distinct_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (item_id, movie_type) pairs of watched movies, used for candidate generation."""
    features_df = read_index(spark, data_dir, TYPE).item_features
    return features_df.select("item_id", col("feature").alias("movie_type"))


DISTINCT_ITEM_TYPE_SQL = (
    f"WITH {FACTS_CTE} SELECT DISTINCT item_id, movie_type FROM facts"
)


def distinct_user_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (user_id, actor) pairs used for candidate generation."""
    features_df = read_index(spark, data_dir, ACTOR).user_features()
    return features_df.select("user_id", col("feature").alias("actor"))


DISTINCT_USER_ACTOR_SQL = f"WITH {FACTS_CTE} SELECT DISTINCT user_id, actor FROM facts"


def union_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs before deduplication: one row per shared actor, plus one if any type is shared."""
    index = read_index(spark, data_dir)
    actor_index, type_index = (
        replace(index, item_features=index.item_features.filter(col("kind") == kind))
        for kind in (ACTOR, TYPE)
    )
    actor_matches_df = recommend.match_features(
        actor_index.user_features(), actor_index.item_features
    )
    return actor_matches_df.select(*USER_ITEM_KEY).unionByName(
        recommend.build_recommended_pairs(type_index)
    )


UNION_CANDIDATES_SQL = f"""
WITH {FACTS_CTE}
SELECT user_id, item_id FROM matches WHERE kind = 'actor'
UNION ALL SELECT DISTINCT user_id, item_id FROM matches WHERE kind = 'type'
"""


def recommend_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact recommendation count without enumerating the pairs for common features."""
    return reach.count_pairs(read_index(spark, data_dir)).toDF("n")


RECOMMEND_COUNT_SQL = f"WITH {FACTS_CTE} SELECT count(*) AS n FROM pairs"
