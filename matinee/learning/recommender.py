"""Item-based collaborative filtering (Deshpande and Karypis, 2004) using only user actions.

A movie's score is the sum of its similarities to the movies the user interacted with, plus its
popularity (the fraction of all users who viewed it). Unlike a latent factor model, this finds a
user's top movies without scoring every movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit

from matinee.functions.evaluation import deterministic_sum
from matinee.learning.artifacts import HOLDOUT_DAYS, ModelFolder
from matinee.operators.joins import lookup_join
from matinee.operators.ordered import list_heads, top_k, with_position
from matinee.plans.actions import USER_ITEM_KEY, decode_actions, split_holdout
from matinee.plans.neighbours import co_watched_movies, neighbour_votes
from matinee.plans.recommend import filter_unseen
from matinee.sources.scratch import materialize


def train(views: DataFrame, model: ModelFolder, n_neighbours: int = 20) -> None:
    """Compute and save each movie's popularity and nearest neighbours from deduplicated views."""
    n_users = views.select(count_distinct("user_id")).scalar()
    viewer_counts = views.groupBy("item_id").count()
    ranked = with_position(viewer_counts, [], [desc("count"), "item_id"], "position")
    popularity = model.save(
        "popularity",
        ranked.select("item_id", "position", (col("count") / n_users).alias("share")),
    )
    neighbour_popularity = popularity.select(col("item_id").alias("other_id"), "share")
    neighbours = co_watched_movies(views, n_neighbours).select(
        "item_id", "other_id", "similarity"
    )
    model.save("neighbours", lookup_join(neighbours, neighbour_popularity, "other_id"))


def get_popular_unseen(views: DataFrame, model: ModelFolder, k: int) -> DataFrame:
    """Return each user's `k` most popular unseen movies as materialized (user_id, item_id, share) rows."""
    candidate_limits = views.groupBy("user_id").agg((count("*") + k).alias("depth"))
    candidates = filter_unseen(
        list_heads(candidate_limits, model.load("popularity"), []), views
    )
    return materialize(
        top_k(candidates, ["user_id"], ["position"], k).select(*USER_ITEM_KEY, "share")
    )


def recommend(
    views: DataFrame, popular_unseen: DataFrame, model: ModelFolder, k: int
) -> DataFrame:
    """Return each user's top `k` unseen movies.

    A movie with no neighbour votes can only be recommended if it is in `popular_unseen`.
    """
    votes = neighbour_votes(views, model.load("neighbours"))
    neighbour_scores = votes.groupBy(*USER_ITEM_KEY).agg(
        (deterministic_sum(col("similarity")) + F.max("share")).alias("score")
    )
    scores = (
        _select_top_k(filter_unseen(neighbour_scores, views), k)
        .drop("rank_no")
        .unionByName(popular_unseen.withColumnRenamed("share", "score"))
        .groupBy(*USER_ITEM_KEY)
        .agg(F.max("score").alias("score"))
    )
    return _select_top_k(scores, k)


def train_and_recommend(
    action_lines: DataFrame, model: ModelFolder, k: int = 10
) -> DataFrame:
    """Train with the last week held out, report hits on the holdout set, and return the recommendations."""
    train_lines, holdout_lines = split_holdout(action_lines, HOLDOUT_DAYS)
    views = materialize(decode_actions(train_lines).select(*USER_ITEM_KEY).distinct())
    train(views, model)
    popular_unseen = get_popular_unseen(views, model, k)
    recommendations = materialize(recommend(views, popular_unseen, model, k))
    predictions = recommendations.select(
        *USER_ITEM_KEY, lit(True).alias("by_model")
    ).unionByName(popular_unseen.select(*USER_ITEM_KEY, lit(False).alias("by_model")))
    model.report(
        predictions.join(
            decode_actions(holdout_lines).select(*USER_ITEM_KEY).distinct(),
            USER_ITEM_KEY,
            "left_semi",
        ).agg(
            count_if("by_model").alias("model_hits"),
            count_if(~col("by_model")).alias("popularity_hits"),
        )
    )
    return recommendations


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    ranked = top_k(scores, ["user_id"], [desc("score"), "item_id"], k)
    return ranked.select("user_id", "rank_no", "item_id", "score")
