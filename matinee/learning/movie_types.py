"""Predict a movie's type from the types its actors frequently appear in.

Each actor votes for the types of their other movies. A movie's own contribution is subtracted from
the counts, so the hit rate on labeled movies is a true leave-one-out metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    try_divide,
)

from matinee.functions.evaluation import deterministic_sum
from matinee.learning.artifacts import ModelFolder
from matinee.operators.joins import lookup_join
from matinee.operators.ordered import list_heads, with_position
from matinee.plans.facts import ACTOR_TYPE_KEY, build_movie_cells
from matinee.plans.movies import explode_distinct_elements
from matinee.sources.scratch import materialize


def predict_types(
    movies: DataFrame, model: ModelFolder, min_share: float = 0.02
) -> DataFrame:
    """Return (id, has_types, predicted_type, confidence) for each movie with actors and report the hit rate.

    A type is frequent for an actor if it covers at least `min_share` of their movies. The confidence
    is that share averaged over the cast. If the cast has no frequent types, the prediction falls
    back to the most common type among the other movies, with confidence 0.
    """
    movie_actors = materialize(explode_distinct_elements(movies, "actors", "actor"))
    movie_types = materialize(
        explode_distinct_elements(movies, "movie_type", "movie_type")
    )
    movie_actor_types = materialize(
        build_movie_cells(movies)
        .filter((col("actor") != "") & (col("movie_type") != ""))
        .select("item_id", *ACTOR_TYPE_KEY)
    )
    target_movies = materialize(
        _count_by_key(movie_actors, "item_id", "n_actors")
        .join(_count_by_key(movie_types, "item_id", "n_types"), "item_id", "left")
        .fillna(0)
    )
    frequent_types = model.save(
        "habits", _get_frequent_actor_types(movie_actor_types, min_share)
    )
    predictions = materialize(
        target_movies.join(
            _predict_by_cast_vote(
                movie_actors, movie_actor_types, frequent_types, min_share
            ),
            "item_id",
            "left",
        )
        .join(_predict_majority_baseline(target_movies, movie_types), "item_id", "left")
        .select(
            col("item_id").alias("id"),
            (col("n_types") > 0).alias("has_types"),
            coalesce("voted", "commonest").alias("predicted_type"),
            (coalesce("votes", lit(0.0)) / col("n_actors")).alias("confidence"),
        )
    )
    labels = movie_types.toDF("id", "predicted_type").withColumn("is_right", lit(True))
    evaluated = predictions.filter("has_types").join(
        labels, ["id", "predicted_type"], "left"
    )
    hit_rate = try_divide(count("is_right"), count("*"))
    model.report(
        evaluated.agg(count("*").alias("n_checked"), hit_rate.alias("hit_rate"))
    )
    return predictions


def _count_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(count_col))


def _get_frequent_actor_types(
    movie_actor_types: DataFrame, min_share: float
) -> DataFrame:
    """Return (actor, movie_type, n_movies, career) for types covering at least `min_share` of an actor's movies."""
    actor_totals = movie_actor_types.groupBy("actor").agg(
        count_distinct("item_id").alias("career")
    )
    actor_type_counts = movie_actor_types.groupBy(*ACTOR_TYPE_KEY).agg(
        count("*").alias("n_movies")
    )
    actor_type_stats = lookup_join(actor_type_counts, actor_totals, "actor")
    return actor_type_stats.filter(col("n_movies") / col("career") >= min_share)


def _leave_one_out(counts: DataFrame, contributions: DataFrame) -> DataFrame:
    """Decrement `n_movies` where the row's own movie contributed to the count."""
    flagged = counts.join(
        contributions.withColumn("own", lit(1)), contributions.columns, "left"
    )
    return flagged.withColumn("n_movies", col("n_movies") - coalesce("own", lit(0)))


def _predict_by_cast_vote(
    movie_actors: DataFrame,
    movie_actor_types: DataFrame,
    frequent_types: DataFrame,
    min_share: float,
) -> DataFrame:
    """Return (item_id, voted, votes), choosing the type with the highest total share across each movie's cast."""
    labeled_credits = movie_actor_types.select(
        "item_id", "actor", lit(1).alias("in_career")
    ).distinct()
    voters = movie_actors.join(labeled_credits, ["item_id", "actor"], "left").fillna(0)
    # Smooth by adding one to each actor's movie count, so a single credit does not imply certainty.
    share = col("n_movies") / (col("career") - col("in_career") + 1)
    top_vote = F.min(struct(-col("votes"), "movie_type"))
    return (
        _leave_one_out(lookup_join(voters, frequent_types, "actor"), movie_actor_types)
        .filter(share >= min_share)
        .groupBy("item_id", "movie_type")
        .agg(deterministic_sum(share).alias("votes"))
        .groupBy("item_id")
        .agg(top_vote["movie_type"].alias("voted"), F.max("votes").alias("votes"))
    )


def _predict_majority_baseline(
    target_movies: DataFrame, movie_types: DataFrame
) -> DataFrame:
    """Return (item_id, commonest) with the most common type among all other movies.

    Leaving out a movie with n types lowers only n counts, so only the top n + 1 types are candidates.
    """
    type_counts = _count_by_key(movie_types, "movie_type", "n_movies")
    ranked_types = with_position(
        type_counts, [], [desc("n_movies"), "movie_type"], "position"
    )
    candidate_limits = target_movies.select(
        "item_id", (col("n_types") + 1).alias("depth")
    )
    return (
        _leave_one_out(list_heads(candidate_limits, ranked_types, []), movie_types)
        .filter(col("n_movies") > 0)
        .groupBy("item_id")
        .agg(
            F.min(struct(-col("n_movies"), "movie_type"))["movie_type"].alias(
                "commonest"
            )
        )
    )
