"""The co-star network: actors are linked when they appear in the same movie."""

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
    monotonically_increasing_id,
    struct,
)

from matinee.operators.communities import label_communities
from matinee.operators.components import breadth_first_search
from matinee.operators.joins import fanout_join, lookup_join
from matinee.operators.network import Network, page_rank
from matinee.operators.sets import set_fingerprint
from matinee.plans.actions import USER_ITEM_KEY
from matinee.plans.movies import explode_distinct_elements
from matinee.sources.scratch import materialize

_ACTOR_PAIR_KEY = ["actor_a", "actor_b"]


def build_costar_pairs(actions: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every pair of co-stars, with counts of their shared movies and those movies' distinct viewers.

    Most pairs in a cast share the same movies, so viewers are counted once per distinct movie set.
    This avoids a viewers-by-pairs row explosion for popular movies with large casts.
    """
    casts = materialize(explode_distinct_elements(movies, "actors", "actor_b"))
    actor_pairs = materialize(
        fanout_join(
            casts.withColumnRenamed("actor_b", "actor_a"),
            casts,
            "item_id",
            cluster_by="actor_a",
        ).filter(col("actor_a") < col("actor_b"))
    )
    pair_stats = materialize(
        actor_pairs.groupBy(*_ACTOR_PAIR_KEY).agg(
            count("*").alias("n_movies"), set_fingerprint("item_id").alias("movie_set")
        )
    )
    representative_pairs = pair_stats.groupBy("movie_set").agg(
        F.min(struct(*_ACTOR_PAIR_KEY)).alias("duo")
    )
    movie_set_items = lookup_join(
        actor_pairs, representative_pairs.select("movie_set", "duo.*"), _ACTOR_PAIR_KEY
    ).drop(*_ACTOR_PAIR_KEY)
    audiences = (
        fanout_join(
            actions.select(*USER_ITEM_KEY).distinct(),
            movie_set_items,
            "item_id",
            cluster_by="user_id",
        )
        .groupBy("movie_set")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    pairs_with_audience = lookup_join(pair_stats, audiences, "movie_set", "left")
    return pairs_with_audience.select(
        *_ACTOR_PAIR_KEY, "n_movies", coalesce("n_users", lit(0)).alias("n_users")
    )


def compute_actor_pagerank(
    movies: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the co-star network, returning (actor, n_costars, score)."""
    casts = _build_cast_memberships(movies).withColumnRenamed("node", "actor")
    # Every iteration shuffles the edges, so use numeric ids, which take far less space than names.
    actor_ids = materialize(
        casts.select("actor")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    ranks = page_rank(
        Network(lookup_join(casts, actor_ids, "actor").drop("actor")),
        iterations,
        damping,
    )
    return lookup_join(ranks, actor_ids, "node").select(
        "actor", col("degree").alias("n_costars"), "score"
    )


def compute_degrees_of_separation(movies: DataFrame) -> DataFrame:
    """Return each actor's distance to the actor with the most co-stars, and the next hop on a shortest path."""
    casts = _build_cast_memberships(movies)
    actor_degrees = Network(casts).degrees
    source_node = actor_degrees.orderBy(desc("degree"), "node").limit(1)
    distances = actor_degrees.join(
        breadth_first_search(casts, source_node), "node", "left"
    )
    return distances.select(col("node").alias("actor"), "distance", "via")


def detect_communities(movies: DataFrame) -> DataFrame:
    """Detect communities of actors who mostly work together, returning (actor, community_id, community_size).

    The community id is its lexicographically smallest actor name.
    """
    labels = label_communities(_build_cast_memberships(movies))
    communities = labels.groupBy("label").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    return lookup_join(labels, communities, "label").select(
        col("node").alias("actor"), "community_id", "community_size"
    )


def _build_cast_memberships(movies: DataFrame) -> DataFrame:
    return materialize(
        explode_distinct_elements(movies, "actors", "node").withColumnRenamed(
            "item_id", "group"
        )
    )
