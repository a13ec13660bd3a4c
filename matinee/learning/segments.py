"""Cluster users into segments with similar movie type preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from matinee.learning.artifacts import ModelFolder
from matinee.operators.joins import lookup_join
from matinee.operators.kmeans import k_means
from matinee.plans.movies import TYPE
from matinee.plans.tastes import TasteIndex, build_taste_profiles
from matinee.sources.scratch import materialize


def segment_users(
    actions: DataFrame, movies: DataFrame, model: ModelFolder, n_segments: int = 8
) -> DataFrame:
    """Cluster users with k-means and return (user_id, segment, distance).

    A user's vector holds their distinct movie count per type and is L2-normalized, so segments
    reflect what users watch rather than how much. Centroids are saved as (segment, movie_type, weight).
    """
    profiles = build_taste_profiles(TasteIndex.build(actions, movies, TYPE))
    counts = materialize(profiles.select("user_id", "feature", "n_items"))
    norms = counts.groupBy("user_id").agg(
        sqrt(F.sum(F.pow("n_items", 2))).alias("length")
    )
    vectors = lookup_join(counts, norms, "user_id").select(
        col("user_id").alias("id"),
        col("feature").alias("dimension"),
        (col("n_items") / col("length")).alias("weight"),
    )
    clusters = k_means(vectors, n_segments)
    model.save("centres", clusters.centres.toDF("segment", "movie_type", "weight"))
    return clusters.members.toDF("user_id", "segment", "distance")
