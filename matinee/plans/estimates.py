"""Low-cost approximate distinct counts using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from matinee.operators.joins import fanout_join, lookup_join
from matinee.plans.movies import FEATURE_COLUMNS, is_complete, extract_movie_features
from matinee.plans.recommend import match_features
from matinee.plans.tastes import TasteIndex
from matinee.sources.scratch import project

# 2 ** 13 registers give a standard error of 1.2% in at most 8 KB. Sketches of small sets stay compact and exact.
_REGISTER_BITS = 13


def estimate_feature_audience(actions: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct users per actor and per type by merging movie sketches instead of joining actions."""
    audience_sketches = actions.groupBy("item_id").agg(_build_hll_sketch("user_id"))
    return (
        lookup_join(
            extract_movie_features(movies.filter(is_complete())),
            audience_sketches,
            "item_id",
        )
        .groupBy(*FEATURE_COLUMNS)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"))
    )


def estimate_recommendation_counts(index: TasteIndex) -> DataFrame:
    """Estimate the number of recommended movies per user.

    Feature sketches are merged by `route`, then by user, without generating user-item pairs.
    """
    routes = index.routes()
    feature_sketches = index.item_features.groupBy(*FEATURE_COLUMNS).agg(
        _build_hll_sketch("item_id")
    )
    route_sketches = (
        match_features(routes.features, feature_sketches)
        .groupBy("route")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    return (
        fanout_join(
            project(routes.users, "user_id", "route"),
            route_sketches,
            "route",
            cluster_by="user_id",
        )
        .groupBy("user_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_items"))
    )


def build_daily_viewer_sketches(actions: DataFrame) -> DataFrame:
    """Build a sketch of distinct users per movie and day, returning (item_id, file_date, sketch)."""
    return actions.groupBy("item_id", "file_date").agg(_build_hll_sketch("user_id"))


def estimate_rolling_viewers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per movie over a rolling window of `days` days ending on each sketch's date."""
    rolling_window = (
        Window.partitionBy("item_id")
        .orderBy(unix_date("file_date"))
        .rangeBetween(1 - days, 0)
    )
    approx_users = hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window))
    return sketches.select("item_id", "file_date", approx_users.alias("approx_users"))


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first because sketches ignore the empty string, which is a valid id here.
    return hll_sketch_agg(xxhash64(column), _REGISTER_BITS).alias("sketch")
