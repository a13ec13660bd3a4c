"""Index for content-based recommendations, linking users to the actors and types of the movies they viewed."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from matinee.operators.joins import fanout_join, lookup_join
from matinee.operators.sets import find_large_groups
from matinee.plans.actions import count_views
from matinee.plans.movies import (
    ACTOR,
    FEATURE_COLUMNS,
    TYPE,
    feature_key,
    is_complete,
    extract_movie_features,
)
from matinee.sources.scratch import is_empty, materialize, project


class UserFeatureRoutes(NamedTuple):
    """User-to-feature mapping through an intermediate join key, `route`, with roughly one row per view.

    `users` is (user_id, route, source, n_items), where `source` is the lowest id and `n_items` the count
    of the user's items on that route. `features` is (route, kind, feature, is_common).
    """

    users: DataFrame
    features: DataFrame


@dataclass(frozen=True)
class TasteIndex:
    """Normalized form of the fact table, which can be derived by joining on `item_id`.

    `views` has one row per user and item. `item_features` has one row per actor and type of
    each movie with at least one action, taken from its complete catalogue rows only.
    """

    views: DataFrame
    item_features: DataFrame

    @classmethod
    def build(
        cls, actions: DataFrame, movies: DataFrame, kind: str | None = None
    ) -> TasteIndex:
        """Build the index in one pass over the actions. `kind` restricts the features to actors or types."""
        # Sorting by item improves compression, both on disk and in downstream shuffles.
        views = materialize(count_views(actions).sortWithinPartitions("item_id"))
        features = extract_movie_features(movies.filter(is_complete()))
        if kind is not None:
            features = features.filter(col("kind") == kind)
        watched_items = materialize(views.select("item_id").distinct())
        return cls(
            views,
            materialize(lookup_join(features, watched_items, "item_id", "left_semi")),
        )

    @cached_property
    def common_features(self) -> DataFrame:
        """Features with too many movies to self-join, as (kind, feature, n_members). Computed once."""
        return find_large_groups(self.item_features, FEATURE_COLUMNS)

    def links(self) -> DataFrame:
        """Join views to item features, returning one row per user, viewed item and feature."""
        return fanout_join(
            self.views, self.item_features, "item_id", cluster_by="user_id"
        )

    def user_features(self) -> DataFrame:
        """Return distinct (user_id, kind, feature) rows."""
        return self.links().select("user_id", *FEATURE_COLUMNS).distinct()

    def routes(self) -> UserFeatureRoutes:
        """Build the routes that join users to features.

        A movie's rare features share one route, so their matches are computed once for all its viewers.
        Each common feature has its own route, which avoids a self-join of its movies.
        """
        common_features = self.common_features
        user_columns = (
            "user_id",
            col("item_id").alias("source"),
            lit(1).alias("n_items"),
        )
        not_common = lit(False).alias("is_common")
        if is_empty(common_features):
            features = self.item_features.select(
                col("item_id").alias("route"), *FEATURE_COLUMNS, not_common
            )
            return UserFeatureRoutes(
                project(self.views, *user_columns, col("item_id").alias("route")),
                features,
            )
        rare_item_features, common_item_features = (
            lookup_join(self.item_features, common_features, FEATURE_COLUMNS, how)
            for how in ("left_anti", "left_semi")
        )
        common_routes = (
            replace(self, item_features=common_item_features)
            .links()
            .groupBy("user_id", feature_key().alias("route"))
            .agg(F.min("item_id").alias("source"), count("*").alias("n_items"))
        )
        # Feature keys never start with a colon, so this prefix prevents key collisions.
        item_route = concat(lit(":"), "item_id").alias("route")
        features = rare_item_features.select(
            item_route, *FEATURE_COLUMNS, not_common
        ).union(common_features.select(feature_key(), *FEATURE_COLUMNS, lit(True)))
        return UserFeatureRoutes(
            self.views.select(*user_columns, item_route).unionByName(common_routes),
            features,
        )

    def usable_views(self) -> DataFrame:
        """Return the views of items with indexed features. Only these produce fact rows."""
        items = self.item_features.select("item_id").distinct()
        return lookup_join(self.views, items, "item_id", "left_semi")

    def feature_sizes(self) -> DataFrame:
        """Count the items per feature, as (kind, feature, n_items)."""
        return self.item_features.groupBy(*FEATURE_COLUMNS).agg(
            count("*").alias("n_items")
        )


def build_feature_movie_index(index: TasteIndex) -> DataFrame:
    """Build an inverted index from each actor and type to the sorted ids of the movies recommended through it."""
    return index.item_features.groupBy(*FEATURE_COLUMNS).agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        count("*").alias("n_items"),
    )


def build_taste_profiles(index: TasteIndex) -> DataFrame:
    """Count the fact rows and distinct items per user and feature."""
    return (
        index.links()
        .groupBy("user_id", *FEATURE_COLUMNS)
        .agg(
            F.sum(col("n_actions") * col("facts_per_action")).alias("n_facts"),
            count("*").alias("n_items"),
        )
    )


def compute_favourites(index: TasteIndex) -> DataFrame:
    """Return each user's top actor and type by item count, with their distinct item, actor and type counts."""
    is_actor = col("kind") == ACTOR
    is_type = col("kind") == TYPE
    sort_key = struct(-col("n_items"), "feature")
    favourites = (
        build_taste_profiles(index)
        .groupBy("user_id")
        .agg(
            F.min(when(is_actor, sort_key))["feature"].alias("top_actor"),
            F.min(when(is_type, sort_key))["feature"].alias("top_type"),
            count_if(is_actor).alias("n_actors"),
            count_if(is_type).alias("n_types"),
        )
    )
    item_counts = (
        index.usable_views().groupBy("user_id").agg(count("*").alias("n_items"))
    )
    return favourites.join(item_counts, "user_id").select(
        "user_id", "top_actor", "top_type", "n_items", "n_actors", "n_types"
    )


def compute_feature_fanout(index: TasteIndex) -> DataFrame:
    """Count the candidate pairs each feature would generate, without enumerating them."""
    user_counts = (
        index.user_features().groupBy(*FEATURE_COLUMNS).agg(count("*").alias("n_users"))
    )
    fanout = materialize(
        user_counts.join(index.feature_sizes(), FEATURE_COLUMNS).withColumn(
            "n_pairs", col("n_users") * col("n_items")
        )
    )
    total_pairs = fanout.select(F.sum(col("n_pairs").cast("double"))).scalar()
    return fanout.withColumn("pair_share", col("n_pairs") / total_pairs)
