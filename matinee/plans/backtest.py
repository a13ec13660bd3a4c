"""Backtest lookups against a recommendation store that is rebuilt nightly, for all dates at once.

More input never removes a recommendation, so each user-item pair has a first available date and no
nightly snapshot needs to be rebuilt. As in `matinee.plans.reach`, movies with the same high-frequency
features are counted as one group, identified by the `shelf` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, isnull, lit, stack

from matinee.functions.times import utc_date
from matinee.operators.joins import fanout_join, lookup_join
from matinee.operators.sets import find_large_groups, set_fingerprint
from matinee.plans.actions import USER_ITEM_KEY
from matinee.plans.lookup import decode_requests
from matinee.plans.movies import FEATURE_COLUMNS, stack_feature_lists, is_complete
from matinee.sources.scratch import materialize


def run_nightly_backtest(
    requests: DataFrame, actions: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return (request_id, n_served, n_missed), given actions and movie rows with their `file_date`.

    `n_served` counts the user's recommendations available before the request date, and `n_missed`
    counts those added by data from the request date itself.
    """
    request_date = utc_date("requested_at").alias("day")
    decoded_requests = materialize(
        decode_requests(requests).select("request_id", "user_id", request_date)
    )
    request_days = decoded_requests.select("user_id", "day", lit(0).alias("n_new"))
    daily_deltas = _count_daily_new_pairs(
        actions, movies, decoded_requests.select("user_id").distinct()
    )
    n_new = col("n_new")
    counts = (
        request_days.unionByName(daily_deltas)
        .groupBy("user_id", "day")
        .agg(F.sum(n_new).alias("n_new"))
        .withColumn(
            "n_served",
            F.sum(n_new).over(Window.partitionBy("user_id").orderBy("day")) - n_new,
        )
    )
    requests_with_counts = lookup_join(
        decoded_requests, counts, ["user_id", "day"], "left"
    )
    return requests_with_counts.select(
        "request_id", "n_served", n_new.alias("n_missed")
    ).fillna(0)


def _count_daily_new_pairs(
    actions: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return (user_id, day, n_new) deltas that sum to each user's number of new recommendations per day."""
    views = materialize(
        actions.groupBy(*USER_ITEM_KEY).agg(F.min("file_date").alias("seen"))
    )
    features = (
        movies.filter(is_complete())
        .select(col("id").alias("item_id"), "file_date", stack_feature_lists())
        .withColumn("feature", explode("features"))
        .groupBy("item_id", *FEATURE_COLUMNS)
        .agg(F.min("file_date").alias("listed"))
    )
    first_views = views.groupBy("item_id").agg(F.min("seen").alias("seen"))
    available_date = greatest("listed", "seen").alias("offered")
    item_features = materialize(
        lookup_join(features, first_views, "item_id").select(
            "item_id", *FEATURE_COLUMNS, available_date
        )
    )
    first_date = F.min(greatest("seen", "offered"))
    user_features = materialize(
        fanout_join(
            lookup_join(views, users, "user_id", "left_semi"),
            item_features,
            "item_id",
            cluster_by="user_id",
        )
        .groupBy("user_id", *FEATURE_COLUMNS)
        .agg(first_date.alias("seen"))
    )

    frequent_features = find_large_groups(item_features, FEATURE_COLUMNS)
    frequent_item_features = lookup_join(
        item_features, frequent_features, FEATURE_COLUMNS, "left_semi"
    )
    item_groups = materialize(
        frequent_item_features.groupBy("item_id").agg(
            set_fingerprint(*FEATURE_COLUMNS, "offered").alias("shelf")
        )
    )
    group_features = (
        lookup_join(frequent_item_features, item_groups, "item_id")
        .groupBy("shelf", *FEATURE_COLUMNS, "offered")
        .count()
    )
    group_matches = materialize(
        fanout_join(
            user_features, group_features, FEATURE_COLUMNS, cluster_by="user_id"
        )
        .groupBy("user_id", "shelf")
        .agg(first_date.alias("shelf_day"), F.max("count").alias("n_items"))
    )
    rare_item_features = lookup_join(
        lookup_join(item_features, frequent_features, FEATURE_COLUMNS, "left_anti"),
        item_groups,
        "item_id",
        "left",
    )
    rare_matches = (
        fanout_join(
            user_features, rare_item_features, FEATURE_COLUMNS, cluster_by="user_id"
        )
        .groupBy(*USER_ITEM_KEY, "shelf")
        .agg(first_date.alias("day"))
    )
    rare_match_counts = lookup_join(
        rare_matches.groupBy("user_id", "shelf", "day").count(),
        group_matches,
        ["user_id", "shelf"],
        "left",
    )
    # If a rare feature matches a movie before its group matches, subtract it on the group's date to avoid double counting.
    deltas = stack(lit(2), col("day"), col("count"), col("shelf_day"), -col("count"))
    adjustments = rare_match_counts.filter(
        isnull("shelf_day") | (col("day") < col("shelf_day"))
    ).select("user_id", deltas)
    return (
        group_matches.select("user_id", "shelf_day", "n_items")
        .union(adjustments)
        .toDF("user_id", "day", "n_new")
        .dropna()
    )
