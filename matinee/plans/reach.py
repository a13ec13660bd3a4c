"""Exact recommendation counts and rankings, without enumerating every user-item pair.

If a third of the movies share a type, all of them are recommended to nearly every user, so the pair
count grows quadratically. To avoid this, movies with the same set of common features form an item
group (the `shelf` column), and score the same for any user who shares no other feature with them.
Only pairs that share a rare feature are enumerated; the rest are handled once per user and group.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    conv,
    count,
    count_if,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    try_divide,
)

from matinee.operators.joins import fanout_join, lookup_join
from matinee.operators.ordered import first_k, list_heads, top_k, with_position
from matinee.operators.sets import set_fingerprint
from matinee.plans.actions import USER_ITEM_KEY, count_audiences
from matinee.plans.movies import FEATURE_COLUMNS
from matinee.plans.recommend import (
    count_shared_features,
    aggregate_unseen,
    score_unseen_pairs,
    find_matching_pairs,
    filter_unseen,
    with_item_id_features,
)
from matinee.plans.tastes import TasteIndex
from matinee.settings import get_shuffle_partitions
from matinee.sources.scratch import is_empty, materialize

# Number of low bits of `monotonically_increasing_id` that hold the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class _RecommendationSplit:
    """Recommendations split into common-feature item groups and a rare-feature index.

    `items` is (item_id, shelf) and `users` is (user_id, shelf, shelf_score), where `shelf` identifies
    the item group. `rare` is the index without the common features.
    """

    items: DataFrame
    users: DataFrame
    rare: TasteIndex


def count_users_per_item(index: TasteIndex) -> DataFrame:
    """Count the users each movie with indexed features is recommended to, as (item_id, n_recommended)."""
    split = _split_by_feature_frequency(index)
    n_users = count("*").alias("n_recommended")
    if split is None:
        return _count_users_by_surrogate_key(index)
    common_counts = lookup_join(
        split.items, split.users.groupBy("shelf").agg(n_users), "shelf"
    )
    routes = split.rare.routes()
    grouped_pairs, ungrouped_pairs = (
        find_matching_pairs(
            routes, lookup_join(split.rare.item_features, split.items, "item_id", how)
        )
        for how in ("left_semi", "left_anti")
    )
    pairs_with_group = lookup_join(grouped_pairs, split.items, "item_id")
    uncounted_pairs = lookup_join(
        pairs_with_group, split.users, ["user_id", "shelf"], "left_anti"
    )
    rare_counts = (
        ungrouped_pairs.unionByName(uncounted_pairs.drop("shelf"))
        .groupBy("item_id")
        .agg(n_users)
    )
    return (
        rare_counts.unionByName(common_counts.drop("shelf"))
        .groupBy("item_id")
        .agg(F.sum("n_recommended").alias("n_recommended"))
    )


def recommend_top_k_unseen(index: TasteIndex, k: int = 10) -> DataFrame:
    """Return each user's top `k` unseen movies by shared feature count, breaking ties by lowest id."""
    split = _split_by_feature_frequency(index)
    pairs = (
        score_unseen_pairs(index)
        if split is None
        else _generate_top_k_candidates(index, split, k)
    )
    ranked = top_k(pairs, ["user_id"], [desc("score"), "item_id"], k)
    return ranked.select("user_id", "rank_no", "item_id", "score")


def compute_exposure(index: TasteIndex, movies: DataFrame) -> DataFrame:
    """Count the users each catalogue movie is recommended to, and how many of them have not seen it."""
    # A movie with indexed features is recommended to all of its viewers, so they can be subtracted.
    reach = count_users_per_item(index).join(count_audiences(index.views), "item_id")
    counts = reach.select(
        col("item_id").alias("id"),
        "n_recommended",
        (col("n_recommended") - col("n_users")).alias("n_new"),
    )
    return movies.select("id").distinct().join(counts, "id", "left").fillna(0)


def count_pairs(index: TasteIndex) -> DataFrame:
    """Return a single row with `total_pairs`, the number of recommended pairs."""
    total = coalesce(F.sum("n_recommended"), lit(0))
    return count_users_per_item(index).agg(total.alias("total_pairs"))


def preview_pairs(index: TasteIndex, k: int = 10) -> DataFrame:
    """Return the first `k` pairs in lexicographic order, each with the total pair count."""
    # Every user with a fact row has at least one pair, so the first k pairs belong to the first k such users.
    usable_views = index.usable_views()
    first_users = usable_views.select("user_id").distinct().orderBy("user_id").limit(k)
    views = materialize(
        usable_views.join(broadcast(first_users), "user_id", "left_semi")
    )
    items = materialize(views.select("item_id").distinct())
    preview_index = TasteIndex(
        views, lookup_join(index.item_features, items, "item_id", "left_semi")
    )
    return first_k(
        find_matching_pairs(preview_index.routes(), index.item_features),
        USER_ITEM_KEY,
        k,
    ).select(
        col("rank_no").alias("row_no"),
        *USER_ITEM_KEY,
        count_pairs(index).scalar().alias("total_pairs"),
    )


def evaluate_holdout(index: TasteIndex, holdout_actions: DataFrame) -> DataFrame:
    """Compute precision and recall of the index's unseen recommendations against later, held-out actions."""
    holdout_pairs = materialize(
        filter_unseen(holdout_actions.select(*USER_ITEM_KEY).distinct(), index.views)
    )
    hits = (
        replace(index, views=holdout_pairs)
        .links()
        .join(index.user_features(), ["user_id", *FEATURE_COLUMNS], "left_semi")
        .select(*USER_ITEM_KEY)
        .distinct()
    )
    n_seen = index.usable_views().select(count("*")).scalar()
    counts = hits.agg(count("*").alias("n_hits")).select(
        (count_pairs(index).scalar() - n_seen).alias("n_recommended"),
        holdout_pairs.select(count("*")).scalar().alias("n_later"),
        "n_hits",
    )
    return counts.withColumns(
        {
            "hit_precision": try_divide("n_hits", "n_recommended"),
            "hit_recall": try_divide("n_hits", "n_later"),
        }
    )


def _count_users_by_surrogate_key(index: TasteIndex) -> DataFrame:
    """Count users per item from all pairs. The pairs are only counted, so short surrogate keys replace item ids."""
    n_partitions = get_shuffle_partitions(index.views.sparkSession)
    surrogate_id = (
        monotonically_increasing_id() % (1 << _ROW_BITS) * n_partitions
        + spark_partition_id()
    )
    items = index.item_features.select("item_id").distinct().coalesce(n_partitions)
    key_mapping = materialize(
        items.withColumn("code", conv(surrogate_id.cast("string"), 10, 36))
    )
    candidate_features = lookup_join(
        index.item_features, key_mapping, "item_id"
    ).select(col("code").alias("item_id"), *FEATURE_COLUMNS)
    pairs = find_matching_pairs(
        index.routes(), candidate_features, index.common_features
    )
    counts = pairs.groupBy(col("item_id").alias("code")).agg(
        count("*").alias("n_recommended")
    )
    return lookup_join(counts, key_mapping, "code").select("item_id", "n_recommended")


def _split_by_feature_frequency(index: TasteIndex) -> _RecommendationSplit | None:
    """Split the index into item groups and rare features. Return None if no feature is common."""
    common_features = index.common_features
    if is_empty(common_features):
        return None
    common_item_features = materialize(
        lookup_join(index.item_features, common_features, FEATURE_COLUMNS, "left_semi")
    )
    user_features = materialize(
        replace(index, item_features=common_item_features).user_features()
    )
    item_groups = materialize(
        common_item_features.groupBy("item_id").agg(
            set_fingerprint(*FEATURE_COLUMNS).alias("shelf")
        )
    )
    group_features = (
        lookup_join(common_item_features, item_groups, "item_id")
        .select("shelf", *FEATURE_COLUMNS)
        .distinct()
    )
    user_group_scores = materialize(
        fanout_join(
            user_features, group_features, FEATURE_COLUMNS, cluster_by="user_id"
        )
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("shelf_score"))
    )
    rare_item_features = lookup_join(
        index.item_features, common_features, FEATURE_COLUMNS, "left_anti"
    )
    return _RecommendationSplit(
        item_groups, user_group_scores, replace(index, item_features=rare_item_features)
    )


def _top_k_rare_feature_pairs(split: _RecommendationSplit, k: int) -> DataFrame:
    """Return the top `k` unseen pairs that share a rare feature per user and item group, with their total score.

    The group score is the same for all movies in a group, so they can be ranked before it is joined.
    """
    rare_index = with_item_id_features(split.rare)
    candidate_features = lookup_join(
        rare_index.item_features, split.items, "item_id", "left"
    )
    scored_pairs = count_shared_features(
        rare_index.routes(), candidate_features, ["shelf"], only_unseen=True
    )
    top_pairs = top_k(scored_pairs, ["user_id", "shelf"], [desc("score"), "item_id"], k)
    total_score = col("score") + coalesce("shelf_score", lit(0))
    return lookup_join(top_pairs, split.users, ["user_id", "shelf"], "left").select(
        *USER_ITEM_KEY, total_score.alias("score")
    )


def _generate_top_k_candidates(
    index: TasteIndex, split: _RecommendationSplit, k: int
) -> DataFrame:
    """Combine the top rare-feature pairs with enough of each item group to cover a user's top `k` unseen movies."""
    ranked_items = with_position(split.items, ["shelf"], ["item_id"], "position")
    seen_counts = (
        lookup_join(index.views, split.items, "item_id")
        .groupBy("user_id", "shelf")
        .count()
    )
    first_item_ids = materialize(
        split.items.groupBy("shelf").agg(F.min("item_id").alias("first_id"))
    )
    score_window = Window.partitionBy("user_id").orderBy(
        desc("shelf_score"), "first_id"
    )
    # The first movie of a fully unseen group outranks every movie in later groups that has no rare-feature match.
    n_preceding_unseen = count_if(isnull("count")).over(
        score_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_limits = (
        lookup_join(split.users, first_item_ids, "shelf")
        .join(seen_counts, ["user_id", "shelf"], "left")
        .withColumn("n_open", k - n_preceding_unseen)
        .filter(col("n_open") > 0)
        .select(
            "user_id",
            "shelf",
            "shelf_score",
            (coalesce("count", lit(0)) + col("n_open")).alias("depth"),
        )
    )
    group_candidates = list_heads(
        group_limits, ranked_items, ["shelf"]
    ).withColumnRenamed("shelf_score", "score")
    candidates = group_candidates.select(*USER_ITEM_KEY, "score").unionByName(
        _top_k_rare_feature_pairs(split, k)
    )
    candidates_and_views = candidates.unionByName(
        index.views.select(*USER_ITEM_KEY), allowMissingColumns=True
    )
    return aggregate_unseen(
        candidates_and_views, F.max("score").alias("score"), is_seen=isnull("score")
    )
