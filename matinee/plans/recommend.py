"""Content-based recommendations: watched movies that share an actor or a type with a user's own.

The functions here list every pair, so their work is proportional to their result.
`matinee.plans.reach` counts and ranks pairs without listing them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    row_number,
    sort_array,
    when,
)

from matinee.operators.joins import (
    SALT_COLUMN,
    two_hop_join,
    fanout_join,
    lookup_join,
    packed_join,
)
from matinee.plans.actions import USER_ITEM_KEY
from matinee.plans.movies import ACTOR, FEATURE_COLUMNS, TYPE, extract_movie_features
from matinee.plans.tastes import UserFeatureRoutes, TasteIndex
from matinee.settings import get_shuffle_partitions
from matinee.sources.scratch import materialize, project

_OWN_ID = "id"
_WORD_BITS = 64


def match_features(user_features: DataFrame, item_features: DataFrame) -> DataFrame:
    """One row per user, item and feature that they share.

    While the catalogue is small enough to broadcast, rows that come from `TasteIndex.links` are
    already partitioned by user, and the matches can be grouped into pairs without a shuffle.
    """
    return fanout_join(user_features, item_features, FEATURE_COLUMNS)


def match_routes(
    routes: UserFeatureRoutes,
    offers: DataFrame,
    *aggregates: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per user, route of theirs and offered item, with `aggregates` of the features that the two share.

    `offers` has distinct rows (item_id, kind, feature); its columns `keep` part an item's rows further.
    Features are matched on the catalogue alone, and the result can be grouped by `PAIR` and `LANE`
    without a shuffle.
    """
    keys = ["route", SALT_COLUMN, "item_id", *keep]
    shared = (
        fanout_join(routes.features, offers, FEATURE_COLUMNS)
        .withColumn(SALT_COLUMN, when(col("is_common"), F.hash("item_id")).otherwise(0))
        .repartition(get_shuffle_partitions(offers.sparkSession), "route", SALT_COLUMN)
    )
    reached = (
        shared.groupBy(*keys).agg(*aggregates)
        if aggregates
        else shared.select(*keys).distinct()
    )
    return packed_join(
        routes.users,
        reached.drop(SALT_COLUMN),
        "route",
        cluster_by="user_id",
        spread_by="item_id",
    )


def with_feature_bits(offers: DataFrame) -> DataFrame:
    """Give each feature of an item a `bit` of its own in a numbered `word`.

    A feature that a user meets on several routes sets the same bit each time, and so counts once.
    """
    place = (
        row_number().over(Window.partitionBy("item_id").orderBy(*FEATURE_COLUMNS)) - 1
    )
    bit = call_function("shiftleft", lit(1).cast("long"), col("_place") % _WORD_BITS)
    word = (col("_place") / _WORD_BITS).cast("int")
    return (
        offers.withColumn("_place", place)
        .withColumns({"word": word, "bit": bit})
        .drop("_place")
    )


def join_routes_to_items(
    routes: UserFeatureRoutes,
    offers: DataFrame,
    *keep: str,
    common: DataFrame | None = None,
) -> DataFrame:
    """Each user with the offered items to which their routes lead, and the columns `keep` of `routes.users`.

    Only ids are moved, so this is cheaper than `match_routes`. It can be grouped in the same way.
    Offers that are a whole index need not be counted again if its `common_features` are given as `common`.
    """
    users = project(routes.users, "user_id", "route", *keep)
    return two_hop_join(
        users,
        routes.features,
        offers,
        "route",
        FEATURE_COLUMNS,
        "item_id",
        cluster_by="user_id",
        large=common,
    )


def find_matching_pairs(
    routes: UserFeatureRoutes, offers: DataFrame, common: DataFrame | None = None
) -> DataFrame:
    """Each user and offered item that share a feature, once."""
    return (
        join_routes_to_items(routes, offers, common=common)
        .select(*USER_ITEM_KEY, SALT_COLUMN)
        .distinct()
        .drop(SALT_COLUMN)
    )


def count_shared_features(
    routes: UserFeatureRoutes,
    offers: DataFrame,
    keep: Sequence[str] = (),
    only_unseen: bool = False,
) -> DataFrame:
    """`sharing_pairs` with a `score`, the number of shared features. `only_unseen` needs `with_own_ids`."""
    offers = with_feature_bits(offers.select("item_id", *FEATURE_COLUMNS, *keep))
    scored = (
        match_routes(routes, offers, bit_or("bit").alias("bits"), keep=[*keep, "word"])
        .groupBy(*USER_ITEM_KEY, SALT_COLUMN, *keep, "word")
        .agg(
            bit_count(bit_or("bits")).alias("score"),
            bool_or(is_source_item()).alias("is_seen"),
        )
        .groupBy(*USER_ITEM_KEY, SALT_COLUMN, *keep)
        .agg(F.sum("score").alias("score"), bool_or("is_seen").alias("is_seen"))
    )
    return (scored.filter(~col("is_seen")) if only_unseen else scored).select(
        *USER_ITEM_KEY, *keep, "score"
    )


def score_pairs(index: TasteIndex) -> DataFrame:
    """Every recommended pair with its score. The user's own items are among them."""
    return count_shared_features(index.routes(), index.item_features)


def build_recommended_pairs(index: TasteIndex) -> DataFrame:
    """Every recommended (user_id, item_id), once."""
    return find_matching_pairs(
        index.routes(), index.item_features, index.common_features
    )


def filter_unseen(pairs: DataFrame, views: DataFrame) -> DataFrame:
    """The rows whose user has not acted on their item."""
    return pairs.join(views.select(*USER_ITEM_KEY), USER_ITEM_KEY, "left_anti")


def with_item_id_features(index: TasteIndex) -> TasteIndex:
    """The index in which each item also has its id as a feature, which only its own viewers share."""
    items = index.item_features.select("item_id").distinct()
    own = items.withColumns({"kind": lit(_OWN_ID), "feature": col("item_id")})
    return replace(
        index,
        item_features=materialize(
            index.item_features.unionByName(own, allowMissingColumns=True)
        ),
    )


def is_source_item() -> Column:
    """Whether a row of `match_routes` leads back to the watched item, as one always does `with_own_ids`."""
    return col("source") == col("item_id")


def aggregate_unseen(
    matches: DataFrame, *aggregates: Column, is_seen: Column | None = None
) -> DataFrame:
    """Aggregate the pairs of which no row `is_seen`: by default, `is_own_item`.

    A join with the views would shuffle the matches again, which are many times as large as any input.
    """
    seen = bool_or(is_source_item() if is_seen is None else is_seen).alias("is_seen")
    keys = (
        [*USER_ITEM_KEY, SALT_COLUMN]
        if SALT_COLUMN in matches.columns
        else USER_ITEM_KEY
    )
    return (
        matches.groupBy(*keys)
        .agg(seen, *aggregates)
        .filter(~col("is_seen"))
        .drop("is_seen", SALT_COLUMN)
    )


def score_unseen_pairs(index: TasteIndex, with_score: bool = True) -> DataFrame:
    """Every recommended pair with its score, except the items on which the user has acted.

    A caller who needs no score saves moving the shared features along with the pairs.
    """
    index = with_item_id_features(index)
    if not with_score:
        return aggregate_unseen(
            join_routes_to_items(
                index.routes(),
                index.item_features,
                "source",
                common=index.common_features,
            )
        )
    return count_shared_features(index.routes(), index.item_features, only_unseen=True)


def find_unmatched_users(index: TasteIndex) -> DataFrame:
    """(user_id, null) for each user who met a null actor or type, which can match nothing."""
    nameless = index.item_features.filter(col("feature").isNull()).select("item_id")
    users = (
        lookup_join(index.views, nameless, "item_id", "left_semi")
        .select("user_id")
        .distinct()
    )
    return users.withColumn("item_id", lit(None).cast("string"))


def drop_common_features(index: TasteIndex, max_items: int) -> TasteIndex:
    """The index without the actors and types that have more than `max_items` movies."""
    # Once they are measured, few common features are broadcast, and the index is not shuffled to lose them.
    common = materialize(
        index.feature_sizes()
        .filter(col("n_items") > max_items)
        .select(*FEATURE_COLUMNS)
    )
    rare = lookup_join(index.item_features, common, FEATURE_COLUMNS, "left_anti")
    return replace(index, item_features=materialize(rare))


def explain_recommendations(index: TasteIndex) -> DataFrame:
    """For each unseen pair, what it shares, and the least watched item that has any of it."""
    lists = {"shared_actors": ACTOR, "shared_types": TYPE}
    of_route = [
        sort_array(collect_list(when(col("kind") == kind, col("feature")))).alias(name)
        for name, kind in lists.items()
    ]
    of_pair = [
        sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in lists
    ]
    index = with_item_id_features(index)
    matches = match_routes(index.routes(), index.item_features, *of_route)
    return aggregate_unseen(matches, *of_pair, F.min("source").alias("because_item"))


def find_cold_start_audience(index: TasteIndex, movies: DataFrame) -> DataFrame:
    """Users who share features with a movie that nobody acted on, incomplete lines included."""
    watched = index.views.select("item_id").distinct()
    cold = lookup_join(extract_movie_features(movies), watched, "item_id", "left_anti")
    return count_shared_features(index.routes(), cold).select(
        "item_id", "user_id", "score"
    )
