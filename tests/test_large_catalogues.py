"""Test shuffle, storage and broadcast behaviour when the catalogue is too large to broadcast."""

from __future__ import annotations

import gzip
import json
import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from matinee.jobs.user_actions import write_facts
from matinee.operators.joins import SALT_COLUMN, packed_join
from matinee.operators.network import Network, page_rank
from matinee.plans import estimates, reach, recommend
from matinee.plans.tastes import TasteIndex
from matinee.queries import all_queries
from matinee.settings import BROADCAST_BYTES, LARGE_GROUP_SIZE
from matinee.sources import scratch
from matinee.sources.tables import MOVIE_SCHEMA, PAIR_SCHEMA
from matinee.streaming.actions import ActionAnalytics
from tests.support import (
    assert_rows,
    get_reference_sql,
    get_executed_plan,
    make_df,
    make_lines_df,
    collect_rows,
    group_into_sets,
)

RNG = random.Random(3)
ACTORS = [f"a{n}" for n in range(200)]
TYPES = [f"t{n}" for n in range(8)]
# The first two casts are large enough to need multi-word bitmasks.
MOVIES = {
    f"m{n}": (RNG.sample(ACTORS, 150 if n < 2 else 3), RNG.sample(TYPES, 2))
    for n in range(40)
}
WATCHED_BY_USER = {
    f"u{n}": RNG.sample(list(MOVIES), 30 if n == 0 else 3) for n in range(40)
}
ITEM_FEATURES = {
    item: {*MOVIES[item][0], *MOVIES[item][1]}
    for items in WATCHED_BY_USER.values()
    for item in items
}
USER_FEATURES = group_into_sets(
    (user, feature)
    for user, items in WATCHED_BY_USER.items()
    for item in items
    for feature in ITEM_FEATURES[item]
)
SHARED_FEATURES = {
    (user, item): shared
    for user in USER_FEATURES
    for item in ITEM_FEATURES
    if (shared := USER_FEATURES[user] & ITEM_FEATURES[item])
}
UNWATCHED_SHARED_FEATURES = {
    (user, item): shared
    for (user, item), shared in SHARED_FEATURES.items()
    if item not in WATCHED_BY_USER[user]
}


@pytest.fixture
def stored(configure, monkeypatch) -> dict:
    """Set the broadcast threshold to zero and return an isolated scratch table registry."""
    configure({BROADCAST_BYTES: 0})
    monkeypatch.setattr(scratch, "_tables", {})
    return scratch._tables


@pytest.fixture
def index(stored, configure) -> TasteIndex:
    """Build an index in which most movie types are common features and actors are rare features."""
    configure({LARGE_GROUP_SIZE: 8})
    views_df = make_df(
        [(user, item) for user, items in WATCHED_BY_USER.items() for item in items],
        PAIR_SCHEMA,
    )
    return TasteIndex.build(
        views_df,
        make_df(
            [(item, None, *feature_lists) for item, feature_lists in MOVIES.items()],
            MOVIE_SCHEMA,
        ),
    )


def has_user_actor_rows(stored: dict) -> bool:
    user_feature_tables = [
        table
        for table in stored
        if {"user_id", "kind", "feature"} <= set(table.columns)
    ]
    return any(
        not table.filter("kind = 'actor'").isEmpty() for table in user_feature_tables
    )


def test_packed_join_keeps_all_matches_and_distributes_skewed_user(
    stored, large_groups
):
    left_rows = [("crawler", key) for key in range(200)] + [
        ("fan", 0),
        ("fan", 0),
        (None, 1),
        ("lost", None),
    ]
    right_rows = [
        (key, key + n) for key in range(200) for n in range(20 if key == 0 else 2)
    ] + [(1, 1), (None, 0)]
    input_dfs = make_df(left_rows, "user string, key int"), make_df(
        right_rows, "key int, item int"
    )
    joined_df = packed_join(*input_dfs, "key", cluster_by="user", spread_by="item")
    expected = [
        (user, item)
        for user, key in left_rows
        for right_key, item in right_rows
        if key is not None and key == right_key
    ]
    assert_rows(joined_df.select("user", "item"), expected)
    assert (
        max(n for _, n in collect_rows(joined_df.groupBy(spark_partition_id()).count()))
        < len(expected) / 3
    )
    plan = get_executed_plan(joined_df.groupBy("user", SALT_COLUMN, "item").count())
    assert plan.index("Generate") < plan.index("ShuffleQueryStage")


def test_explanations_deduplicate_features_across_watched_movies(index, stored):
    expected = []
    for (user, item), shared in UNWATCHED_SHARED_FEATURES.items():
        source_item = min(
            watched_item
            for watched_item in WATCHED_BY_USER[user]
            if ITEM_FEATURES[watched_item] & shared
        )
        expected.append(
            (
                user,
                item,
                sorted(shared & {*ACTORS}),
                sorted(shared & {*TYPES}),
                source_item,
            )
        )
    assert_rows(recommend.explain_recommendations(index), expected)
    assert not has_user_actor_rows(stored)


def test_top_k_unseen_scores_include_all_actors_in_large_casts(index, stored):
    expected = []
    for user in WATCHED_BY_USER:
        scores = sorted(
            (-len(shared), item)
            for (other_user, item), shared in UNWATCHED_SHARED_FEATURES.items()
            if other_user == user
        )
        expected += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(scores[:3], 1)
        ]
    assert_rows(reach.recommend_top_k_unseen(index, 3), expected)
    assert not has_user_actor_rows(stored)


def test_streamed_facts_are_compressed(spark, tmp_path):
    job = ActionAnalytics(
        spark, str(tmp_path), make_df([("m", None, ["A"], ["x"])], MOVIE_SCHEMA)
    )
    job.apply(make_lines_df("u_!_m"), 0)
    output_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("facts/*/part-*")
    )
    assert json.loads(output_bytes) == {"user_id": "u", "actor": "A", "movie_type": "x"}


def test_write_facts_compresses_output(tmp_path):
    write_facts(
        make_df([("u", "m")], PAIR_SCHEMA),
        make_df([("m", None, ["A"], ["x"])], MOVIE_SCHEMA),
        str(tmp_path),
    )
    output_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("part-*")
    )
    assert json.loads(output_bytes) == {"user_id": "u", "actor": "A", "movie_type": "x"}


def test_page_rank_does_not_broadcast_scores():
    network = Network(
        make_df([("a", 1), ("b", 1), ("b", 2), ("c", 2)], "node string, group int")
    )
    ranks_df = page_rank(network, iterations=1, damping=1.0)
    assert_rows(ranks_df, [("a", 1, 1 / 6), ("b", 2, 2 / 3), ("c", 1, 1 / 6)])
    assert "Broadcast" not in get_executed_plan(ranks_df)


def test_sketches_are_merged_by_movie_before_joining_users(index, stored):
    assert_rows(
        estimates.estimate_recommendation_counts(index),
        [
            (user, len(items))
            for user, items in group_into_sets(SHARED_FEATURES).items()
        ],
    )
    assert not has_user_actor_rows(stored)


@pytest.mark.parametrize(
    "name",
    [
        "recommend_unseen",
        "recommend_with_json_movies",
        "recommend_pairs",
        "recommend_report",
        "user_action_job",
        "recommend_sorted_export",
        "recommend_count",
        "recommend_exposure",
        "user_erasure",
        "recommend_without_common_features",
        "recommend_store_publish",
    ],
)
def test_feature_matching_does_not_materialize_user_features(archive, stored, name):
    query = all_queries()[name]
    archive.assert_defined_by(archive.run(query), get_reference_sql(query))
    assert not [
        table for table in stored if {"user_id", "feature"} <= set(table.columns)
    ]


def test_drop_common_features_avoids_sort_merge_join(index, configure, monkeypatch):
    configure({BROADCAST_BYTES: 1000, "spark.sql.autoBroadcastJoinThreshold": 0})
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return scratch.materialize(df)

    monkeypatch.setattr(recommend, "materialize", materialize_spy)
    items_by_feature = group_into_sets(
        (feature, item)
        for item, features in ITEM_FEATURES.items()
        for feature in features
    )
    expected = [
        pair
        for pair, shared in SHARED_FEATURES.items()
        if any(len(items_by_feature[feature]) <= 8 for feature in shared)
    ]
    assert_rows(
        recommend.build_recommended_pairs(
            recommend.drop_common_features(index, max_items=8)
        ),
        expected,
    )
    assert plans and not any("SortMergeJoin" in plan for plan in plans)
