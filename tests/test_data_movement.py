"""Tests that recommendations, graph traversals and the store avoid unnecessary data movement."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from matinee import settings
from matinee.jobs.export import export_sorted
from matinee.jobs.incremental_recommend import IncrementalRecommender
from matinee.jobs.publish import publish_store
from matinee.plans import reach, recommend
from matinee.plans.tastes import TasteIndex
from matinee.sources import keyed, scratch
from matinee.sources.tables import MOVIE_SCHEMA, PAIR_SCHEMA
from tests.support import Inbox, assert_rows, make_df, collect_rows

# Movies with adjacent IDs share actors, and odd-numbered movies are dramas.
MOVIES = {
    f"m{n}": ([f"a{n // 2}", f"b{n // 3}"], ["drama" if n % 2 else f"t{n}"])
    for n in range(24)
}
VIEWS = [(f"u{n // 2}", f"m{5 * n % 24}") for n in range(22)] + [
    ("crawler", f"m{n}") for n in range(12)
]


def compute_expected_pairs(
    views: list[tuple], ignored: frozenset = frozenset()
) -> set[tuple]:
    features = {
        item: {*MOVIES[item][0], *MOVIES[item][1]} - ignored for _, item in views
    }
    return {
        (user, item)
        for user, seen_item in views
        for item in features
        if features[seen_item] & features[item]
    }


def create_movies_df():
    return make_df(
        [(item, None, *feature_lists) for item, feature_lists in MOVIES.items()],
        MOVIE_SCHEMA,
    )


@pytest.fixture
def stored(configure, monkeypatch) -> dict:
    """Return a fresh scratch table registry, with the broadcast threshold set to zero."""
    configure({settings.BROADCAST_BYTES: 0})
    monkeypatch.setattr(scratch, "_tables", {})
    return scratch._tables


@pytest.fixture
def index(stored, large_groups) -> TasteIndex:
    return TasteIndex.build(make_df(VIEWS, PAIR_SCHEMA), create_movies_df())


def has_movie_pair_table(stored: dict) -> bool:
    return any({"route", "item_id"} <= set(table.columns) for table in stored)


def test_unscored_unseen_pairs_do_not_materialize_movie_pairs(index, stored):
    assert_rows(
        recommend.score_unseen_pairs(index, with_score=False),
        compute_expected_pairs(VIEWS) - set(VIEWS),
    )
    assert not has_movie_pair_table(stored)


def test_recommendations_use_id_lists_and_spread_skewed_user_across_partitions(
    index, stored
):
    rows = collect_rows(
        recommend.build_recommended_pairs(index).withColumn(
            "task", spark_partition_id()
        )
    )
    assert sorted(row[:2] for row in rows) == sorted(compute_expected_pairs(VIEWS))
    assert (
        len({partition_id for user, _, partition_id in rows if user == "crawler"}) > 2
    )
    assert not has_movie_pair_table(stored)


def test_export_partition_count_scales_with_data_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(settings, "_TASK_BYTES", 2000)
    pairs = [(str(n % 70), str(n)) for n in range(1000)]
    export_sorted(make_df(pairs, PAIR_SCHEMA), str(tmp_path))
    rows_by_file = [
        pq.read_table(file).to_pylist() for file in sorted(tmp_path.glob("*.parquet"))
    ]
    assert [tuple(row.values()) for rows in rows_by_file for row in rows] == sorted(
        pairs
    )
    assert len(rows_by_file) > 2 * settings.get_shuffle_partitions(spark)


def test_pair_count_uses_id_lists_for_large_and_small_groups(index, stored):
    assert_rows(reach.count_pairs(index), [(len(compute_expected_pairs(VIEWS)),)])
    assert not has_movie_pair_table(stored)


def test_exposure_uses_id_lists(index, stored):
    total_counts, unseen_counts = (
        Counter(item for _, item in pairs)
        for pairs in (
            compute_expected_pairs(VIEWS),
            compute_expected_pairs(VIEWS) - set(VIEWS),
        )
    )
    assert_rows(
        reach.compute_exposure(index, create_movies_df()),
        [(item, total_counts[item], unseen_counts[item]) for item in MOVIES],
    )
    assert not has_movie_pair_table(stored)


def test_exposure_lists_stay_compact_with_long_ids(stored):
    long_ids = {item: item.ljust(200, "x") for item in MOVIES}
    movies_df = make_df(
        [
            (long_ids[item], None, *feature_lists)
            for item, feature_lists in MOVIES.items()
        ],
        MOVIE_SCHEMA,
    )
    index = TasteIndex.build(
        make_df([(user, long_ids[item]) for user, item in VIEWS], PAIR_SCHEMA),
        movies_df,
    )
    total_counts, unseen_counts = (
        Counter(item for _, item in pairs)
        for pairs in (
            compute_expected_pairs(VIEWS),
            compute_expected_pairs(VIEWS) - set(VIEWS),
        )
    )
    assert_rows(
        reach.compute_exposure(index, movies_df),
        [(long_ids[item], total_counts[item], unseen_counts[item]) for item in MOVIES],
    )
    sizes = [scratch.size_of(table) for table in stored if "_pack" in table.columns]
    assert (
        0
        < sum(size.n_bytes for size in sizes)
        < 400 * sum(size.n_rows for size in sizes)
    )


def test_popular_movie_id_list_is_not_shuffled_per_viewer(stored, configure):
    configure({settings.BROADCAST_BYTES: 200, settings.LARGE_GROUP_SIZE: 10})
    views = VIEWS + [(f"fan{n}", "m2") for n in range(50)]
    index = TasteIndex.build(make_df(views, PAIR_SCHEMA), create_movies_df())
    assert_rows(recommend.build_recommended_pairs(index), compute_expected_pairs(views))
    [shuffled_users] = [
        collect_rows(table.select("user_id", "_is_heavy"))
        for table in stored
        if "_is_heavy" in table.columns
    ]
    assert ("crawler", True) in shuffled_users and any(
        not is_heavy for _, is_heavy in shuffled_users
    )
    assert not [
        user
        for user, is_heavy in shuffled_users
        if user.startswith("fan") and not is_heavy
    ]


@pytest.mark.parametrize("n_bytes", [0, 1 << 20])
def test_ids_with_special_characters_round_trip_through_delimited_lists(
    configure, large_groups, n_bytes
):
    configure({settings.BROADCAST_BYTES: n_bytes})
    items = ["", "|", "a|b", "%", "%0", "%1", "%01", "%|1", "\\", "é🎞"]
    movies_df = make_df(
        [(item, None, [f"a{n // 2}"], ["x"]) for n, item in enumerate(items)],
        MOVIE_SCHEMA,
    )
    index = TasteIndex.build(
        make_df([("fan", ""), *[("crawler", item) for item in items]], PAIR_SCHEMA),
        movies_df,
    )
    assert_rows(
        recommend.build_recommended_pairs(index),
        [(user, item) for user in ("fan", "crawler") for item in items],
    )


def test_recommendations_use_id_lists_after_dropping_common_features(index, stored):
    filtered_index = recommend.drop_common_features(index, max_items=3)
    assert_rows(
        recommend.build_recommended_pairs(filtered_index),
        compute_expected_pairs(VIEWS, ignored=frozenset(["drama"])),
    )
    assert not has_movie_pair_table(stored)


def test_publish_does_not_copy_inserted_pairs_to_scratch_tables(
    spark, tmp_path, stored
):
    store = keyed.open_recommendation_store(spark, f"{tmp_path}/store")
    recorder = Inbox(tmp_path / "inbox")
    publish_args = spark, "publish", store.path, f"{tmp_path}/progress"
    store.upsert(make_df([("u", "kept"), ("u", "gone")], PAIR_SCHEMA))
    publish_store(*publish_args, lambda batch: None, n_writers=1)
    new_pairs = [("u", str(n)) for n in range(100)]
    store.sync(
        make_df([("u", "kept"), ("u", None), *new_pairs, *new_pairs], PAIR_SCHEMA)
    )
    stored.clear()
    publish_store(*publish_args, recorder.receiver(), n_writers=2, n_parts=2)
    sent_rows = [tuple(row.values()) for batch in recorder.groups() for row in batch]
    assert sorted(sent_rows) == sorted(
        [("u", "gone", "delete"), *[(*pair, "insert") for pair in new_pairs]]
    )
    assert sum(table.size.n_rows for table in stored.values()) == 1


def test_deleted_and_reinserted_pair_produces_no_net_change(spark, tmp_path):
    store = keyed.open_recommendation_store(spark, str(tmp_path))
    for items in ("ab", "bc", "abd"):
        store.sync(make_df([("u", item) for item in items], PAIR_SCHEMA))
    assert_rows(store.changes_between(1, 3), [("u", "d", "insert")])


def test_bulk_append_writes_buckets_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "_MIN_ROWS_PER_FILE", 10)
    store = keyed.open_recommendation_store(spark, str(tmp_path))
    pairs = [(str(n), "m") for n in range(400)]
    store.append(scratch.materialize(make_df(pairs, PAIR_SCHEMA).repartition(2)))
    assert_rows(store.read(), pairs)
    bucket_df = store.near(make_df([("7",)], "user_id string"))
    assert ("7", "m") in collect_rows(bucket_df) and len(bucket_df.inputFiles()) == 2


def test_incremental_batches_do_not_materialize_user_feature_rows(
    spark, tmp_path, stored, large_groups
):
    recommender = IncrementalRecommender(spark, str(tmp_path))
    first_batch = VIEWS[:12]
    assert_rows(
        recommender.add(make_df(first_batch, PAIR_SCHEMA), create_movies_df()),
        compute_expected_pairs(first_batch),
    )
    new_pairs_df = recommender.add(
        make_df(VIEWS[10:], PAIR_SCHEMA), create_movies_df().limit(0)
    )
    assert_rows(
        new_pairs_df,
        compute_expected_pairs(VIEWS) - compute_expected_pairs(first_batch),
    )
    assert not [
        table for table in stored if {"user_id", "feature"} <= set(table.columns)
    ]
