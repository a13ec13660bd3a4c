"""Verify exact results for groups whose pairwise expansion would produce billions of rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, format_string, lit

from matinee.plans import costars, reach
from matinee.plans.tastes import TasteIndex
from matinee.sources.scratch import materialize
from tests.support import assert_rows

SIZE = 50_000
FIRST, SECOND = "00000", "00001"


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(SIZE).select(format_string("%05d", "id").alias("id"))


@pytest.fixture(scope="module")
def dramas(ids):
    """Return movies that share one type and each have a unique actor."""
    return ids.withColumns({"actors": array("id"), "movie_type": lit(["drama"])})


def test_counts_and_ranks_recommendations_when_all_users_match_all_movies(ids, dramas):
    index = TasteIndex.build(ids.select("id", "id").toDF("user_id", "item_id"), dramas)
    assert_rows(reach.count_pairs(index), [(SIZE * SIZE,)])
    assert_rows(
        reach.recommend_top_k_unseen(index, k=1).groupBy("item_id").count(),
        [(FIRST, SIZE - 1), (SECOND, 1)],
    )


def test_top_k_unseen_prunes_candidate_groups_with_many_common_types(
    spark, large_groups, monkeypatch
):
    rng = random.Random(0)
    k = 4
    request_counts = []
    original_list_heads = reach.list_heads
    types = [f"t{n}" for n in range(12)]
    movies = {
        str(n): ([f"a{rng.randrange(200)}"], rng.sample(types, 3)) for n in range(400)
    }
    views = {
        str(n): rng.sample(list(movies), rng.choice([1, 2, 3, 30])) for n in range(60)
    }
    item_features = {
        item: {*movies[item][0], *movies[item][1]}
        for watched_items in views.values()
        for item in watched_items
    }
    expected = []
    for user, watched_items in views.items():
        user_features = set().union(*[item_features[item] for item in watched_items])
        scores = sorted(
            (-len(user_features & features), item)
            for item, features in item_features.items()
            if item not in watched_items
        )
        expected += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(scores[:k], 1)
        ]

    def list_heads_spy(requests_df, *args):
        request_counts.append(requests_df.count())
        return original_list_heads(requests_df, *args)

    monkeypatch.setattr(reach, "list_heads", list_heads_spy)
    actions = pa.Table.from_pylist(
        [{"user_id": user, "item_id": item} for user in views for item in views[user]]
    )
    catalog = pa.Table.from_pylist(
        [
            {"id": movie_id, "actors": cast, "movie_type": movie_types}
            for movie_id, (cast, movie_types) in movies.items()
        ]
    )
    index = TasteIndex.build(
        spark.createDataFrame(actions), spark.createDataFrame(catalog)
    )
    assert_rows(reach.recommend_top_k_unseen(index, k), expected)
    assert sum(request_counts) <= sum(
        k + len(watched_items) for watched_items in views.values()
    )


def test_page_rank_when_all_actors_share_one_cast(dramas):
    ranks_df = costars.compute_actor_pagerank(
        dramas.withColumn("id", lit("epic")), iterations=1
    )
    assert_rows(
        ranks_df.groupBy("n_costars").agg(count("*"), F.sum("score")),
        [(SIZE - 1, SIZE, 1.0)],
    )
