"""Test the physical plan properties that job performance depends on at scale."""

from __future__ import annotations

import pytest

from matinee.plans.facts import join_movies
from matinee.queries import action_log, catalog, lookups, market, recommendations, steps
from matinee.queries.inputs import read_actions, read_movies
from matinee.sources import scratch
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "query",
    [
        recommendations.recommend_top_ten,
        action_log.actions_with_movies,
        lookups.lookup_with_fallback,
        market.approx_price_quantiles,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(archive, query):
    plan = get_executed_plan(archive.run(query))
    assert not [
        operator
        for operator in ("Python", "CartesianProduct", "NestedLoopJoin")
        if operator in plan
    ]


def test_decoding_reads_one_column_without_shuffle(archive):
    plan = get_executed_plan(archive.run(catalog.decode_movie_fields))
    assert "ReadSchema: struct<line:string>" in plan
    assert "Exchange" not in plan


def test_facts_are_not_shuffled_for_small_catalogue(archive):
    assert "ShuffleQueryStage" not in get_executed_plan(
        archive.run(steps.explode_types)
    )


def test_recommendations_shuffle_only_before_fanout(archive):
    plan = get_executed_plan(archive.run(recommendations.recommend_pairs))
    assert plan.count("ShuffleQueryStage") == 1
    assert plan.rindex("BroadcastHashJoin") < plan.index("ShuffleQueryStage")


@pytest.mark.parametrize(
    "query", [recommendations.recommend_unseen, recommendations.recommend_reasons]
)
def test_watched_movies_are_excluded_without_shuffling_pairs(archive, configure, query):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    plan = get_executed_plan(archive.run(query))
    assert plan.count("ShuffleQueryStage") == 1
    assert plan.rindex("BroadcastHashJoin") < plan.index("ShuffleQueryStage")


@pytest.mark.parametrize(
    ("query", "n_copies"),
    [(action_log.actions_with_movies, 0), (recommendations.user_action_job, 1)],
)
def test_large_catalogue_causes_no_extra_action_log_materialization(
    archive, no_broadcasts, monkeypatch, query, n_copies
):
    row_counts, original_size_cls = [], scratch.Size
    monkeypatch.setattr(
        scratch,
        "Size",
        lambda *args: row_counts.append(args[0]) or original_size_cls(*args),
    )
    archive.run(query).count()
    n_lines = archive.table("action_lines").count()
    assert sum(0.9 * n_lines < n <= n_lines for n in row_counts) == n_copies


def test_join_movies_uses_aqe_skew_handling_for_popular_movie(
    larger_archive, no_broadcasts, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 256,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )
    actions_df = larger_archive.run(read_actions).repartition(8)
    assert "skew=true" in get_executed_plan(
        join_movies(actions_df, larger_archive.run(read_movies))
    )
