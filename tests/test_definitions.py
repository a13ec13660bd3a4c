"""Tests that compare each query with its reference SQL."""

from __future__ import annotations

import pytest

from matinee.queries import all_queries
from tests.support import get_reference_sql, collect_rows

QUERIES = all_queries()
QUERIES_WITH_DEFINITIONS = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]


def assert_matches_definition(dataset, name: str) -> None:
    dataset.assert_defined_by(
        dataset.run(QUERIES[name]), get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_reference_sql(archive, name):
    assert archive.sql(
        get_reference_sql(QUERIES[name])
    ), "the sample gives this query nothing to do"
    assert_matches_definition(archive, name)


@pytest.mark.parametrize(
    "name",
    [
        "actions_with_movies",
        "recommend_with_json_movies",
        "recommend_reasons",
        "recommend_lookup",
        "lookup_conversion",
        "actor_type_cube",
        "actor_costars",
    ],
)
def test_query_matches_reference_sql_with_broadcasts_disabled(
    archive, no_broadcasts, name
):
    assert_matches_definition(archive, name)


@pytest.mark.parametrize(
    "name",
    [
        "recommend_report",
        "recommend_top_ten",
        "recommend_exposure",
        "recommend_holdout_quality",
        "lookup_backtest",
        "similar_movies",
        "co_watched_movies",
        "type_affinity",
    ],
)
def test_query_matches_reference_sql_when_large_groups_skip_pair_expansion(
    archive, large_groups, name
):
    assert_matches_definition(archive, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(empty_archive, name):
    if name in QUERIES_WITH_DEFINITIONS:
        assert_matches_definition(empty_archive, name)
    else:
        assert collect_rows(empty_archive.run(QUERIES[name])) == []
