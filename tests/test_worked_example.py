"""End-to-end tests from raw lines to lookup responses, on a dataset small enough to verify by hand."""

from __future__ import annotations

import pytest

from matinee.plans import facts, lookup, reach, recommend
from matinee.plans.actions import (
    decode_action_lines,
    decode_actions,
    select_rejected_lines,
)
from matinee.plans.movies import decode_movies
from matinee.plans.tastes import TasteIndex
from matinee.sources.tables import MOVIE_SCHEMA
from tests.support import (
    assert_rows,
    to_multiset,
    make_df,
    make_lines_df,
    make_movie_line,
)

CATALOG_LINES = [
    make_movie_line("m1", "A|B", "x|y", name="N1"),
    make_movie_line("m2", "", "x", name=""),
    make_movie_line("m3", "A|", "z", name="N3"),
    make_movie_line("m4", "B", "", name="N4"),
    make_movie_line("m9", "A", "x", name="N9"),
    "",
    "   ",
    "m7_!_x",
]
VIEW_LOG_LINES = [
    "u1_!_m1",
    "u1_!_m1_!_extra",
    "u2_!_m3",
    "u3_!_m2",
    "u4_!_zz",
    "u5_!_m4",
    "u6_!_m5",
    "",
    "   ",
    "bad",
]


@pytest.fixture(scope="module")
def movies():
    return decode_movies(make_lines_df(*CATALOG_LINES)).union(
        make_df([("m5", "N5", ["A", None], ["y"])], MOVIE_SCHEMA)
    )


@pytest.fixture(scope="module")
def index(movies):
    return TasteIndex.build(decode_actions(make_lines_df(*VIEW_LOG_LINES)), movies)


def test_decode_movies_parses_catalog_lines():
    assert_rows(
        decode_movies(make_lines_df(*CATALOG_LINES)),
        [
            ("m1", "N1", ["A", "B"], ["x", "y"]),
            ("m2", "", [], ["x"]),
            ("m3", "N3", ["A", ""], ["z"]),
            ("m4", "N4", ["B"], []),
            ("m9", "N9", ["A"], ["x"]),
            ("m7", None, [], []),
        ],
    )


def test_only_single_field_lines_are_rejected():
    assert_rows(
        select_rejected_lines(decode_action_lines(make_lines_df(*VIEW_LOG_LINES))),
        [("bad",)],
    )


def test_expand_facts_keeps_duplicates_and_skips_movies_with_an_empty_array(movies):
    facts_df = facts.expand_facts(
        decode_actions(make_lines_df(*VIEW_LOG_LINES)), movies
    ).select(*facts.FACT_COLUMNS)
    assert to_multiset(facts_df) == {
        ("u1", "A", "x"): 2,
        ("u1", "A", "y"): 2,
        ("u1", "B", "x"): 2,
        ("u1", "B", "y"): 2,
        ("u2", "", "z"): 1,
        ("u2", "A", "z"): 1,
        ("u6", "A", "y"): 1,
        ("u6", None, "y"): 1,
    }


def test_recommends_only_watched_movies_with_complete_metadata(index):
    expected = [
        (user, item) for user in ("u1", "u2", "u6") for item in ("m1", "m3", "m5")
    ]
    assert_rows(recommend.build_recommended_pairs(index), expected)
    assert_rows(
        reach.preview_pairs(index, k=2), [(1, "u1", "m1", 9), (2, "u1", "m3", 9)]
    )


def test_null_actor_matches_nothing(index):
    assert_rows(recommend.find_unmatched_users(index), [("u6", None)])


def test_top_unseen_movie_has_highest_feature_overlap(index):
    assert_rows(
        reach.recommend_top_k_unseen(index, k=1),
        [("u1", 1, "m5", 2), ("u2", 1, "m1", 1), ("u6", 1, "m1", 2)],
    )


def test_explanations_list_shared_features_and_source_movie(index):
    explanations_df = recommend.explain_recommendations(index).filter("user_id = 'u1'")
    assert_rows(
        explanations_df,
        [("u1", "m3", ["A"], [], "m1"), ("u1", "m5", ["A"], ["y"], "m1")],
    )


def test_finds_cold_start_audience_for_unwatched_movie(index, movies):
    audience_df = recommend.find_cold_start_audience(index, movies)
    assert_rows(audience_df, [("m9", "u1", 2), ("m9", "u2", 1), ("m9", "u6", 1)])


def test_lookup_returns_recommendations_or_404(index):
    requests_df = make_df([("u1",), ("u3",), (None,)], "user_id string")
    responses_df = lookup.lookup_recommendations(
        requests_df, recommend.build_recommended_pairs(index)
    )
    assert_rows(
        responses_df,
        [("u1", 200, ["m1", "m3", "m5"]), ("u3", 404, []), (None, 404, [])],
    )
