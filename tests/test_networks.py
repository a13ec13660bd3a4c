"""Compare graph jobs with textbook algorithms on adjacency matrices."""

from __future__ import annotations

import random

import numpy as np
import pytest

from matinee.operators import components
from matinee.plans import costars
from matinee.settings import BROADCAST_BYTES, LARGE_GROUP_SIZE
from matinee.sources.tables import MOVIE_SCHEMA
from tests.support import assert_rows, make_df, collect_rows, group_into_sets


def random_catalog() -> list[tuple]:
    rng = random.Random(7)
    actors = [f"a{n}" for n in range(45)]
    casts = [rng.sample(actors, rng.choice([1, 2, 2, 3, 6])) for _ in range(30)]
    return [
        (f"m{n}", None, cast, [f"t{rng.randrange(25)}"]) for n, cast in enumerate(casts)
    ] + [
        ("m0", None, ["a1", "a1", ""], []),
        ("", None, ["", "soloist"], [""]),
        ("named like a type", None, ["t1"], ["a1"]),
        ("island", None, ["p", "q"], []),
        ("island", None, ["p", "q"], []),
        ("bare", None, [], []),
    ]


CATALOG = random_catalog()
CAST_BY_MOVIE = group_into_sets(
    (movie, actor) for movie, _, actors, _ in CATALOG for actor in actors if actor
)
COSTARS_INCLUDING_SELF = group_into_sets(
    (a, b) for cast in CAST_BY_MOVIE.values() for a in cast for b in cast
)
COSTARS = {
    actor: neighbours - {actor}
    for actor, neighbours in sorted(COSTARS_INCLUDING_SELF.items())
}


def extract_features(catalog: list[tuple]) -> dict[str, set]:
    features = {movie: set() for movie, *_ in catalog}
    for movie, _, actors, types in catalog:
        features[movie] |= {("actor", actor) for actor in actors} | {
            ("type", name) for name in types
        }
    return features


@pytest.mark.parametrize("large_group", [2, 1000])
def test_page_rank_matches_power_iteration(configure, large_group):
    configure({LARGE_GROUP_SIZE: large_group})
    adjacency = np.array(
        [[other in COSTARS[actor] for other in COSTARS] for actor in COSTARS]
    )
    degrees, n = adjacency.sum(axis=1), len(COSTARS)
    scores = np.full(n, 1 / n)
    for _ in range(6):
        contributions = adjacency @ (scores / np.maximum(degrees, 1))
        scores = 0.15 / n + 0.85 * (contributions + scores[degrees == 0].sum() / n)
    ranks_df = costars.compute_actor_pagerank(
        make_df(CATALOG, MOVIE_SCHEMA), iterations=6
    )
    assert_rows(ranks_df, zip(COSTARS, degrees.tolist(), scores.tolist()))


def test_degrees_of_separation_match_breadth_first_search():
    source = min(COSTARS, key=lambda actor: (-len(COSTARS[actor]), actor))
    visited, frontier, distance = {source: (0, None)}, {source}, 0
    while frontier:
        distance += 1
        next_frontier = {
            actor
            for actor in COSTARS
            if actor not in visited and COSTARS[actor] & frontier
        }
        visited |= {
            actor: (distance, min(COSTARS[actor] & frontier)) for actor in next_frontier
        }
        frontier = next_frontier
    expected = [(actor, *visited.get(actor, (None, None))) for actor in COSTARS]
    assert_rows(
        costars.compute_degrees_of_separation(make_df(CATALOG, MOVIE_SCHEMA)), expected
    )


def test_small_graph_is_contracted_until_no_edges_remain(monkeypatch):
    edge_counts = []
    original_distinct_edges = components._distinct_edges

    def distinct_edges_spy(*args):
        edges_df = original_distinct_edges(*args)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(components, "_distinct_edges", distinct_edges_spy)
    input_edges_df = make_df(
        [(n, n + 1) for n in range(11) if n != 5], "node long, other long"
    )
    component_ids = dict(collect_rows(components.components_of_edges(input_edges_df)))
    assert (edge_counts[0], edge_counts[-1]) == (10, 0)
    assert (
        component_ids == {n: component_ids[n // 6 * 6] for n in range(12)}
        and component_ids[0] < 6 <= component_ids[6]
    )


def test_detects_communities_despite_cross_community_edges():
    rng = random.Random(8)
    communities = [[f"{prefix}{n}" for n in range(8)] for prefix in "abcd"]
    casts = [rng.sample(community, 4) for community in communities for _ in range(15)]
    casts += [["a0", "b0"], ["b1", "c1"], ["c2", "d2"], ["soloist", ""]]
    movies_df = make_df(
        [(str(n), None, cast, []) for n, cast in enumerate(casts)], MOVIE_SCHEMA
    )
    expected = [
        (actor, community[0], 8) for community in communities for actor in community
    ]
    assert_rows(
        costars.detect_communities(movies_df), [*expected, ("soloist", "soloist", 1)]
    )
