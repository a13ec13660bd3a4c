"""Compare set similarity and frequent itemset mining with brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from matinee.operators import tag_search
from matinee.operators.itemsets import find_frequent_itemsets
from matinee.operators.similarity import find_most_similar, find_similar_pairs
from matinee.settings import LARGE_GROUP_SIZE
from tests.support import assert_rows, make_df


def random_sets(n_sets: int, n_elements: int) -> dict[str, set[str]]:
    """Generate sets with skewed element frequencies, plus a duplicate, a disjoint set and a superset."""
    rng = random.Random(n_sets)
    elements = ["", *map(str, range(1, n_elements))]
    weights = [1 / (rank + 1) for rank in range(n_elements)]
    sets = {
        str(n): set(rng.choices(elements, weights, k=rng.randint(1, 12)))
        for n in range(n_sets)
    }
    return sets | {"": sets["0"], "loner": {"unique"}, "all": set(elements)}


def members(sets: dict[str, set[str]], schema: str = "id string, element string"):
    return make_df(
        [(set_id, element) for set_id in sets for element in sorted(sets[set_id])],
        schema,
    )


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    ("large_group", "block"), [(1, 2048), (1, 7), (8, 12), (1000, 2048)]
)
def test_most_similar_is_exact_across_common_element_thresholds(
    configure, monkeypatch, large_group, block
):
    configure({LARGE_GROUP_SIZE: large_group})
    monkeypatch.setattr(tag_search, "_SHAPES_PER_BLOCK", block)
    sets = random_sets(90, 60)
    expected = []
    for set_id, elements in sets.items():
        candidates = sorted(
            (-jaccard(elements, sets[other_id]), other_id)
            for other_id in sets
            if other_id != set_id and elements & sets[other_id]
        )
        for rank, (neg_similarity, other_id) in enumerate(candidates[:4], start=1):
            expected.append(
                (
                    set_id,
                    rank,
                    other_id,
                    len(elements & sets[other_id]),
                    -neg_similarity,
                )
            )
    neighbours_df = find_most_similar(members(sets), k=4)
    assert_rows(
        neighbours_df.select("id", "rank_no", "other_id", "n_shared", "similarity"),
        expected,
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 1), (0.3, 4), (1.0, 1)])
def test_similar_pairs_match_brute_force(threshold, min_size):
    sets = random_sets(120, 25)
    eligible_ids = sorted(set_id for set_id in sets if len(sets[set_id]) >= min_size)
    scored_pairs = [
        (a, b, jaccard(sets[a], sets[b])) for a, b in combinations(eligible_ids, 2)
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert expected
    assert_rows(find_similar_pairs(members(sets), threshold, min_size), expected)


@pytest.mark.parametrize("large_group", [4, 1000])
def test_frequent_itemset_support_includes_large_baskets(configure, large_group):
    configure({LARGE_GROUP_SIZE: large_group})
    baskets = random_sets(60, 11)
    support_counts = Counter(
        itemset
        for items in baskets.values()
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (itemset, support)
        for itemset, support in support_counts.items()
        if support >= 8
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert_rows(
        find_frequent_itemsets(members(baskets, "basket string, item string"), 8),
        expected,
    )
