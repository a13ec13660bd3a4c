from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from matinee.llm import set_join
from matinee.llm.divide_skip import InvertedIndex
from matinee.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)

# Near-duplicate clusters above and below the thresholds, and a transitive chain whose endpoints share no words.
NEAR_DUPLICATE_ROWS = [
    (
        100 + n,
        replace_random_words(generate_text(n % 4 + 50, 60 + 30 * (n % 4)), n, n % 5),
    )
    for n in range(120)
]
CHAINED_ROWS = [
    (300 + n, " ".join(f"w{k}" for k in range(3 * n, 3 * n + 50))) for n in range(40)
]
ROWS = EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS + CHAINED_ROWS


def shingles(text, size):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    )


def similarity(a, b):
    return Fraction(len(a & b), len(a | b) or 1)


def brute_force_near_duplicates(rows, size, threshold):
    shingle_sets = [shingles(row[1], size) for row in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and similarity(
            shingle_sets[a], shingle_sets[b]
        ) >= Fraction(str(threshold)):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, shingle_set, label in zip(rows, shingle_sets, labels):
        doc_ids = [
            other[0] for other, other_label in zip(rows, labels) if other_label == label
        ]
        yield row[0], len(shingle_set), min(
            (n for n in doc_ids if n is not None), default=None
        ), len(doc_ids)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 10), Fraction(1, 2), Fraction(17, 20), Fraction(1)]
)
def test_inverted_index_search_matches_brute_force(threshold):
    rng = np.random.default_rng(1)
    sets = sorted(
        (np.flatnonzero(rng.random(30) < rng.random()) for _ in range(150)), key=len
    )[10:]
    index = InvertedIndex(sets, map(len, sets), threshold)
    for stop, query in enumerate(sets):
        overlaps = {
            n: len(set(query) & set(other)) for n, other in enumerate(sets[:stop])
        }
        expected = [
            (n, k)
            for n, k in overlaps.items()
            if similarity(set(query), set(sets[n])) >= threshold
        ]
        assert list(index.search(query, len(query), stop)) == expected


def test_similarity_threshold_is_inclusive():
    words = [f"w{n}" for n in range(20)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:17]).upper()),
        (3, " ".join(words[4:])),
    ]
    assert to_multiset(
        find_near_duplicate_groups(make_documents_df(rows), 1, 0.85)
    ) == to_multiset([(1, 20, 1, 2), (2, 17, 1, 2), (3, 16, 3, 1)])


@pytest.mark.parametrize(
    ("size", "threshold", "cell_size"), [(4, 0.85, 1 << 17), (5, 0.8, 400)]
)
def test_groups_match_brute_force_across_blocks_and_cells(
    small_blocks, size, threshold, cell_size
):
    groups = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(ROWS)), size, threshold, cell_size
    )
    assert to_multiset(groups) == to_multiset(
        brute_force_near_duplicates(ROWS, size, threshold)
    )


def test_finds_all_similar_pairs_of_distinct_sets(small_blocks, no_broadcasts):
    edges, members = find_similar_pairs(
        make_documents_df(NEAR_DUPLICATE_ROWS + CHAINED_ROWS), cell_size=400
    )
    texts_by_id = dict(NEAR_DUPLICATE_ROWS + CHAINED_ROWS)
    sets = {
        bytes(set_id): shingles(texts_by_id[doc_id], 5)
        for doc_id, set_id in members.collect()
    }
    pairs = [
        (*sorted(pair), similarity(sets[pair[0]], sets[pair[1]]))
        for pair in combinations(sets, 2)
    ]
    expected = [
        (a, b, float(score)) for a, b, score in pairs if score >= Fraction(4, 5)
    ]
    assert to_multiset(
        (*sorted(map(bytes, edge[:2])), edge.similarity) for edge in edges.collect()
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns():
    docs = with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    dropped = to_multiset(row[:2] for row in EDGE_CASE_ROWS) - to_multiset(
        deduplicated.select("doc_id", "text")
    )
    assert dropped == to_multiset(EDGE_CASE_ROWS[n][:2] for n in (4, 5, 6, 8))


def test_empty_corpus_returns_no_groups():
    assert find_near_duplicate_groups(make_documents_df([])).collect() == []


def test_large_near_duplicate_group_skips_cross_cell_comparisons(monkeypatch):
    entry_counts = []
    original_search = set_join._search

    def search_spy(entries, *args, **kwargs):
        entry_counts.append(entries.count())
        return original_search(entries, *args, **kwargs)

    monkeypatch.setattr(set_join, "_search", search_spy)
    base_text = generate_text(1, 150)
    docs = make_documents_df(
        [replace_random_words(base_text, n, 1) for n in range(6000)]
        + [base_text] * 3000
        + [generate_text(2, 150)]
    )
    groups = find_near_duplicate_groups(docs, cell_size=15_000)
    assert to_multiset(
        groups.groupBy("component_id", "group_size").count()
    ) == to_multiset([(0, 9000, 9000), (9000, 1, 1)])
    assert sum(entry_counts) < 3 * 6000
