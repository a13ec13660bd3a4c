from __future__ import annotations

import math

import numpy as np
import pytest

from matinee.llm.arrays import splitmix64
from matinee.llm.count_min import CountMin
from matinee.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PASSAGE,
    to_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_passage_dedup(rows, window):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    def get_sort_key(doc_id):
        return math.inf if doc_id is None else doc_id

    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        for ngram in extract_ngrams(text):
            min_doc_ids[ngram] = min(
                min_doc_ids.get(ngram, math.inf), get_sort_key(doc_id)
            )
    for doc_id, text, *_ in rows:
        seen, removed, words = set(), set(), split_words(text)
        for start, ngram in enumerate(extract_ngrams(text)):
            if ngram in seen or min_doc_ids[ngram] < get_sort_key(doc_id):
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), " ".join(
            w for n, w in enumerate(words) if n not in removed
        )


def test_keeps_first_occurrence():
    rows = [(2, "x a b c y"), (1, "a  b\nc"), (3, "p q r p q r p")]
    expected = [(1, 3, 0, "a b c"), (2, 5, 3, "x y"), (3, 7, 4, "p q r")]
    assert to_multiset(
        remove_repeated_passages(make_documents_df(rows), window=3)
    ) == to_multiset(expected)


@pytest.mark.parametrize("window", [2, 20])
def test_matches_brute_force_across_blocks(small_blocks, window):
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{generate_text(n, 40)} {replace_random_words(PASSAGE, n, n % 3)}")
        for n in range(60)
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(rows)), window
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        brute_force_passage_dedup(rows, window)
    )


def test_removes_duplicate_passage_at_end_of_very_long_text():
    rows = [(1, PASSAGE), (2, f"{generate_text(7, 150_000)} {PASSAGE}")]
    assert to_multiset(
        remove_repeated_passages(make_documents_df(rows))
    ) == to_multiset(brute_force_passage_dedup(rows, 20))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(rows):
    assert to_multiset(
        remove_repeated_passages(make_documents_df(rows))
    ) == to_multiset(brute_force_passage_dedup(rows, 20))


def test_merged_sketches_never_undercount_and_have_low_false_positive_rate():
    keys = np.random.default_rng(0).permutation(
        np.concatenate([np.arange(50_000), np.arange(5_000)])
    )
    blocks = np.array_split(splitmix64(keys), 7)
    sketch = CountMin(n_shards=1)
    entries = [sketch.sketch(block)[1] for block in blocks]
    merged = np.split(
        sketch.merge(np.concatenate(entries)),
        np.cumsum([len(part) for part in entries]),
    )
    estimates = np.concatenate(
        [sketch.look_up(block, part) for block, part in zip(blocks, merged)]
    )
    assert (estimates >= np.bincount(keys)[keys]).all()
    assert (estimates[keys >= 5_000] > 1).mean() < 0.02
