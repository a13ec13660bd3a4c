from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from matinee.llm.collection_bwt import END_MARKER, build_indexes
from matinee.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PASSAGE,
    to_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_byte_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    counts = Counter(
        text[n : n + length] for _, text in texts for n in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def run_byte_dedup(docs_df, *options):
    rows = remove_repeated_bytes(docs_df, *options).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("n_symbols", [1, 2, 50])
def test_columnwise_index_matches_naive_suffix_sort(tmp_path, n_symbols):
    rng = np.random.default_rng(n_symbols)
    collections = [
        rng.integers(1, n_symbols + 1, (n_strings, 9)) for n_strings in (1, 4, 40)
    ]
    indexes = list(build_indexes(collections, str(tmp_path)))
    for strings, (bwt, lcp, suffix_array) in zip(collections, indexes, strict=True):
        n = len(strings)
        sorted_suffixes = sorted(
            ([*strings[s, c:], s - n], s, c) for s in range(n) for c in range(10)
        )
        assert suffix_array.tolist() == [c * n + s for _, s, c in sorted_suffixes]
        assert bwt.tolist() == [
            strings[s, c - 1] if c else END_MARKER for _, s, c in sorted_suffixes
        ]
        expected_lcp = [
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(sorted_suffixes, sorted_suffixes[1:])
        ]
        assert lcp.tolist() == [0, *expected_lcp]
    assert not list(tmp_path.iterdir())


def test_removes_all_occurrences_only_at_or_above_min_length():
    text = generate_text(1, 200).replace("ñ", "n")
    rows = [
        (1, f"<{text[:200]}>"),
        (2, f"(({text[:200]}"),
        (3, f"<{text[300:499]}>"),
        (4, f"({text[300:499]})"),
    ]
    expected = [(1, 202, ((1, 201),), b"<>"), (2, 202, ((2, 202),), b"((")]
    assert run_byte_dedup(make_documents_df(rows)) == to_multiset(
        expected + [(n, 201, (), text.encode()) for n, text in rows[2:]]
    )


@pytest.mark.parametrize(
    ("length", "max_pieces_per_seed"), [(200, 8192), (200, 2), (21, 8192), (16, 1)]
)
def test_matches_brute_force_across_blocks(small_blocks, length, max_pieces_per_seed):
    rows = EDGE_CASE_ROWS + [
        (
            100 + n,
            f"{generate_text(n, 40)[n:]}{replace_random_words(PASSAGE, n, n % 3)[n:]}",
        )
        for n in range(60)
    ]
    docs_df = with_conflicting_columns(make_documents_df(rows))
    assert run_byte_dedup(docs_df, length, max_pieces_per_seed) == to_multiset(
        brute_force_byte_dedup(rows, length)
    )


def test_handles_very_long_texts_and_single_character_runs():
    rows = [
        (1, PASSAGE),
        (2, f"{generate_text(7, 40_000)} {PASSAGE}"),
        (3, "z" * 100_000),
        (4, "y" * 200),
        (5, "x" * 201),
    ]
    assert run_byte_dedup(make_documents_df(rows)) == to_multiset(
        brute_force_byte_dedup(rows, 200)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(rows):
    assert run_byte_dedup(make_documents_df(rows)) == to_multiset(
        brute_force_byte_dedup(rows, 200)
    )
