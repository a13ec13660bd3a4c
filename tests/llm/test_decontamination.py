from __future__ import annotations

import re

import numpy as np
import pytest

from matinee.llm.arrays import counts_to_offsets
from matinee.llm.decontamination import drop_contaminated, find_contamination
from matinee.llm.wu_manber import PatternSet
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PASSAGE,
    ascii_lower,
    to_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE_WORDS = PASSAGE.split()
ITEMS = [
    (10, " ".join(PASSAGE_WORDS[5:30])),
    (9, ", ".join(PASSAGE_WORDS[20:45]).upper()),
    (9, "naïve café"),
    (8, "One!"),
    (7, "?!"),
    (6, None),
    (None, "ab ab ab"),
    (5, "ka lo"),
    *[(100 + n, generate_text(n, 8 + n)) for n in range(20)],
]


def brute_force_contamination(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - 9, bool(tokenize(text)))):
            item_ids_by_ngram.setdefault(tokenize(text)[start : start + 10], set()).add(
                item_id
            )
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if words[start:end] in item_ids_by_ngram:
                    hits.update(range(start, end))
                    matched_ids |= item_ids_by_ngram[words[start:end]] - {None}
        yield doc_id, len(words), len(hits), tuple(sorted(hits)), tuple(
            sorted(map(str, matched_ids))
        ), bool(hits)


def collect_findings(df):
    for row in df.collect():
        hits = tuple(pos for start, end in row.hits for pos in range(start, end))
        yield row.doc_id, row.n_words, row.n_hit, hits, tuple(
            row.item_ids
        ), row.contaminated


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcdefgh"])
def test_search_finds_all_pattern_occurrences(alphabet):
    rng = np.random.default_rng(len(alphabet))
    text = bytes(rng.choice(list(alphabet), 3000).tolist())
    spans = zip(rng.integers(0, 2990, 60), rng.integers(2, 120, 60))
    patterns = sorted(
        {text[start : start + length] for start, length in spans}
        | {text[:50], text[-50:], b"zz"}
    )
    lengths = np.array([len(pattern) for pattern in patterns])
    index = PatternSet(
        np.frombuffer(b"".join(patterns) + bytes(8), np.uint8),
        counts_to_offsets(lengths)[:-1],
        lengths,
    )
    expected = [
        (pos, n)
        for pos in range(3000)
        for n, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]
    assert (
        sorted(zip(*index.search(np.frombuffer(text + bytes(8), np.uint8)))) == expected
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 1500])
def test_matches_brute_force_with_single_or_sharded_index(spark, max_index_bytes):
    rows = EDGE_CASE_ROWS + [
        (200 + n, f"{generate_text(50 + n, 20)}; {generate_text(n, 5 + n)}")
        for n in range(20)
    ]
    docs = with_conflicting_columns(make_documents_df(rows))
    result = find_contamination(
        docs, spark.createDataFrame(ITEMS, ITEM_SCHEMA), max_index_bytes=max_index_bytes
    )
    assert to_multiset(collect_findings(result)) == to_multiset(
        brute_force_contamination(rows, ITEMS)
    )


def test_matches_respect_word_and_document_boundaries_at_any_length(spark):
    rows = ["the red", "fox ran", "bored foxes", f"{generate_text(1, 300_000)} Red-Fox"]
    result = find_contamination(
        make_documents_df(rows).coalesce(1),
        spark.createDataFrame([(1, "red fox")], ITEM_SCHEMA),
    )
    assert [row.hits for row in result.orderBy("doc_id").select("hits").collect()] == [
        [],
        [],
        [],
        [(300_000, 300_002)],
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS))
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    assert to_multiset(drop_contaminated(docs, items.limit(0))) == to_multiset(docs)
    assert find_contamination(make_documents_df([]), items).collect() == []
