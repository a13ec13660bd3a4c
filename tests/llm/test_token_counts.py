from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from matinee.llm.token_counts import (
    build_context_limit_table,
    compute_length_histogram,
    compute_length_quantiles,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
)

HISTOGRAM_SCHEMA = "n_tokens long, n_docs long"


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_histogram_is_exact_for_tiktoken_and_json_vocabularies(name):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "<|endoftext|> it's"),
        (21, " " * 1_100_000 + "far  away"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = Counter(
        len(tokenizer.encode(row[1] or "", add_special_tokens=False)) for row in rows
    )
    histogram_df = compute_length_histogram(
        with_conflicting_columns(make_documents_df(rows)), tokenizer_file(name)
    )
    assert dict(histogram_df.collect()) == expected


def test_histogram_supports_sentencepiece_models():
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter(len(model.encode(row[1] or "")) for row in EDGE_CASE_ROWS)
    assert (
        dict(
            compute_length_histogram(make_documents_df(EDGE_CASE_ROWS), path).collect()
        )
        == expected
    )


def test_context_limit_table_matches_per_document_truncation(spark):
    lengths = [0, 0, 3, 3, 3, 1023, 1024, 1025, 4100]
    histogram_df = spark.createDataFrame([(n, 1) for n in lengths], HISTOGRAM_SCHEMA)
    total = sum(lengths)

    def build_expected_row(limit):
        n_tokens_kept = sum(min(n, limit) for n in lengths)
        n_truncated = sum(n > limit for n in lengths)
        return (
            limit,
            lengths.count(limit),
            n_truncated,
            n_tokens_kept,
            total - n_tokens_kept,
            (9 - n_truncated) / 9,
            9,
            total,
        )

    assert to_multiset(build_context_limit_table(histogram_df)) == to_multiset(
        map(build_expected_row, range(4101))
    )


def test_quantiles_return_observed_lengths(spark):
    histogram_df = spark.createDataFrame(
        [(5, 7), (20, 43), (3000, 49), (9000, 1)], HISTOGRAM_SCHEMA
    )
    expected = {0: 5, 0.07: 5, 0.071: 20, 0.5: 20, 0.99: 3000, 1: 9000}
    assert (
        dict(compute_length_quantiles(histogram_df, list(expected)).collect())
        == expected
    )


def test_empty_corpus_returns_empty_context_limit_table():
    assert (
        build_context_limit_table(
            compute_length_histogram(make_documents_df([]))
        ).collect()
        == []
    )
