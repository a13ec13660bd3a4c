from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from matinee.llm.label_model import LabelModel
from matinee.llm.quality_rules import classify_by_rules, compute_quality_signals
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_quality_counts(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_counts_match_brute_force():
    texts = [
        "a b\n \na b\na b \n \n<x> #1 | 5%",
        "a b c d e x a b c d e",
        "a a a a a",
        "a a a a a a",
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate([*texts, f"{generate_text(1, 100_000)} {generate_text(1, 8)}"], 20)
    )
    signals_df = compute_quality_signals(
        with_conflicting_columns(make_documents_df(rows))
    )
    assert to_multiset(signals_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        brute_force_quality_counts(*row) for row in rows
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_vote(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.65, 0.6, 0.55])
    true_labels = np.where(rng.random(8000) < 0.7, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((8000, 5)) < accuracies, 1, -1)
        * (rng.random((8000, 5)) < 0.8)
    )
    votes_df = spark.createDataFrame(
        list(zip(votes.tolist(), true_labels.tolist())), "votes array<int>, truth int"
    )
    model = LabelModel.fit(votes_df, 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.share_good == pytest.approx(0.7, abs=0.03)
    n_correct = votes_df.filter(
        (model.posterior(col("votes")) > 0.5) == (col("truth") > 0)
    ).count()
    assert n_correct > ((votes.sum(axis=1) >= 0) == (true_labels > 0)).sum() + 300


def test_drops_low_quality_text_but_keeps_clean_prose_with_one_negative_vote():
    clean_texts = [generate_text(n, 80) for n in range(150)]
    # Prose that is deliberately corrupted for the test.
    corrupted_texts = [
        (
            separator.join(generate_text(n, 80).split()).upper()
            if "!" in separator
            else separator.join(generate_text(n, 80).split())
        )
        for n, separator in enumerate(["!! ", "### ", "$$$ "] * 8, 200)
    ]
    duplicate_lines_text = "\nAmen.\n".join(
        generate_text(n, 20) for n in range(300, 310)
    )
    classified_df, _ = classify_by_rules(
        make_documents_df(
            [
                *clean_texts,
                duplicate_lines_text,
                *corrupted_texts,
                "Too short to keep.",
                None,
                generate_text(1, 20) * 2,
            ]
        )
    )
    rows = classified_df.orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * 151 + [False] * 27
    assert [row.base_failed for row in rows] == [False] * 175 + [True] * 3
    assert -1 in rows[150].votes


def test_empty_corpus_returns_no_rows():
    assert classify_by_rules(make_documents_df([]))[0].collect() == []
