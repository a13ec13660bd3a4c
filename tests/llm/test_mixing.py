from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from matinee.llm.mixing import MixTarget, choose_exponent, mix_sources
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)

SOURCES = ["big"] * 400 + ["middle"] * 80 + [None] * 20
ROWS = [(n, "w " * (5 + n % 7), "en", source) for n, source in enumerate(SOURCES)]
SIZES = np.array([1e6, 1e4, 1e2])


def expected_weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def test_exponent_achieves_target_entropy():
    weights = expected_weights(
        choose_exponent(SIZES, np.ones(3), MixTarget(entropy=0.8, max_epochs=1e9))
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * np.log(3))


def test_max_epochs_takes_precedence_over_entropy():
    weights = expected_weights(
        choose_exponent(SIZES, np.ones(3), MixTarget(entropy=1, max_epochs=5))
    )
    assert (weights * SIZES.sum() / SIZES).max() == pytest.approx(5)


def test_balanced_mix_is_unchanged_and_infeasible_budget_raises():
    assert choose_exponent(np.array([100.0, 101.0]), np.array([3, 4]), MixTarget()) == 1
    with pytest.raises(ValueError, match="cannot fill"):
        choose_exponent(SIZES, np.ones(3), MixTarget(max_epochs=2, budget=10**7))


def test_sampling_fills_each_quota_with_full_epochs_then_a_partial_epoch():
    samples = mix_sources(
        make_documents_df(ROWS), MixTarget(0.9, 10, budget=5000), block_tokens=100
    ).collect()
    assert sum({row.source: row.weight for row in samples}.values()) == pytest.approx(1)
    for source in set(SOURCES):
        source_rows = sorted(
            (row for row in samples if row.source == source),
            key=lambda row: row.position,
        )
        quota = round(source_rows[0].weight * 5000)
        cum_tokens = np.cumsum([0, *[row.n_tokens for row in source_rows]])
        assert [row.position for row in source_rows] == pytest.approx(
            cum_tokens[:-1] / quota
        )
        assert cum_tokens[-2] < quota <= cum_tokens[-1]
        assert [row.epoch for row in source_rows] == [
            n // SOURCES.count(source) for n in range(len(source_rows))
        ]
        assert (
            max(Counter((row.doc_id, row.epoch) for row in source_rows).values()) == 1
        )
    null_source_ids = [
        row.doc_id
        for row in sorted(samples, key=lambda row: row.position)
        if row.source is None
    ]
    assert (
        sorted(null_source_ids[:20]) == sorted(null_source_ids[20:40])
        and null_source_ids[:20] != null_source_ids[20:40]
    )


def test_sampling_depends_on_seed_but_not_query_plan(configure):
    baseline = to_multiset(mix_sources(make_documents_df(ROWS), block_tokens=100))
    assert baseline != to_multiset(
        mix_sources(make_documents_df(ROWS), block_tokens=100, seed=1)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert baseline == to_multiset(
        mix_sources(make_documents_df(ROWS[::-1]).repartition(5), block_tokens=100)
    )


def test_proportional_mix_samples_each_non_blank_row_once():
    samples = mix_sources(
        with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS)),
        MixTarget(entropy=0),
    )
    assert to_multiset(
        samples.select("doc_id", "text", "epoch", "block")
    ) == to_multiset(
        (*row[:2], 0, "extra") for row in EDGE_CASE_ROWS if split_words(row[1])
    )


@pytest.mark.parametrize("rows", [[], [None, ""]])
def test_corpus_without_tokens_returns_no_samples(rows):
    assert mix_sources(make_documents_df(rows)).collect() == []
