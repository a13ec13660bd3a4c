from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from matinee.llm import kneser_ney
from matinee.llm import vocabulary as tokens
from matinee.llm.blocks import iter_byte_planes, from_planes, to_messages
from matinee.llm.kneser_ney import TOKENS_PER_SHAPE, LanguageModel, train_and_score
from matinee.llm.perplexity_filter import drop_high_perplexity, classify_by_perplexity
from matinee.llm.vocabulary import END, SHAPES, START, STUTTER, encode, get_token_kinds
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_executed_plan

FOLD_SQL = "pmod(xxhash64(coalesce(text, '')), 2) AS own_fold"


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sequences, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for token_ids in sequences for ngram in self.ngrams(token_ids)
        )
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            estimates = [0]
            if all(n[frequency] for frequency in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else [0.5, 1, 1.5]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.kinds = Counter(token % 16 for token in self.followers[()])

    def ngrams(self, token_ids):
        padded = (START,) * (self.order - 1) + token_ids + (END,)
        return [padded[n : n + self.order] for n in range(len(token_ids) + 1)]

    def prior(self, kind):
        kind_prob = (self.kinds[kind] + 1) / sum(
            self.kinds[other] + 1 for other in (END, STUTTER, *SHAPES)
        )
        return (
            kind_prob / (self.kinds[kind] + TOKENS_PER_SHAPE)
            if kind in SHAPES
            else kind_prob
        )

    def chance(self, ngram):
        next_counts = self.followers.get(ngram[:-1])
        lower_order_prob = (
            self.chance(ngram[1:]) if ngram[1:] else self.prior(ngram[0] % 16)
        )
        if not next_counts:
            return lower_order_prob
        count = next_counts.get(ngram[-1], 0)
        discounts = self.discounts[len(ngram)]
        discount_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, token_ids):
        repeat_penalty = token_ids.count(STUTTER) * math.log(TOKENS_PER_SHAPE)
        return math.exp(
            (
                repeat_penalty
                - sum(math.log(self.chance(n)) for n in self.ngrams(token_ids))
            )
            / (len(token_ids) + 1)
        )


def make_doc_ids_df(spark, doc_ids):
    return spark.createDataFrame([(n,) for n in doc_ids], "doc_id long")


def encode_text(text):
    return tuple(encode(pa.array([text], pa.string()))[0].tolist())


def test_encode_assigns_distinct_token_ids_and_shapes():
    token_ids, counts = encode(pa.array(["once?! Once ONCE 1st a a a", None, "a"]))
    plain = tokens.PLAIN
    shapes = [
        tokens.PLAIN,
        tokens.MARKS,
        tokens.CAPITALISED,
        tokens.CAPITALS,
        tokens.NUMBER,
    ]
    assert get_token_kinds(token_ids).tolist() == [
        *shapes,
        plain,
        plain,
        STUTTER,
        plain,
    ]
    assert counts.tolist() == [8, 0, 1]
    assert len(set(token_ids[:6])) == 6 and token_ids[5] == token_ids[6] == token_ids[8]


def test_large_vocabulary_preserves_counts_and_order_of_rare_words():
    # Synthetic vocabulary: 40,000 common words, plus 50 that are less frequent than any of them.
    common = " ".join(f"w{n}x" for n in range(40_000))
    rare = [f"r{n}x" for n in range(50)]
    trusted_df = make_documents_df(
        [f"{common} {common} {' '.join(rare)} {n}" for n in range(6)]
    )
    assert trusted_df.selectExpr(FOLD_SQL).distinct().count() == 2
    texts = [
        " ".join(rare),
        " ".join(reversed(rare)),
        " ".join(f"u{n}x" for n in range(50)),
    ]
    scores = {
        row.text: row.perplexity
        for row in LanguageModel.train(trusted_df)
        .score(make_documents_df(texts), "text")
        .collect()
    }
    forward_score, reversed_score, unseen_score = map(scores.get, texts)
    assert 100 * forward_score < reversed_score < unseen_score / 10


@pytest.mark.parametrize("order", [3, 4])
def test_sharded_scores_match_out_of_fold_reference_model(
    small_blocks, configure, order
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1} if order == 4 else {})
    trusted_df = make_documents_df(
        [generate_text(n, 100) for n in range(60)] + [None, generate_text(0, 100)]
    )
    model = LanguageModel.train(trusted_df, order)
    fold = expr(FOLD_SQL)
    rows = trusted_df.select("text", fold).collect()
    references = [
        ReferenceKneserNey(
            [encode_text(r.text) for r in rows if r.own_fold == n], order
        )
        for n in (0, 1)
    ]
    context = encode_text(generate_text(0, 100))[: order - 1]
    multiplicities = dict.fromkeys(
        [END, STUTTER, *references[0].followers[()]], 1
    ) | dict.fromkeys(SHAPES, TOKENS_PER_SHAPE)
    assert sum(
        n * references[0].chance((*context, token))
        for token, n in multiplicities.items()
    ) == pytest.approx(1)
    scored_rows = model.score(
        make_documents_df(
            EDGE_CASE_ROWS + [(n, generate_text(n, 100)) for n in range(40, 90)]
        ),
        "text",
        fold,
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 50
    for text, own_fold, n_tokens, perplexity in scored_rows:
        expected = (
            pytest.approx(
                references[1 - own_fold].perplexity(encode_text(text)), rel=1e-6
            )
            if n_tokens
            else None
        )
        assert (n_tokens, perplexity) == (len(encode_text(text)), expected)


def test_multi_pass_per_fold_scoring_matches_single_pass(small_blocks, monkeypatch):
    trusted_df = make_documents_df([generate_text(n, 100) for n in range(40)])
    docs_df = make_documents_df([generate_text(n, 100) for n in range(20, 60)])
    single_pass_scores = to_multiset(
        LanguageModel.train(trusted_df).score(docs_df, "text")
    )
    monkeypatch.setattr(kneser_ney, "_pass_count", lambda n_bytes: 2)
    assert (
        to_multiset(train_and_score(trusted_df, docs_df, "text")) == single_pass_scores
    )


def test_scoring_does_not_shuffle_ngram_counts(spark):
    model = kneser_ney._FoldModel.train(
        make_documents_df([generate_text(n, 50) for n in range(20)]), fold=0, order=3
    )
    scored_df = model._scored(
        make_documents_df([generate_text(30, 50)]).select(
            col("text").alias("scored_text")
        ),
        1000,
    )
    assert "FileScan" not in get_executed_plan(scored_df)
    assert scored_df.first().perplexity < TOKENS_PER_SHAPE


def test_lookup_decodes_only_requested_counts(monkeypatch):
    keys = np.arange(10, 3010, dtype=np.uint64) << 52
    entries = kneser_ney._build_entries(keys, 2, n=np.arange(1, 3001), n_3=7)
    runs = list(
        iter_byte_planes(
            to_messages(np.arange(3000) // 1000, entries)["records"], entries.dtype
        )
    )
    n_decoded = Counter()

    def from_planes_spy(planes, dtype):
        n_decoded[planes.shape[0]] += planes.shape[1]
        return from_planes(planes, dtype)

    monkeypatch.setattr(kneser_ney, "from_planes", from_planes_spy)
    lookup_keys = np.array(
        [
            keys[2999],
            0,
            keys[1000],
            keys[999],
            keys[5] + 1,
            keys[0],
            2**64 - 1,
            keys[1000],
        ],
        np.uint64,
    )
    counts = kneser_ney._lookup_counts(lookup_keys, reversed(runs))
    assert counts.tolist() == [
        (n, 0, 0, 0, 7 if n else 0) for n in (3000, 0, 1001, 1000, 0, 1, 0, 1001)
    ]
    assert n_decoded == {keys.itemsize: 3000, counts.itemsize: 5}
    assert not kneser_ney._lookup_counts(lookup_keys, [])["n"].any()


@pytest.mark.parametrize("size", [0, 1, 4096, 5000])
def test_dense_ranks_distinguish_keys_differing_only_in_low_bits(size):
    high, low = np.random.default_rng(size).integers(0, 64, (2, size), np.uint64)
    keys = high << 58 | low
    assert (
        kneser_ney._dense_ranks(keys).tolist()
        == np.unique(keys, return_inverse=True)[1].tolist()
    )


def test_lenient_perplexity_collapses_only_short_runs_of_unseen_tokens():
    # Three texts of 40 tokens plus start and end markers, with runs of 0, 4 and 5 unseen tokens.
    is_unseen = np.concatenate(
        [(np.arange(42) >= 5) & (np.arange(42) < 5 + n) for n in (0, 4, 5)]
    )
    surprisals = np.where(is_unseen, 20.0, 0.0)
    scores = kneser_ney._compute_perplexities(surprisals, is_unseen, np.full(3, 42))
    assert np.log(scores["perplexity"]) == pytest.approx([0, 80 / 41, 100 / 41])
    assert np.log(scores["lenient_perplexity"]) == pytest.approx([0, 20 / 38, 100 / 41])


def test_per_language_thresholds_keep_unseen_prose_and_drop_corrupted_text(spark):
    def make_corrupted_variants(text):
        # Synthetic low-quality variants of the text.
        words = text.split()
        return [
            "!! ".join(words).upper(),
            "$$$ ".join(words),
            " | ".join(words),
            " ".join(sorted(words[:8] * 15)),
        ]

    clean_rows = [(n, generate_text(n, 120), "en") for n in range(200)]
    unknown_lang_rows = [
        (200 + n, generate_text(n, 120)[::-1], None) for n in range(20)
    ]
    corrupted_rows = [
        (300 + n, text, "en")
        for n, text in enumerate(
            make_corrupted_variants(generate_text(500, 120))
            + make_corrupted_variants(generate_text(501, 120))
        )
    ]
    classified_rows = classify_by_perplexity(
        make_documents_df(clean_rows + unknown_lang_rows + corrupted_rows),
        make_doc_ids_df(spark, [*range(100), 0, None]),
    ).collect()
    assert {row.doc_id for row in classified_rows if not row.kept} == {
        row[0] for row in corrupted_rows
    }
    thresholds = {row.lang: row.threshold for row in classified_rows}
    trusted_scores = sorted(
        row.perplexity for row in classified_rows if row.doc_id < 100
    )
    assert thresholds["en"] == pytest.approx(
        4 ** math.sqrt(16 / 130) * trusted_scores[97], rel=0.011
    )
    assert thresholds[None] > 10 * thresholds["en"]


def test_drops_long_shuffled_texts_and_keeps_short_clean_texts(spark):
    def generate_markov_text(seed, n_words, shuffled=False):
        # Synthetic language: with probability 0.4 the next word is the successor; otherwise it is random.
        # A word never follows itself, because consecutive repeats do not count as clean text.
        rng, words = random.Random(seed), [seed % 20]
        while len(words) < n_words:
            words.append(
                (words[-1] + (1 if rng.random() < 0.4 else rng.randrange(1, 20))) % 20
            )
        return " ".join(
            f"w{word}x" for word in (rng.sample(words, n_words) if shuffled else words)
        )

    clean_rows = [(n, generate_markov_text(n, 600 if n % 2 else 8)) for n in range(360)]
    shuffled_rows = [
        (n, generate_markov_text(n, 600, shuffled=True)) for n in range(400, 420)
    ]
    classified_rows = classify_by_perplexity(
        make_documents_df(clean_rows + shuffled_rows),
        make_doc_ids_df(spark, range(300)),
    ).collect()
    assert {row.doc_id for row in classified_rows if not row.kept} == set(
        range(400, 420)
    )


def test_high_tolerance_preserves_columns_and_drops_only_rows_without_tokens(spark):
    docs_df = with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS))
    filtered_df = drop_high_perplexity(
        docs_df, make_doc_ids_df(spark, []), tolerance=1e12
    )
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row in EDGE_CASE_ROWS if split_words(row[1])
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        classify_by_perplexity(
            make_documents_df([]), make_doc_ids_df(spark, [1])
        ).collect()
        == []
    )
