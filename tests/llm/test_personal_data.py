"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm.lstm_crf import LstmCrf
from matinee.llm.personal_data import (
    find_personal_data,
    build_training_excerpts,
    redact_personal_data,
)
from matinee.llm.tagger import SpanTagger
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    ) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def generate_fake_pii(seed):
    rng = random.Random(seed)
    name = "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9)))
    return {
        "email": f"{name}.{rng.randint(10, 99)}@mail{seed % 9}.example.com",
        "ip": ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        "phone": f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
    }


@pytest.fixture(scope="module")
def tagger():
    texts = [
        f"{generate_text(n, 20)} {value} {generate_text(-n, 20)}"
        for n in range(100)
        for value in generate_fake_pii(n).values()
    ]
    return SpanTagger.train(
        build_training_excerpts(
            make_documents_df(texts + [generate_text(n, 50) for n in range(600)])
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = LstmCrf(
        *[rng.normal(0, 0.5, param.shape) for param in LstmCrf.random(rng, 4, 3, 2, 3)]
    )
    symbols = rng.integers(4, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    loss, gradients = model.loss_and_gradients(symbols, tags)
    for param, gradient in zip(model, gradients):
        for index in np.ndindex(param.shape):
            param[index] += 1e-7
            numerical_gradient = (
                model.loss_and_gradients(symbols, tags)[0] - loss
            ) / 1e-7
            param[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_loss_matches_brute_force_negative_log_likelihood():
    rng = np.random.default_rng(1)
    model = LstmCrf(
        *[rng.normal(0, 0.5, param.shape) for param in LstmCrf.random(rng, 4, 3, 2, 3)]
    )
    symbols = rng.integers(4, size=(5, 1))
    tags = rng.integers(3, size=(5, 1))
    scores = model.scores(symbols)[:, :, 0]

    def score_path(path):
        return (
            scores[range(5), path].sum() + model.transitions[path[:-1], path[1:]].sum()
        )

    expected = np.logaddexp.reduce(
        [score_path(path) for path in product(range(3), repeat=5)]
    ) - score_path(tags[:, 0])
    assert model.loss_and_gradients(symbols, tags)[0] == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(10))
def test_decoding_only_ambiguous_positions_finds_optimal_path(seed):
    rng = np.random.default_rng(seed)
    model = LstmCrf.random(rng, 1, 3, 1, 1)._replace(
        transitions=rng.normal(0, 1, (3, 3))
    )
    scores = rng.normal([1.5, 0, 0], 2.5, (7, 3))

    def score_path(path):
        return (
            scores[range(7), path].sum()
            + model.transitions[[0, *path], [*path, 0]].sum()
        )

    ambiguous_positions = np.flatnonzero(model.is_contested(scores[:, :, None]))
    tags = np.zeros(7, int)
    tags[ambiguous_positions] = model.best_tags(
        ambiguous_positions, scores[ambiguous_positions]
    )
    assert tuple(tags) == max(product(range(3), repeat=7), key=score_path)


def test_regex_spans_match_brute_force(tagger):
    rng = random.Random(0)
    parts = [
        "a",
        "B_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "07",
        "256",
        "255.",
        "1.2.3.4",
        "é😀",
        "\n",
        "x@y.z",
    ]
    parts += ["4111111111111111", "4111 1111-1111 1111", "+44 20 7946 0958", "٣"]
    rows = EDGE_CASE_ROWS + [
        (20 + n, "".join(rng.choices(parts, k=rng.randint(1, 25)))) for n in range(1500)
    ]
    result_rows = find_personal_data(
        with_conflicting_columns(make_documents_df(rows)), tagger
    ).collect()
    regex_spans = [
        (
            row.doc_id,
            tuple(span[:3] for span in row.personal_data if not span.is_learned),
        )
        for row in result_rows
    ]
    assert to_multiset(regex_spans) == to_multiset(
        (row[0], brute_force_pii_spans(row[1])) for row in rows
    )


def test_detects_full_spans_of_unseen_formats_across_window_boundaries(tagger):
    texts, expected = [], []
    for n in range(1000, 1300):
        values = generate_fake_pii(n)
        kind, value = [
            ("email", values["email"].replace("@", "[at]")),
            ("ip", values["ip"].replace(".", "[.]")),
            ("phone", values["phone"][3:]),
        ][n % 3]
        prefix = generate_text(n, 25 + n % 30) + " "
        texts.append(f"{prefix}{value} {generate_text(-n, 60)}")
        expected.append([(kind, len(prefix), len(prefix) + len(value))])
    predicted = tagger.tag(pa.array(texts))
    assert sum(
        spans == expected_spans for spans, expected_spans in zip(predicted, expected)
    ) >= 0.9 * len(texts)
    assert [tagger.tag(pa.array([text]))[0] for text in texts[:10]] == predicted[:10]


def test_no_false_positives_on_clean_prose_and_non_pii_numbers(tagger):
    non_pii = [
        "Version 2.0.",
        "on 2024-03-28",
        "costs $1,299.00",
        "meet at noon",
        "page 12",
    ]
    texts = [
        f"{generate_text(n, 100)} {non_pii[n % 5]} {generate_text(-n, 100)}"
        for n in range(2000, 2200)
    ]
    assert (
        find_personal_data(make_documents_df(texts), tagger)
        .filter("size(personal_data) > 0")
        .count()
        == 0
    )


def test_redacts_pii_at_end_of_very_long_texts(tagger):
    prefixes = [generate_text(1, 100_000), "a" * 300_000 + "@", "7" * 30_000]
    redacted_df = redact_personal_data(
        make_documents_df(
            [f"{prefix} é ann@example.org !" for prefix in prefixes] + [None]
        ),
        tagger,
    )
    assert to_multiset(redacted_df.select("text")) == to_multiset(
        [(f"{prefix} é [EMAIL] !",) for prefix in prefixes] + [(None,)]
    )


def test_regex_detection_works_with_tagger_trained_on_empty_corpus():
    untrained_tagger = SpanTagger.train(build_training_excerpts(make_documents_df([])))
    assert find_personal_data(make_documents_df([]), untrained_tagger).collect() == []
    assert find_personal_data(
        make_documents_df(["at 10.0.0.1"]), untrained_tagger
    ).first().personal_data == [("ip", 3, 11, False)]
