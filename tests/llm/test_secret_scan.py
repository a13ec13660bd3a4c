"""All credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql.functions import col, count_if, lit, size

from matinee.llm.markov import RandomnessModel
from matinee.llm.secret_scan import find_secrets, build_training_strings, redact_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

HEX = "0123456789abcdef" * 2
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


@pytest.fixture(scope="module")
def model():
    return RandomnessModel.train(
        build_training_strings(
            make_documents_df([generate_text(n, 200) for n in range(50)])
        )
    )


def brute_force_secret_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def test_regex_spans_match_brute_force(model):
    rng = random.Random(0)
    parts = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "😀",
        "\n",
        "short",
        "longer.value",
    ]
    parts += ["AKIA", "AKIA" + "X7" * 6, HEX, HEX[:31], "token=", "secret = '"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)]
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            [*texts, f"é {HEX} " * 5000, f"{generate_text(1, 100_000)} token={HEX}"], 20
        )
    )
    result_rows = (
        find_secrets(with_conflicting_columns(make_documents_df(rows)), model)
        .select("doc_id", "secrets")
        .collect()
    )
    regex_spans = [
        (doc_id, tuple(tuple(span) for span in spans if span.kind != "random"))
        for doc_id, spans in result_rows
    ]
    assert to_multiset(regex_spans) == to_multiset(
        (row[0], brute_force_secret_spans(row[1])) for row in rows
    )


def test_flags_unseen_keys_but_not_unseen_identifiers(model):
    rng = random.Random(1)
    words = re.findall("[a-z]{3,}", generate_text(99, 2000))
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 44))
        )
        for _ in range(200)
    ]
    identifiers = [
        separator.join(map(case_fn, rng.sample(words, 5)))
        for separator, case_fn in [("_", str.lower), ("", str.title)] * 100
    ]
    rows = (
        find_secrets(
            make_documents_df([f"use {value} here" for value in keys + identifiers]),
            model,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        sum(
            row.secrets == [("random", 4, 4 + len(key))] for row, key in zip(rows, keys)
        )
        >= 196
    )
    assert not any(row.secrets for row in rows[200:])


@pytest.mark.parametrize("symbols", ["", "+/", "-_"])
def test_accuracy_on_held_out_keys_and_identifiers(model, symbols):
    rng = random.Random(f"held out {symbols}")
    words = re.findall("[a-z]{3,}", generate_text(777, 2000))
    alphabet = string.ascii_letters + string.digits + symbols
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 44))) for _ in range(1000)]
    identifiers = [
        separator.join(map(case_fn, rng.sample(words, 5)))
        for separator, case_fn in [("-", str.lower), ("_", str.upper)] * 500
    ]
    flagged_df = find_secrets(make_documents_df(keys + identifiers), model).filter(
        size("secrets") > 0
    )
    n_true_positives, n_false_positives = flagged_df.agg(
        count_if(col("doc_id") < 1000), count_if(col("doc_id") >= 1000)
    ).first()
    assert n_true_positives >= 950 and n_false_positives <= 5


def test_log_likelihood_ratio_matches_markov_chain_probabilities(spark):
    rows = [("ab", False)] * 1000 + [(None, True), ("x", None)]
    training_df = spark.createDataFrame(rows, "value string, is_random boolean")
    log_likelihood_ratio = RandomnessModel.train(
        training_df, ordinary_smoothing=0
    ).log_likelihood_ratio
    # Each transition has probability 1 / 67 in the random chain, and 1000.1 / 1006.7 or 0.1 / 1006.7 in the ordinary one.
    expected = (2 * -4.198, -4.198 + 5.012, 0)
    actual = (
        spark.range(1)
        .select(*[log_likelihood_ratio(lit(value)) for value in ("ab", "ac", "")])
        .first()
    )
    assert actual == pytest.approx(expected)


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_data(model):
    texts = [f'é token = "{HEX}" and {HEX}, AKIA{"Q" * 16}', "nothing here", None]
    docs_df = with_conflicting_columns(make_documents_df(texts)).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        ('é [ASSIGN]" and [HEX], [ACCESS]', 31, "extra"),
        ("nothing here", -1, "extra"),
        (None, -1, "extra"),
    ]
    assert to_multiset(redacted_df.select("text", "n_chars", "secrets")) == to_multiset(
        expected
    )


def test_redaction_preserves_text_between_many_secrets_in_long_document(model):
    rng = random.Random(2)
    lengths = [992, 1, 991, 1024, 1023, 5000, *range(1, 200), *[3] * 50_000, 2048]
    gaps = ["".join(rng.choices(" é日😀\r\n\u2028", k=length)) for length in lengths]
    texts = [HEX.join(gaps), HEX, " " * 992 + HEX]
    redacted_rows = (
        redact_secrets(make_documents_df(texts), model).orderBy("doc_id").collect()
    )
    assert [
        row.text == text.replace(HEX, "[HEX]")
        for row, text in zip(redacted_rows, texts)
    ] == [True] * 3


def test_empty_corpus_returns_no_rows():
    empty_df = make_documents_df([])
    assert (
        find_secrets(
            empty_df, RandomnessModel.train(build_training_strings(empty_df))
        ).collect()
        == []
    )
