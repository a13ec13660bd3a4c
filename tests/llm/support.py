"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = "ka lo mi ren tu sa vel or ni pe dra ño".split()
_FUNCTION_WORDS = "the of and to in is that with".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of function words and synthetic words with a skewed frequency distribution."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        synthetic_word = "".join(
            rng.choices(_SYLLABLES, range(12, 0, -1), k=rng.randint(1, 3))
        )
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        words.append(word + ("." if i % 11 == 10 else ""))
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def make_documents_df(rows) -> DataFrame:
    """Build a DataFrame from texts (assigned IDs from 0) or (doc_id, text[, lang[, source]]) tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in tuples]
    return (
        SparkSession.active()
        .createDataFrame(rows_with_defaults, DOCUMENT_SCHEMA)
        .coalesce(2)
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    names = "row key block lot shard words found tokens fold votes epoch n_words hits secrets kept a.b".split()
    return docs.select("*", *[lit("extra").alias(name) for name in names])


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


PASSAGE = generate_text(1000, 70)

# Covers nulls in every column, blank and short texts, duplicate rows and IDs, non-ASCII and repetitive text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "ONE"),
    (6, PASSAGE),
    (6, PASSAGE),
    (6, generate_text(1, 30)),
    (None, PASSAGE + " " + generate_text(2, 5)),
    (None, generate_text(3, 60), None, None),
    (None, None, None, None),
    (-7, "\n" + PASSAGE.replace(" ", " \t") + "\r\n"),
    (8, "日本語 😀 naïve café İß \x00 " * 30, "ja"),
    (9, "a" * 700),
    (10, "ab " * 300),
    (2**62, generate_text(4, 25) + " " + PASSAGE),
]
