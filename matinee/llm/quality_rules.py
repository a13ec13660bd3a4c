"""Quality filtering by weak supervision: rules vote on each document instead of acting as hard filters.

Each rule is a labeling function over a few text statistics. A label model weights the rules by their
agreement across the corpus and estimates the probability that each document is good. Everything runs
in Spark SQL, except for arithmetic on the small table of vote patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from matinee.functions.evaluation import evaluate_once
from matinee.llm.frames import WORD_PATTERN, text_or_empty
from matinee.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from matinee.sources.scratch import materialize


class Rule(NamedTuple):
    """SQL predicates on the quality signals for voting bad or good. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("few_symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    Rule(
        "mostly_letters",
        "n_non_letters > 0.25 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    Rule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    Rule("no_shouting", "n_upper_words > 0.3 * n_words", "false"),
    Rule(
        "function_words",
        "n_words >= 30 AND n_stop_words < 0.04 * n_words",
        "n_stop_words > 0.1 * n_words",
    ),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words", "false"),
    Rule("fresh_lines", "n_dup_lines > 0.3 * n_lines", "false"),
    Rule(
        "fresh_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
)

# The most common stop words per language. The function_words rule abstains for other languages.
STOP_WORDS = {
    "de": "das dem den der des die ein eine ist mit nicht und von zu",
    "en": "a and are be for in is it of that the to was with",
    "es": "con de del el en la las los no por que se un y",
    "fr": "de des du en est et la le les pour que qui un une",
}

_PHRASE_WORDS = 5
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20

_STARTS_WORD = r"(?<![^\x20\x09-\x0D])"
_ENDS_WORD = r"(?![^\x20\x09-\x0D])"
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[\x21-\x40\x5B-\x60\x7B-\x7E]",
    "n_upper_words": r"[A-Z]{2}[^a-z\x20\x09-\x0D]*+",
}
# A word is not plain if it ends in a symbol or in two ! or ? characters, or is all punctuation.
_DECORATED_WORD_PATTERN = rf"(?=\p{{Punct}})(?:[#*$%&|<>@~^=+_]|[!?]{{2}}|{_STARTS_WORD}\p{{Punct}}++){_ENDS_WORD}"


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Compute quality signals for each (doc_id, text, lang) row. Other columns are ignored.

    | column         | counts                                                              |
    | n_words        | tokens delimited by ASCII whitespace                                |
    | word_chars     | code points in words                                                |
    | n_symbols      | the characters # * $ % & | < >                                      |
    | n_non_letters  | ASCII digits and punctuation                                        |
    | n_upper_words  | uppercase runs; an all-caps word counts at most once                |
    | n_plain_words  | words with no trailing symbol or [!?]{2} and not all punctuation    |
    | n_stop_words   | stop words; null if the language is null or unsupported             |
    | n_lines        | non-blank lines                                                     |
    | n_dup_lines    | non-blank lines that duplicate an earlier line                      |
    | n_repeat_words | words covered by 5-grams that occur more than once in the text      |
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    counts = {
        name: regexp_count(text, lit(pattern)) for name, pattern in _PATTERNS.items()
    }
    signals = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        **counts,
        "n_plain_words": size(words) - regexp_count(text, lit(_DECORATED_WORD_PATTERN)),
        "n_stop_words": _count_stop_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("phrases")),
    }
    return (
        docs.select("doc_id", "lang", text_or_empty().alias("text"))
        .withColumn(
            "words", evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0))
        )
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("phrases", _extract_phrases(words))
        .select(
            "doc_id",
            *[signal.cast("long").alias(name) for name, signal in signals.items()],
        )
    )


def classify_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return each row's signals with votes, quality_probability, base_failed and kept, plus the fitted model.

    A text fails the base filter if it has fewer than ten words (including null text), or if more than
    20% of its words are in repeated 5-grams. Otherwise it is kept if its quality probability is at least
    `min_probability`. The model is fitted on all rows, including duplicates.
    """
    signals = materialize(compute_quality_signals(docs))
    votes = [
        when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    votes_df = signals.withColumn("votes", array(*votes))
    model = LabelModel.fit(votes_df, len(rules))
    n_words = col("n_words")
    probability = model.posterior(col("votes"))
    base_failed = (n_words < _MIN_WORDS) | (
        100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    )
    result_columns = {
        "quality_probability": probability,
        "base_failed": base_failed,
        "kept": ~base_failed & (probability >= min_probability),
    }
    return votes_df.withColumns(result_columns), model


def _count_stop_words(words: Column) -> Column:
    def count_matches(stop_words: str) -> Column:
        return size(F.filter(words, lambda word: word.isin(stop_words.split())))

    return coalesce(
        *[
            when(col("lang") == lang, count_matches(stop_words))
            for lang, stop_words in STOP_WORDS.items()
        ]
    )


def _extract_phrases(words: Column) -> Column:
    placeholders = array_repeat(lit(0), size(words) - (_PHRASE_WORDS - 1))
    return transform(
        placeholders,
        lambda _, start: concat_ws(
            " ", *[words[start + n] for n in range(_PHRASE_WORDS)]
        ),
    )


def _count_repeated_words(phrases: Column) -> Column:
    """Count the words covered by repeated phrases.

    Sorting makes duplicate phrases adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_repeated(entry: Column, index: Column) -> Column:
            return entry.phrase.isin(
                get(sorted_entries, index - 1).phrase,
                get(sorted_entries, index + 1).phrase,
            )

        return sort_array(F.filter(sorted_entries, is_repeated).start)

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        end = start + _PHRASE_WORDS
        return struct(
            (acc.total + end - greatest(start, acc.end)).alias("total"),
            end.alias("end"),
        )

    entries = transform(
        phrases,
        lambda phrase, start: struct(phrase.alias("phrase"), start.alias("start")),
    )
    starts = transform(array(sort_array(entries)), find_repeated_starts)[0]
    n_covered = aggregate(
        starts, struct(lit(0).alias("total"), lit(0).alias("end")), accumulate_coverage
    ).total
    return when(size(array_distinct(phrases)) < size(phrases), n_covered).otherwise(0)
