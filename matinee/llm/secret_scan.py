"""Detect credentials in text using known patterns and a randomness model.

The scan runs row by row in Spark SQL and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    base64,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sha1,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from matinee.functions.evaluation import evaluate_once
from matinee.llm.frames import (
    add_derived_columns,
    pack_rows,
    sample_texts,
    text_or_empty,
)
from matinee.llm.markov import RandomnessModel
from matinee.llm.spans import find_matches, let, redact

# Known secret formats. Their order breaks ties between spans with the same start offset.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
RANDOM_KIND = "random"

_MIN_ASSIGNED_VALUE_LENGTH = 8
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_ratio: float = 10.0,
    min_ratio_per_char: float = 0.4,
) -> DataFrame:
    """Add a `secrets` column of (kind, start, end) spans, sorted by start and then by kind in this order:

    - assign: a password, secret, token or API key assignment with a value of 8 or more characters
    - access: an access key ID
    - hex: 32 or more lowercase hexadecimal digits
    - random: any other run of 16 or more base64 or base64url characters whose log-likelihood ratio
      under the model is at least `min_ratio` in total and `min_ratio_per_char` per character

    Matches of the same kind never overlap; matches of different kinds may. A null text has no spans.
    """
    text = col("text")

    def looks_random(match: Column) -> Column:
        threshold = greatest(lit(min_ratio), length(match.value) * min_ratio_per_char)
        return model.log_likelihood_ratio(match.value) >= threshold

    def scan(df: DataFrame) -> DataFrame:
        matches_by_kind = {
            kind: find_matches(text, pattern) for kind, pattern in PATTERNS.items()
        }
        matches_by_kind["assign"] = F.filter(
            matches_by_kind["assign"],
            lambda match: length(_extract_assigned_value(match.value))
            >= _MIN_ASSIGNED_VALUE_LENGTH,
        )
        # Most prose contains neither "=" nor ":", and checking for them is much cheaper than running the regex.
        matches_by_kind["assign"] = when(
            text.contains("=") | text.contains(":"), matches_by_kind["assign"]
        ).otherwise(array())
        matches_by_kind[RANDOM_KIND] = F.filter(
            find_matches(text, _CANDIDATE_PATTERN), looks_random
        )
        ranked = concat(
            *[
                _label_matches(matches, rank, kind)
                for rank, (kind, matches) in enumerate(matches_by_kind.items())
            ]
        )
        return df.select(
            "row",
            evaluate_once(let(ranked, _sort_and_deduplicate_spans)).alias("secrets"),
        )

    return add_derived_columns(docs, [text_or_empty().alias("text")], scan)


def redact_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Replace every secret in `text` with a placeholder for its kind, such as `[HEX]`.

    A null text stays null. If an `n_chars` column exists, it is recomputed for redacted texts.
    """
    scanned_df = find_secrets(pack_rows(docs, col("text")), model)
    scanned_df = scanned_df.withColumn("text", redact(col("text"), col("secrets")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(size("secrets") > 0, length("text")).otherwise(row.n_chars)
        )
    return scanned_df.select(row.alias("row")).select("row.*")


def build_training_strings(docs: DataFrame, max_docs: int = 1000) -> DataFrame:
    """Build (value, is_random) training samples from at most `max_docs` documents.

    Negative samples are words from the texts and code-style identifiers built from word bigrams.
    Positive samples are secrets in known formats, plus digests of some bigrams in common key
    encodings, so that a corpus with few secrets still yields positive samples.
    """
    texts = sample_texts(docs, max_docs).repartition("text")
    words = regexp_extract_all(
        "text", lit(r"(?<![\w+/=-])[A-Za-z][a-z]{1,30}(?![\w+/=-])"), 0
    )
    bigrams = let(
        words,
        lambda w: arrays_zip(
            w.alias("word"), F.slice(w, 2, size(w)).alias("following")
        ),
    )
    bigrams_df = texts.select(inline(bigrams)).toDF("word", "following").dropna()
    word = lower("word")
    next_word = lower("following")
    bucket = pmod(xxhash64(word, next_word), lit(1 << 20))
    digest = sha1(concat(word, next_word))
    identifiers = array(
        concat(word, initcap(next_word)),
        concat(initcap(word), initcap(next_word)),
        concat_ws("_", word, next_word),
        upper(concat_ws("_", word, next_word)),
        concat_ws("-", word, next_word, bucket % 2100),
        concat_ws("/", word, concat(next_word, bucket % 100)),
    )
    encoded = rtrim(base64(unhex(digest)), lit("="))
    synthetic_keys = array(
        digest, upper(digest), encoded, translate(encoded, "+/", "-_"), upper(encoded)
    )
    negative_df = bigrams_df.select(
        explode(array("word", identifiers[bucket % 6])).alias("value")
    )
    known_secrets = concat(
        *[
            regexp_extract_all("text", lit(PATTERNS[kind]), 0)
            for kind in ("access", "hex")
        ]
    )
    positive_df = bigrams_df.select(
        get(synthetic_keys, (bucket % 100).cast("int")).alias("value")
    ).union(texts.select(explode(known_secrets)))
    return negative_df.withColumn("is_random", lit(False)).union(
        positive_df.withColumn("is_random", lit(True))
    )


def _extract_assigned_value(assignment: Column) -> Column:
    return regexp_extract(assignment, PATTERNS["assign"], 2)


def _label_matches(matches: Column, rank: int, kind: str) -> Column:
    def label(match: Column) -> Column:
        fields = {
            "start": match.start,
            "rank": lit(rank),
            "end": match.end,
            "kind": lit(kind),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    return transform(matches, label)


def _sort_and_deduplicate_spans(ranked: Column) -> Column:
    """Sort the spans and drop any `random` span contained in the pattern match just before it."""

    def deduplicate(sorted_spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (
                (span.kind != RANDOM_KIND)
                | (index == 0)
                | (get(sorted_spans, index - 1).end < span.end)
            )

        fields = ("kind", "start", "end")
        return transform(
            F.filter(sorted_spans, should_keep),
            lambda span: struct(*[span[f].alias(f) for f in fields]),
        )

    return let(sort_array(ranked), deduplicate)
