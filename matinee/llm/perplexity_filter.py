"""A quality filter that rejects documents whose perplexity is far higher than that of trusted text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from matinee.llm.frames import row_key, filter_by_keys
from matinee.llm.kneser_ney import LanguageModel, train_and_score
from matinee.operators.joins import lookup_join
from matinee.sources.scratch import materialize, release

# Quantiles are approximated from a histogram of all log perplexities, with this many bins per nat.
_BINS_PER_NAT = 100
_UPPER_QUARTILE = 0.75
# Texts up to this length (about one sentence) get the full tolerance.
_SHORT_TEXT_TOKENS = 16
# Minimum number of trusted documents for a length bucket to get its own quantile.
_MIN_REFERENCE_DOCS = 100


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    model: LanguageModel | None = None,
    quantile: float = 0.98,
    tolerance: float = 4.0,
    min_trusted: int = 10,
) -> DataFrame:
    """Return (doc_id, lang, n_tokens, perplexity, threshold, kept, key) for every row (doc_id, text, lang).

    `trusted_ids` lists the `doc_id` of known good documents. Unless `model` is given, a model is trained
    on all of them. A document's threshold is a margin times the perplexity `quantile` of trusted
    documents in the same language with similar or greater length. The margin is `tolerance` up to
    16 tokens. Beyond that its logarithm scales with 1 / sqrt(n_tokens), like the standard error of
    a mean, so that word order matters in long texts. A text that exceeds its threshold only because
    of one short run of unseen tokens, such as an address or a key, is also kept.

    A language with fewer than `min_trusted` trusted documents falls back to `tolerance` times the upper
    quartile of all its documents, so a language unknown to the model is not filtered out entirely.

    A null language is treated as a separate language, and a null id is never trusted. A text without
    tokens has no perplexity and is rejected. Identical texts in the same language always get the same result.
    """
    trusted = materialize(
        trusted_ids.select(
            col("doc_id").cast("long"), lit(True).alias("is_trusted")
        ).distinct()
    )
    trusted_docs = lookup_join(
        docs.select("doc_id", "text"), trusted, "doc_id", "left_semi"
    )
    # Wrap the language in a struct to make the join key null-safe.
    passthrough_cols = row_key().alias("key"), struct("lang").alias("language")
    score_docs = model.score if model else partial(train_and_score, trusted_docs)
    scores = score_docs(docs, *passthrough_cols, lenient=True)
    scored = scores.withColumn("doc_id", col("key.doc_id"))
    quantiles = materialize(
        _compute_quantiles_by_length(
            lookup_join(scored, trusted, "doc_id", "left"), quantile, min_trusted
        )
    )
    release(trusted)
    noise_scale = sqrt(
        _SHORT_TEXT_TOKENS / greatest("n_tokens", lit(_SHORT_TEXT_TOKENS))
    )
    margin = F.pow(lit(tolerance), when(col("has_enough"), noise_scale).otherwise(1))
    threshold = margin * get(
        "quantiles", least(_length_bucket(), size("quantiles") - 1)
    )
    return lookup_join(scored, quantiles, "language", "left").select(
        "doc_id",
        "language.lang",
        "n_tokens",
        "perplexity",
        threshold.alias("threshold"),
        coalesce(col("lenient_perplexity") <= threshold, lit(False)).alias("kept"),
        "key",
    )


def drop_high_perplexity(
    docs: DataFrame, trusted_ids: DataFrame, **options
) -> DataFrame:
    """Return the rows that `classify_by_perplexity` keeps, preserving all columns."""
    rejected = classify_by_perplexity(docs, trusted_ids, **options).filter(~col("kept"))
    join_key = struct(row_key().alias("key"), "lang")
    return filter_by_keys(
        docs, rejected.select(struct("key", "lang").alias("key")), "left_anti", join_key
    )


def _length_bucket() -> Column:
    """Return the zero-based length bucket, floor(log2(n_tokens))."""
    return length(F.bin("n_tokens")) - 1


def _compute_quantiles_by_length(
    scores: DataFrame, quantile: float, min_trusted: int
) -> DataFrame:
    """Return (language, has_enough, quantiles). Each length bucket's quantile also covers all longer buckets."""
    window = Window.partitionBy("language", "length")

    def reaches_quantile(count_col: str, fraction: float) -> Column:
        return F.sum(count_col).over(window.orderBy("bar")) >= fraction * F.sum(
            count_col
        ).over(window)

    n_reference = F.sum("n_trusted").over(window)
    has_enough = (n_reference >= min_trusted) & (
        (col("length") == 0) | (n_reference >= _MIN_REFERENCE_DOCS)
    )
    is_reached = when(has_enough, reaches_quantile("n_trusted", quantile)).otherwise(
        reaches_quantile("n_all", _UPPER_QUARTILE)
    )
    quantiles_by_length = sort_array(collect_list(struct("length", "quantile")))
    return (
        scores.dropna(subset="perplexity")
        .withColumn("length", explode(sequence(lit(0), _length_bucket())))
        .groupBy(
            "language", "length", ceil(log("perplexity") * _BINS_PER_NAT).alias("bar")
        )
        .agg(count("is_trusted").alias("n_trusted"), count("*").alias("n_all"))
        .withColumns({"is_reached": is_reached, "has_enough": has_enough})
        .filter("is_reached AND (has_enough OR length = 0)")
        .groupBy("language", "length", "has_enough")
        .agg(exp(F.min("bar") / _BINS_PER_NAT).alias("quantile"))
        .groupBy("language", "has_enough")
        .agg(quantiles_by_length["quantile"].alias("quantiles"))
    )
