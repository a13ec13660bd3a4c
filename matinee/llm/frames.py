"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from matinee.functions.evaluation import quoted
from matinee.operators.joins import lookup_join
from matinee.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Return a composite key of ID and text hash, which identifies a document even if its ID is null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("digest")
    )


def pack_rows(docs: DataFrame, *input_cols: Column) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions, and select `input_cols` alongside it."""
    return docs.select(struct(*map(quoted, docs.columns)).alias("row"), *input_cols)


def filter_by_keys(
    docs: DataFrame,
    keys: DataFrame,
    how: str,
    join_key: Column | None = None,
    once: bool = False,
) -> DataFrame:
    """Filter documents with a `left_semi` or `left_anti` join against the `key` column of `keys`.

    `join_key` defaults to `row_key()`. If `once` is set, the result is deduplicated by join key.
    """
    keyed_df = pack_rows(
        docs, (row_key() if join_key is None else join_key).alias("key")
    )
    filtered_df = lookup_join(keyed_df, materialize(keys.distinct()), "key", how)
    return (filtered_df.dropDuplicates(["key"]) if once else filtered_df).select(
        "row.*"
    )


def add_derived_columns(
    docs: DataFrame,
    input_cols: list[Column],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add derived columns to the documents, avoiding name collisions with intermediate columns.

    `transform` receives `input_cols` and the original columns packed into a `row` struct. It must
    return `row` and the columns to add.
    """
    derived_df = transform(pack_rows(docs, *input_cols))
    new_cols = [name for name in derived_df.columns if name != "row"]
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    ]
    return derived_df.select(*passthrough_cols, *new_cols)


def sample_texts(docs: DataFrame, max_docs: int) -> DataFrame:
    """Sample at most `max_docs` distinct texts for model fitting. Sampling depends only on content."""
    n_buckets = 1 << 40
    bucket = pmod(xxhash64("text"), lit(n_buckets))
    # Undersample slightly so that the limit drops nothing, unless one text is heavily duplicated.
    n_docs = docs.count()
    fraction = 1.0 if n_docs <= max_docs else 0.8 * max_docs / n_docs
    sampled_df = docs.select("text").filter(
        col("text").isNotNull() & (bucket < int(fraction * n_buckets))
    )
    return sampled_df.distinct().limit(max_docs)
