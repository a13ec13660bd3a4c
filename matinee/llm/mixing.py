"""Temperature sampling: rebalance the sources' shares of a token budget and sample documents to match.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent. An exponent of 1
keeps the original proportions and 0 weights all sources equally. Each source is hash-partitioned into
blocks of documents and read until its token quota is reached, with the blocks reshuffled every epoch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from matinee.llm.frames import add_derived_columns, word_count
from matinee.operators.joins import lookup_join
from matinee.operators.ordered import with_position
from matinee.sources.scratch import materialize, release

_BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixTarget:
    """Constraints on a data mixture.

    `entropy` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    `max_epochs` limits how often any source is repeated, and takes precedence if the two conflict.
    `budget` is the number of tokens to sample and defaults to the total in the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                f"entropy must lie in [0, 1], and max_epochs and budget be positive: {self}"
            )


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, target: MixTarget
) -> float:
    """Return the exponent closest to 1 that meets the target, given the number of sources of each size."""
    total_tokens = float(sizes @ n_sources)
    budget = total_tokens if target.budget is None else target.budget
    if budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens:.0f} tokens cannot fill a budget of {budget} in {target.max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        unnormalized = (sizes / total_tokens) ** exponent
        return unnormalized / (unnormalized @ n_sources)

    def meets_min_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ n_sources
        )
        return entropy >= target.entropy * np.log(n_sources.sum()) - 1e-12

    def is_within_max_epochs(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= target.max_epochs

    return max(
        _bisect_boundary(meets_min_entropy, 0.0, 1.0),
        _bisect_boundary(is_within_max_epochs, 1.0, 0.0),
    )


def compute_source_weights(
    sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add `exponent`, `weight` and `quota` (in tokens), given one row per source with `source_tokens` > 0.

    Only the distinct sizes are collected to the driver, and there are at most sqrt(2 * tokens) of them.
    """
    histogram = sorted(sizes.groupBy("source_tokens").count().collect()) or [
        (max(target.budget or 0, 1), 1)
    ]
    distinct_sizes, n_sources = np.array(histogram, np.float64).T
    exponent = choose_exponent(distinct_sizes, n_sources, target)
    budget = (
        float(distinct_sizes @ n_sources) if target.budget is None else target.budget
    )
    weight = F.pow("source_tokens", exponent) / float(
        distinct_sizes**exponent @ n_sources
    )
    return sizes.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "quota": F.round(weight * budget).cast("long"),
        }
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    n_tokens: Column | None = None,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Return one row for each time a document is sampled, with n_tokens, weight, epoch and position added.

    `n_tokens` is the document's size and defaults to its word count. `weight` is its source's weight,
    and `epoch` numbers its occurrences from 0. `position` is the fraction of the source's quota consumed
    before the row, so sorting by it interleaves the sources according to their weights. A source exceeds
    its quota by less than one document, and its documents' sample counts differ by at most one.

    The result depends only on `seed` and the rows, not on their partitioning. A null source is treated
    as a separate source. Documents without tokens are never sampled. Ids are only used to randomize the
    order: rows with null or duplicate ids are sampled as separate documents, in arbitrary relative order.
    """

    def sample_rows(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("lot", xxhash64("lot", "n_tokens"))
        doc_lengths = materialize(rows.drop("row"))
        non_empty = doc_lengths.filter(col("n_tokens") > 0)
        sizes = materialize(
            non_empty.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
        )
        n_blocks = ceil(col("source_tokens") / block_tokens)

        def assign_blocks(df: DataFrame) -> DataFrame:
            return lookup_join(df, sizes, "source").withColumn(
                "block", pmod("lot", n_blocks)
            )

        blocks = (
            assign_blocks(non_empty)
            .groupBy("source", "block")
            .agg(F.sum("n_tokens").alias("block_tokens"))
        )
        schedule = _schedule_block_reads(
            lookup_join(blocks, compute_source_weights(sizes, target), "source"), seed
        )
        release(doc_lengths)
        return _read_blocks(assign_blocks(rows), schedule)

    input_cols = [
        # Wrap the source in a struct to make the join key null-safe.
        struct("source").alias("source"),
        xxhash64(lit(seed), "doc_id").alias("lot"),
        (word_count() if n_tokens is None else n_tokens).cast("long").alias("n_tokens"),
    ]
    return add_derived_columns(docs, input_cols, sample_rows)


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Bisect for the point closest to `end` that satisfies `predicate`, which must hold at `start`."""
    if predicate(end):
        return end
    for _ in range(_BISECTION_ITERATIONS):
        mid = (start + end) / 2
        start, end = (mid, end) if predicate(mid) else (start, mid)
    return start


def _schedule_block_reads(blocks: DataFrame, seed: int) -> DataFrame:
    """Return each block read that starts within its source's quota, with its starting token offset as `spent`."""
    last_epoch = expr("(quota - 1) div source_tokens").cast("int")
    block_reads = materialize(
        blocks.filter(col("quota") > 0).withColumn(
            "epoch", explode(sequence(lit(0), last_epoch))
        )
    )
    sort_keys = ["epoch", xxhash64(lit(seed), "source", "epoch", "block"), "block"]
    schedule = materialize(
        with_position(block_reads, ["source"], sort_keys, "start", col("block_tokens"))
        .filter(col("start") <= col("quota"))
        .select(
            "source",
            "block",
            "epoch",
            "weight",
            "quota",
            (col("start") - 1).alias("spent"),
        )
    )
    release(block_reads)
    return schedule


def _read_blocks(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    block_window = (
        Window.partitionBy("source", "block")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_tokens = greatest("n_tokens", lit(0))
    with_offsets = rows.withColumn(
        "offset", F.sum(n_tokens).over(block_window) - n_tokens
    ).filter(n_tokens > 0)
    tokens_consumed = col("spent") + col("offset")
    return (
        lookup_join(with_offsets, schedule, ["source", "block"])
        .filter(tokens_consumed < col("quota"))
        .select(
            "row",
            "n_tokens",
            "weight",
            "epoch",
            (tokens_consumed / col("quota")).alias("position"),
        )
    )
