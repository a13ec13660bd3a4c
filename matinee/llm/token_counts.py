"""Token statistics from the exact histogram of document lengths.

The corpus is tokenized once. Its histogram has at most sqrt(2 * tokens) bins, and all totals,
quantiles and truncation statistics are derived from suffix sums over those bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
)

from matinee.llm.tokenizer import token_count
from matinee.sources.scratch import materialize

_LENGTHS_PER_PAGE = 1024


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return a materialized histogram (n_tokens, n_docs) with one row per distinct token count.

    Duplicate rows are counted, and a null text has length 0. Histograms are additive: the functions
    below accept the union of several histograms without re-aggregation.
    """
    lengths = docs.select(
        token_count(docs.sparkSession, "text", tokenizer_path).alias("n_tokens")
    )
    return materialize(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))


def build_context_limit_table(histogram: DataFrame) -> DataFrame:
    """Compute truncation statistics for every context limit from 0 to the maximum document length.

    | column        | meaning                                                     |
    | context_limit | the limit, in tokens                                        |
    | n_docs        | documents of exactly that length                            |
    | n_docs_cut    | documents longer than the limit                             |
    | n_tokens_kept | tokens left after truncating every document to the limit    |
    | n_tokens_lost | tokens removed by truncation                                |
    | share_fitting | fraction of documents within the limit                      |
    | total_docs, total_tokens | corpus totals, the same in every row             |

    An empty histogram produces no rows.
    """
    limit = col("context_limit")
    n_docs = col("n_docs")
    n_tokens = col("n_tokens")
    bins = histogram.groupBy(n_tokens.alias("context_limit")).agg(
        F.sum(n_docs).alias("n_docs")
    )
    page_start = col("page") * _LENGTHS_PER_PAGE
    page_end = (col("page") + 1) * _LENGTHS_PER_PAGE - 1
    suffix_window = (
        Window.partitionBy("page")
        .orderBy(limit.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_truncated_docs = col("docs_beyond") + coalesce(
        F.sum(n_docs).over(suffix_window), lit(0)
    )
    truncated_doc_tokens = col("tokens_beyond") + coalesce(
        F.sum(n_docs * limit).over(suffix_window), lit(0)
    )
    n_tokens_lost = truncated_doc_tokens - limit * n_truncated_docs
    return (
        _aggregate_pages(histogram)
        .withColumn(
            "context_limit", explode(sequence(page_start, least(page_end, "longest")))
        )
        .join(bins, "context_limit", "left")
        .select(
            limit,
            coalesce(n_docs, lit(0)).alias("n_docs"),
            n_truncated_docs.alias("n_docs_cut"),
            (col("total_tokens") - n_tokens_lost).alias("n_tokens_kept"),
            n_tokens_lost.alias("n_tokens_lost"),
            ((col("total_docs") - n_truncated_docs) / col("total_docs")).alias(
                "share_fitting"
            ),
            "total_docs",
            "total_tokens",
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return (share, n_tokens): the smallest document length covering at least each given fraction of documents."""
    probability = explode(
        array(
            *[
                lit(Decimal(str(value))).cast("decimal(13, 12)")
                for value in probabilities
            ]
        )
    )
    n_within_limit = col("total_docs") - col("n_docs_cut")
    return (
        build_context_limit_table(histogram)
        .filter(col("n_docs") > 0)
        .withColumn("share", probability)
        .filter(n_within_limit >= col("share") * col("total_docs"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("context_limit").alias("n_tokens"))
    )


def _aggregate_pages(histogram: DataFrame) -> DataFrame:
    """Return one row per page (range of consecutive lengths), with corpus totals and sums over later pages.

    Only these rows are sorted in a single task: about 1,000 per million tokens of the longest text.
    """
    n_docs = col("n_docs")
    n_tokens = col("n_tokens")
    totals = histogram.agg(
        F.sum(n_docs).alias("total_docs"),
        F.sum(n_docs * n_tokens).alias("total_tokens"),
        F.max(n_tokens).alias("longest"),
    )
    page_sums = histogram.groupBy(_page_number(n_tokens).alias("page")).agg(
        F.sum(n_docs).alias("docs"), F.sum(n_docs * n_tokens).alias("tokens")
    )
    suffix_window = (
        Window.partitionBy("longest")
        .orderBy(desc("page"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_sums = {
        f"{name}_beyond": coalesce(F.sum(name).over(suffix_window), lit(0))
        for name in ("docs", "tokens")
    }
    return (
        totals.withColumn(
            "page", explode(sequence(lit(0), _page_number(col("longest"))))
        )
        .join(page_sums, "page", "left")
        .withColumns(suffix_sums)
        .repartition("page")
    )


def _page_number(length: Column) -> Column:
    return floor(length / _LENGTHS_PER_PAGE)
