"""Exact Jaccard similarity between sets, without a self-join on high-frequency elements.

Both operators take distinct rows (id, element) of strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_get,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    stack,
    when,
    zeroifnull,
)

from matinee.operators.joins import fanout_join, lookup_join
from matinee.operators.ordered import top_k
from matinee.operators.sets import find_large_groups
from matinee.operators.tag_search import find_nearest_by_tags
from matinee.sources.scratch import fits_broadcast, is_empty, materialize, project

# Sets with up to this many tags are indexed by every tag combination; the rest use a blocked search.
_TAG_COUNT_THRESHOLD = 6
_EPSILON = 1e-9


def find_most_similar(members: DataFrame, k: int) -> DataFrame:
    """Return each set's `k` nearest neighbours as (id, rank_no, other_id, n_shared, similarity).

    Ties are broken by ascending id. High-frequency elements, called *tags*, are excluded from the
    self-join. Among the sets that overlap a given set only in one tag combination, the smallest are
    the most similar, so only the `k + 1` smallest sets per combination are needed as candidates.
    Sets with too many combinations are handled by `find_nearest_by_tags`. Only sets that share a
    non-tag element are compared directly.
    """
    members = materialize(members)
    frequent_elements = find_large_groups(members, ["element"])
    if is_empty(frequent_elements):
        sizes = members.groupBy("id").agg(count("*").alias("size"))
        return _top_k_by_similarity(
            _count_shared_from_postings(
                materialize(lookup_join(members, sizes, "id")), lit(0)
            ),
            k,
        )

    tag_ids = materialize(
        frequent_elements.select("element", monotonically_increasing_id().alias("tag"))
    )
    sets = materialize(_collect_set_tags(members, tag_ids))
    has_few_tags = F.size("tags") <= _TAG_COUNT_THRESHOLD
    compact_sets = sets.withColumn("tags", when(has_few_tags, col("tags")))
    postings = materialize(
        lookup_join(
            lookup_join(members, frequent_elements, "element", "left_anti"),
            compact_sets,
            "id",
        )
    )
    either_untagged = (array_size("tags") == 0) | (array_size("other_tags") == 0)
    n_shared_tags = when(either_untagged, 0).otherwise(
        array_size(array_intersect("tags", "other_tags"))
    )
    candidate_dfs = [
        _generate_tag_candidates(sets.filter(has_few_tags), k).withColumn(
            "n_shared", n_shared_tags
        )
    ]
    if sets.filter(~has_few_tags).isEmpty():
        candidate_dfs.append(
            _top_k_by_similarity(
                _count_shared_from_postings(postings, n_shared_tags), k
            )
        )
    else:
        candidate_dfs += [
            _count_shared_with_tags(postings, n_shared_tags, sets, k),
            find_nearest_by_tags(sets, ~has_few_tags, k),
        ]
    # A pair that also shares a non-tag element gets its full count from the direct comparison, or is outside the top k.
    columns = ["id", "other_id", "both_sizes", "n_shared"]
    candidates = reduce(DataFrame.union, [df.select(*columns) for df in candidate_dfs])
    return _top_k_by_similarity(
        candidates.groupBy(*columns[:3]).agg(F.max("n_shared").alias("n_shared")), k
    )


def find_similar_pairs(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all (id, other_id, similarity) with id < other_id and a similarity of at least `threshold`.

    Uses prefix filtering (Chaudhuri et al., 2006): two such sets must share one of the rarest elements
    of each, so elements that occur in nearly every set are never used to generate candidates.
    """
    members = materialize(members)
    element_counts = members.groupBy("element").agg(count("*").alias("n_holders"))
    postings = materialize(lookup_join(members, element_counts, "element"))
    sets = _compute_prefix_cutoffs(postings, threshold).filter(col("size") >= min_size)
    prefixes = materialize(
        lookup_join(postings.filter(col("n_holders") > 1), sets, "id")
        .filter(col("n_holders") <= col("cutoff"))
        .drop("n_holders")
    )
    min_overlap = col("both_sizes") * (threshold / (1 + threshold)) - _EPSILON
    # Any remaining overlap lies in the suffix of the set with the lower cutoff.
    has_lower_cutoff = col("cutoff") <= col("other_cutoff")
    max_suffix_overlap = when(has_lower_cutoff, col("n_beyond")).otherwise(
        col("other_n_beyond")
    )
    candidates = (
        _join_candidate_pairs(prefixes, prefixes, ["element"])
        .filter(
            (col("id") < col("other_id")) & (least("size", "other_size") >= min_overlap)
        )
        .transform(_count_shared_elements, max_suffix_overlap)
        .filter(col("n_shared") >= min_overlap)
        .drop("n_shared")
    )
    return (
        fanout_join(members, candidates, "id")
        .join(
            members.withColumnRenamed("id", "other_id"),
            ["other_id", "element"],
            "left_semi",
        )
        .transform(_count_shared_elements, lit(0))
        .select("id", "other_id", _jaccard().alias("similarity"))
        .filter(col("similarity") >= threshold)
    )


def _jaccard() -> Column:
    return col("n_shared") / (col("both_sizes") - col("n_shared"))


def _join_candidate_pairs(
    left: DataFrame, right: DataFrame, on: list[str]
) -> DataFrame:
    """Join rows of different sets on `on`, prefixing the right side's non-key columns with `other_`."""
    # Rename both sides the same way so that a self-join scans and shuffles its input only once.
    pairs = fanout_join(
        _prefix_columns(left, "own_", on),
        _prefix_columns(right, "other_", on),
        on,
        cluster_by="own_id",
    )
    return (
        pairs.toDF(*[c.removeprefix("own_") for c in pairs.columns])
        .filter(col("id") != col("other_id"))
        .withColumn("both_sizes", col("size") + col("other_size"))
    )


def _prefix_columns(df: DataFrame, prefix: str, exclude: list[str]) -> DataFrame:
    return project(
        df, *[c if c in exclude else col(c).alias(prefix + c) for c in df.columns]
    )


def _count_shared_elements(pairs: DataFrame, extra: Column, *keep: Column) -> DataFrame:
    return pairs.groupBy("id", "other_id", "both_sizes", *keep).agg(
        (count("*") + F.max(extra)).alias("n_shared")
    )


def _count_shared_from_postings(
    postings: DataFrame, extra: Column, *keep: Column
) -> DataFrame:
    """Self-join the postings and apply `_count_shared_elements`, returning each pair in both directions.

    If the postings can be broadcast, pairs are counted within their partitions. Otherwise counting
    requires a shuffle, so only one direction of each pair is shuffled and the result is mirrored.
    """
    pairs = _join_candidate_pairs(postings, postings, ["element"])
    if fits_broadcast(postings):
        return _count_shared_elements(pairs, extra, *keep)
    return _symmetrize_pairs(
        _count_shared_elements(pairs.filter(col("id") < col("other_id")), extra, *keep)
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    ids = stack(lit(2), "id", "other_id", "other_id", "id").alias("id", "other_id")
    return pairs.select(ids, *pairs.drop("id", "other_id").columns)


def _top_k_by_similarity(
    counts: DataFrame, k: int, keys: Sequence[str] = ("id",)
) -> DataFrame:
    scored = counts.withColumn("similarity", _jaccard())
    return top_k(scored, keys, [desc("similarity"), "other_id"], k)


def _collect_set_tags(members: DataFrame, tag_ids: DataFrame) -> DataFrame:
    """Return (id, size, tags) for every set in a single pass over `members`."""
    return (
        lookup_join(members.filter(isnotnull("id")), tag_ids, "element", "left")
        .groupBy("id", "tag")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("size"), sort_array(collect_list("tag")).alias("tags")
        )
    )


def _count_shared_with_tags(
    postings: DataFrame, n_shared_tags: Column, sets: DataFrame, k: int
) -> DataFrame:
    """Return at least each set's top `k` pairs from `_count_shared_from_postings`, counting shared tags too.

    Used when some tag arrays are too long to include in the postings. A pair missing such an array is
    *pending*: its count is completed by looking up the smaller set's tags, in one direction only.
    All other counts are final, so only their top `k` per set are materialized.
    """
    pair_columns = ["id", "other_id", "both_sizes"]
    is_pending = isnotnull("smaller")
    smaller_set_id = when(col("size") <= col("other_size"), col("id")).otherwise(
        col("other_id")
    )
    pair_counts = materialize(
        _count_shared_from_postings(
            postings,
            zeroifnull(n_shared_tags),
            when(n_shared_tags.isNull(), smaller_set_id).alias("smaller"),
        )
        .filter(~is_pending | (col("id") < col("other_id")))
        # Rank each pending pair in its own group so that the top-k filter never drops it.
        .withColumn("open_with", when(is_pending, col("other_id")))
        .transform(_top_k_by_similarity, k, ["id", "open_with"])
        .select(*pair_columns, "smaller", "n_shared")
    )
    tags = sets.select("id", explode("tags").alias("tag"))
    larger_set_id = when(col("smaller") == col("id"), col("other_id")).otherwise(
        col("id")
    )
    tag_probes = fanout_join(
        pair_counts.filter(is_pending), tags.toDF("smaller", "tag"), "smaller"
    ).withColumn("larger", larger_set_id)
    tag_lookup = tags.toDF("larger", "tag").withColumn("is_held", lit(True))
    resolved_counts = (
        lookup_join(tag_probes, tag_lookup, ["larger", "tag"], "left")
        .groupBy(*pair_columns)
        .agg((F.max("n_shared") + count("is_held")).alias("n_shared"))
    )
    final_counts = pair_counts.filter(~is_pending).select(*pair_columns, "n_shared")
    return final_counts.union(
        _top_k_by_similarity(_symmetrize_pairs(resolved_counts), k).select(
            *final_counts.columns
        )
    )


def _generate_tag_candidates(sets: DataFrame, k: int) -> DataFrame:
    """Pair each set with the `k + 1` smallest sets containing each combination of its tags."""
    masks = sequence(lit(1), F.pow(lit(2), F.size("tags")).cast("int") - 1)
    selected_tags = F.filter("tags", lambda _, index: bit_get("mask", index) == 1)
    combinations = (
        sets.filter(F.size("tags") > 0)
        .withColumn("mask", explode(masks))
        .select("id", "size", "tags", selected_tags.alias("combination"))
    )
    smallest_sets = top_k(combinations, ["combination"], ["size", "id"], k + 1).drop(
        "rank_no"
    )
    return _join_candidate_pairs(combinations, smallest_sets, ["combination"])


def _compute_prefix_cutoffs(postings: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's prefix cutoff (a maximum element frequency, `n_holders`) and suffix length.

    Only a frequency histogram is sorted per set. It has at most sqrt(2 * rows) bins, regardless of set size.
    """
    set_window = Window.partitionBy("id")
    size = col("size")
    suffix_length = col("n_beyond")
    return (
        postings.groupBy("id", "n_holders")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn(
            "n_beyond", size - F.sum("count").over(set_window.orderBy("n_holders"))
        )
        .filter(suffix_length < size * threshold - _EPSILON)
        .groupBy("id", "size")
        .agg(F.min("n_holders").alias("cutoff"), F.max(suffix_length).alias("n_beyond"))
    )
