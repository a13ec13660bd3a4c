"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Count shingles across the corpus. Drop those that occur in only one document, then prune documents
   with too few remaining shingles to reach the threshold. This eliminates most documents.
2. Deduplicate identical shingle sets, so exact duplicates add no further cost.
3. Join the sets by T-occurrence search (see `set_join` and `divide_skip`). The connected components
   of the resulting similarity graph are the duplicate groups.

Text is split into words on ASCII whitespace, with A to Z lowercased. A document's set is its distinct
n-grams of `shingle` words, compared by 64-bit hash. A shorter text is a single shingle; a text without
words has none and never matches. Two rows match if their sets' Jaccard similarity is at least
`threshold`, regardless of id, so repeated rows match like any other duplicates. Other columns are ignored.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    struct,
)

from matinee.llm import arrays
from matinee.llm.arrays import TextBuffer, TokenizedTexts, splitmix64
from matinee.llm.blocks import BlockPartitions, text_bytes
from matinee.llm.count_min import CountMin, build_merged_sketch
from matinee.llm.frames import row_key, filter_by_keys
from matinee.llm.set_join import find_all_edges, find_spanning_edges
from matinee.operators.components import components_of_edges
from matinee.operators.joins import lookup_join
from matinee.sources.scratch import materialize, release

_CELL_SIZE = 1 << 17
_MEMBERSHIP_SCHEMA = (
    "key struct<doc_id: long, digest: long>, n_shingles long, set_id binary, is_candidate boolean, "
    "shared array<long>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    cell_size: int = _CELL_SIZE,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, group_size) for every row.

    A group is a connected component of matching rows, and `component_id` is its smallest non-null id.
    Edges between sets that are already connected are skipped, so a large group is never expanded
    into all its pairs. `cell_size` controls the task size, in shingles, and does not affect the result.
    """
    return _assign_duplicate_groups(docs, shingle, threshold, cell_size).select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each group, preserving all columns."""
    duplicates = materialize(
        _assign_duplicate_groups(docs, shingle, threshold)
        .where("group_size > 1")
        .select("key", "first")
    )
    singletons = filter_by_keys(docs, duplicates.select("key"), "left_anti")
    representatives = filter_by_keys(
        docs, duplicates.select(col("first").alias("key")), "left_semi", once=True
    )
    release(duplicates)
    return singletons.union(representatives)


def find_similar_pairs(
    docs: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    cell_size: int = _CELL_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Each pair appears once as (set_id, other_id, similarity). The mapping is (doc_id, set_id).
    """
    min_similarity = _ratio(threshold)
    members, sets = _build_distinct_shingle_sets(docs, shingle, min_similarity)
    pairs = find_all_edges(sets, min_similarity, cell_size).toDF(
        "set_id", "other_id", "similarity"
    )
    return pairs, members.select("key.doc_id", "set_id")


def _ratio(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)


def _assign_duplicate_groups(
    docs: DataFrame, shingle: int, threshold: float, cell_size: int = _CELL_SIZE
) -> DataFrame:
    """Return (key, n_shingles, first, group_size) per row, where `first` is its group representative's key."""
    min_similarity = _ratio(threshold)
    members, sets = _build_distinct_shingle_sets(docs, shingle, min_similarity)
    components = components_of_edges(
        find_spanning_edges(sets, min_similarity, cell_size)
    )
    set_components = lookup_join(
        sets.withColumn("node", col("set_id")), components, "node", "left"
    ).select(
        "set_id", "least", "n_docs", coalesce("component", "set_id").alias("component")
    )
    groups = set_components.groupBy("component").agg(
        F.min("least").key.alias("first"), F.sum("n_docs").alias("size")
    )
    groups_by_set = lookup_join(
        set_components.select("set_id", "component"), groups, "component"
    )
    singletons = members.where(~col("is_candidate")).select(
        "key", "n_shingles", col("key").alias("first"), lit(1)
    )
    assignments = materialize(
        lookup_join(members.where("is_candidate"), groups_by_set, "set_id")
        .select("key", "n_shingles", "first", col("size").alias("group_size"))
        .union(singletons)
    )
    release(members, sets, components)
    return assignments


def _build_distinct_shingle_sets(
    docs: DataFrame, shingle: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set membership, and the distinct candidate sets with their `shared` shingles."""
    blocks = BlockPartitions(
        docs.select(row_key().alias("key"), "text"), text_bytes(docs)
    )
    sketch = CountMin(blocks.count)

    def build_members(rows: pa.Table, counts: np.ndarray) -> pa.Table:
        row_numbers, hashes = _hash_shingles(rows, shingle)
        return _members(
            rows["key"], row_numbers, hashes, sketch.look_up(hashes, counts), threshold
        )

    counts = build_merged_sketch(
        blocks, sketch, lambda rows: _hash_shingles(rows, shingle)[1]
    )
    members = materialize(
        blocks.map(build_members, _MEMBERSHIP_SCHEMA, knowing=(counts,))
    )
    sets = (
        members.where("is_candidate")
        .groupBy("set_id", "n_shingles")
        .agg(
            count("*").alias("n_docs"),
            F.min(struct(isnull("key.doc_id").alias("lacks_id"), "key")).alias("least"),
            first("shared", ignorenulls=True).alias("shared"),
        )
    )
    return members, materialize(sets.withColumn("home", array_min("shared")))


def _hash_shingles(rows: pa.Table, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row number and hash of every distinct shingle in each row."""
    words = TokenizedTexts(TextBuffer(rows["text"], lower=True))
    word_hashes = words.hashes()
    row_numbers, starts = words.windows(shingle_size)
    hashes = arrays.window_hashes(word_hashes, shingle_size)[starts]
    is_first = ~pd.Series(hashes + splitmix64(row_numbers)).duplicated().to_numpy()
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_size))
    text_hashes = np.zeros(len(short_rows), np.uint64)
    for i in range(shingle_size - 1):
        has_word = words.counts[short_rows] > i
        text_hashes[has_word] = splitmix64(
            text_hashes[has_word] + word_hashes[words.firsts[short_rows[has_word]] + i]
        )
    return np.concatenate((row_numbers[is_first], short_rows)), np.concatenate(
        (hashes[is_first], text_hashes)
    )


def _members(
    keys: pa.ChunkedArray,
    row_numbers: np.ndarray,
    hashes: np.ndarray,
    counts: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    """Fingerprint each row's set in a block. One row per candidate set lists its shared shingles, rarest first."""
    n_rows, is_shared = len(keys), counts > 1
    sizes = np.bincount(row_numbers, minlength=n_rows)
    n_shared = np.bincount(row_numbers[is_shared], minlength=n_rows)
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    fingerprints = np.zeros((2, n_rows), np.uint64)
    for hash_sums, values in zip(fingerprints, (hashes, splitmix64(hashes))):
        np.add.at(hash_sums, row_numbers, values)
    set_ids = pd.Series([fingerprint.tobytes() for fingerprint in fingerprints.T])
    is_representative = is_candidate & ~set_ids.duplicated().to_numpy()
    indices = np.flatnonzero(is_shared & is_representative[row_numbers])
    indices = indices[
        np.lexsort((hashes[indices], counts[indices], row_numbers[indices]))
    ]
    shared = arrays.build_list_array(
        row_numbers[indices],
        pa.array(hashes[indices].view(np.int64)),
        n_rows,
        mask=~is_representative,
    )
    columns = [keys, sizes, pa.array(set_ids, pa.binary()), is_candidate, shared]
    return pa.table(columns, ["key", "n_shingles", "set_id", "is_candidate", "shared"])
