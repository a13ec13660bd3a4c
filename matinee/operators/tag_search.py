"""Exact nearest-neighbour search for sets that share many high-frequency elements, called *tags*.

Sets are deduplicated by (size, tags) into *shapes*, and only shapes are compared. Shapes are sorted and
split into blocks, which groups similar ones together. A shape's k-th highest similarity within its own
block is a lower bound (`floor`) used to prune blocks that cannot reach it. Each pair of blocks that
share a tag is compared in one task, so Spark handles one row per block pair and a few per shape,
never one per pair of sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from matinee.operators.joins import fanout_join, lookup_join
from matinee.operators.ordered import top_k, with_position
from matinee.settings import get_shuffle_partitions
from matinee.sources.scratch import materialize, size_of

_SHAPES_PER_BLOCK = 2048
_MATCH_SCHEMA = "shape long, other_shape long, n_shared long, similarity double"


def find_nearest_by_tags(sets: DataFrame, is_target: Column, k: int) -> DataFrame:
    """Return (id, other_id, both_sizes, n_shared) for rows (id, size, tags), counting only shared tags.

    Neighbours are ranked by similarity based on that count, then by id. Of each set's top `k`, the
    result includes at least the pairs in which either set satisfies `is_target`.
    """
    tagged_sets = sets.filter(size("tags") > 0)
    distinct_shapes = materialize(
        tagged_sets.groupBy("size", "tags").agg(F.min("id").alias("first_id"))
    )
    sort_keys = [is_target, col("size") - size("tags"), "tags"]
    shapes = materialize(
        with_position(distinct_shapes, [], sort_keys, "shape").withColumn(
            "block", floor(col("shape") / _SHAPES_PER_BLOCK)
        )
    )
    diagonal_blocks = _build_blocks(shapes.withColumn("floor", lit(0.0))).withColumn(
        "other_shapes", col("shapes")
    )
    matches = materialize(
        _compare_block_pairs(
            diagonal_blocks.withColumn("other_block", col("block")), k + 1
        )
    )
    if size_of(shapes).n_rows >= _SHAPES_PER_BLOCK:
        lower_bound = when(count("*") > k, F.min("similarity")).otherwise(0.0)
        blocks = materialize(
            _build_blocks(
                shapes.join(
                    matches.groupBy("shape").agg(lower_bound.alias("floor")), "shape"
                )
            )
        )
        block_pairs = lookup_join(
            _find_candidate_block_pairs(shapes, is_target), blocks, "block"
        )
        block_pairs = lookup_join(
            block_pairs, blocks.toDF("other_block", "other_shapes"), "other_block"
        )
        matches = matches.union(_compare_block_pairs(block_pairs, k + 1))

    members = materialize(
        lookup_join(tagged_sets, shapes, ["size", "tags"]).select("shape", "id", "size")
    )
    first_ids = shapes.select(col("shape").alias("other_shape"), "first_id")
    matches = lookup_join(matches, first_ids, "other_shape")
    top_shapes = top_k(matches, ["shape"], [desc("similarity"), "first_id"], k + 1)
    representatives = (
        top_k(members, ["shape"], ["id"], k + 1)
        .drop("rank_no")
        .toDF("other_shape", "other_id", "other_size")
    )
    top_matches = top_k(
        lookup_join(top_shapes, representatives, "other_shape"),
        ["shape"],
        [desc("similarity"), "other_id"],
        k + 1,
    )
    return (
        lookup_join(members, top_matches, "shape")
        .filter(col("id") != col("other_id"))
        .withColumn("both_sizes", col("size") + col("other_size"))
    )


def _build_blocks(shapes: DataFrame) -> DataFrame:
    """Return (block, shapes), with each block's shapes sorted in tie-breaking order."""
    entry = struct("first_id", "shape", "size", "floor", "tags")
    return shapes.groupBy("block").agg(sort_array(collect_list(entry)).alias("shapes"))


def _find_candidate_block_pairs(shapes: DataFrame, is_target: Column) -> DataFrame:
    """Return (block, other_block) for different blocks sharing a tag that occurs in a target set of either."""
    block_tags = materialize(
        shapes.select(
            "block", is_target.alias("wanted"), explode("tags").alias("tag")
        ).distinct()
    )
    return (
        fanout_join(
            block_tags.toDF("other_block", "other_wanted", "tag"), block_tags, "tag"
        )
        .filter(
            (col("block") != col("other_block")) & (col("wanted") | col("other_wanted"))
        )
        .select("block", "other_block")
        .distinct()
    )


def _compare_block_pairs(block_pairs: DataFrame, top_n: int) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shapes, other_shapes in zip(batch["shapes"], batch["other_shapes"]):
                yield _find_top_matches(shapes.values, other_shapes.values, top_n)

    repartitioned = block_pairs.repartition(
        get_shuffle_partitions(block_pairs.sparkSession), "block", "other_block"
    )
    return repartitioned.mapInArrow(compare_batches, _MATCH_SCHEMA)


def _find_top_matches(
    shapes: pa.StructArray, other_shapes: pa.StructArray, top_n: int
) -> pa.RecordBatch:
    """Return each shape's `top_n` matches in `other_shapes` that share a tag and meet its lower bound."""
    (tags, positions), (other_tags, other_positions) = _build_tag_index(
        shapes
    ), _build_tag_index(other_shapes)
    sizes = shapes.field("size").to_numpy()
    other_sizes = other_shapes.field("size").to_numpy()
    lower_bounds = np.maximum(shapes.field("floor").to_numpy(), np.finfo(float).tiny)

    # Prune by an upper bound on similarity. The intersection is at most the shape's tags found in the other block.
    # The union adds at least that block's minimum non-tag count, plus any missing tags common to all its shapes.
    tag_counts = np.searchsorted(other_tags, tags, "right") - np.searchsorted(
        other_tags, tags
    )
    n_universal = np.count_nonzero(
        np.unique(other_tags, return_counts=True)[1] == len(other_shapes)
    )
    n_missing_universal = n_universal - np.bincount(
        positions, tag_counts == len(other_shapes)
    )
    min_union = (
        sizes + n_missing_universal + (other_sizes - np.bincount(other_positions)).min()
    )
    is_candidate = np.bincount(positions, tag_counts > 0) / min_union >= lower_bounds

    overlap = np.zeros((is_candidate.sum(), len(other_shapes)), np.int32)
    row_by_position = np.cumsum(is_candidate) - 1
    is_candidate_tag = is_candidate[positions] & (tag_counts > 0)
    distinct_tags, offsets = np.unique(tags[is_candidate_tag], return_index=True)
    for tag, rows in zip(
        distinct_tags,
        np.split(row_by_position[positions[is_candidate_tag]], offsets[1:]),
    ):
        matching_positions = other_positions[
            slice(*np.searchsorted(other_tags, [tag, tag + 1]))
        ]
        overlap[rows] += np.bincount(
            matching_positions, minlength=len(other_shapes)
        ).astype(np.int32)
    similarity = overlap / (sizes[is_candidate, None] + other_sizes - overlap)
    cutoff_index = max(len(other_shapes) - top_n, 0)
    min_similarity = np.maximum(
        np.partition(similarity, cutoff_index, axis=1)[:, cutoff_index],
        lower_bounds[is_candidate],
    )
    rows, columns = np.nonzero(similarity >= min_similarity[:, None])
    order = np.lexsort((-similarity[rows, columns], rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < top_n]
    rows, columns = rows[order], columns[order]
    matches = {
        "shape": shapes.field("shape").to_numpy()[is_candidate][rows],
        "other_shape": other_shapes.field("shape").to_numpy()[columns],
        "n_shared": overlap[rows, columns].astype(np.int64),
        "similarity": similarity[rows, columns],
    }
    return pa.record_batch(matches)


def _build_tag_index(shapes: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index as parallel arrays: the sorted tags and the position of each tag's shape."""
    tag_arrays = shapes.field("tags")
    tags = tag_arrays.flatten().to_numpy()
    positions = np.repeat(np.arange(len(tag_arrays)), tag_arrays.value_lengths())
    order = np.argsort(tags, kind="stable")
    return tags[order], positions[order]
