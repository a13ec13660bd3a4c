"""Exact Jaccard set-similarity join, run as T-occurrence searches within cells of bounded size.

The input is a materialized table (set_id, n_shingles, shared, home). `shared` lists the shingles that
may also occur in other sets, rarest first, and `home` is their minimum hash, used as a bucketing key.

- Each set is indexed in one *cell* (a logical partition) based on `home`, so similar sets tend to be
  co-located. A hot key (a `home` with too many sets, `crowd` in column names) is salted across many cells.
- Similar sets must share one of the rarest shingles of each (prefix filtering). This determines
  which other cells each set has to probe.
- The cells of a large group of near-duplicates would all probe each other. To avoid this, a hot key's
  sets are first matched against a sample of themselves. The sets connected this way form a cluster
  (the `team` column), whose cells do not probe each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from matinee.llm.divide_skip import InvertedIndex
from matinee.operators.components import components_of_edges
from matinee.operators.joins import lookup_join
from matinee.settings import get_shuffle_partitions
from matinee.sources.scratch import is_empty, materialize, release, size_of

_LINK = pa.schema(
    [("node", pa.binary()), ("other", pa.binary()), ("similarity", pa.float64())]
)
_LINKS_PER_BATCH = 10_000
_BYTES_PER_SHINGLE = 16
# A hot key's sample fills a quarter of a cell.
_SAMPLES_PER_CELL = 4
_N_LEAST_HASHES = 6


def find_all_edges(sets: DataFrame, threshold: Fraction, cell_size: int) -> DataFrame:
    """Return one (node, other, similarity) row for each pair of sets that meets the threshold."""
    return _find_edges(
        _assign_cells(sets, _crowds(sets, cell_size), cell_size),
        threshold,
        every_link=True,
    )


def find_spanning_edges(
    sets: DataFrame, threshold: Fraction, cell_size: int
) -> DataFrame:
    """Return (node, other) edges with the same connected components as the full similarity graph."""
    hot_keys = _crowds(sets, cell_size)
    if is_empty(hot_keys):
        return _find_edges(
            _assign_cells(sets, hot_keys, cell_size), threshold, every_link=False
        )
    is_sampled = pmod(F.hash("set_id"), col("n_parts") * _SAMPLES_PER_CELL) == 0
    samples = materialize(lookup_join(sets, hot_keys, "home").filter(is_sampled))
    candidates = materialize(_find_candidate_clusters(sets, hot_keys, samples))
    clusters = components_of_edges(
        _find_sample_edges(sets.join(candidates, "set_id"), samples, threshold)
    )
    # Co-locate candidates that matched no cluster, so that the cluster has few cells to probe.
    bucket_key = coalesce(
        when(isnotnull("team"), xxhash64("team")), array_max("crowds").home, "home"
    )
    clustered = lookup_join(
        lookup_join(sets, clusters.toDF("set_id", "team"), "set_id", "left"),
        candidates,
        "set_id",
        "left",
    )
    clustered = materialize(
        clustered.select(
            "set_id", "n_shingles", "shared", "team", bucket_key.alias("home")
        )
    )
    assigned_sets = _assign_cells(
        clustered,
        _crowds(clustered, cell_size),
        cell_size,
        is_connected=isnotnull("team"),
    )
    edges = materialize(
        _find_edges(assigned_sets, threshold, every_link=False)
        .drop("similarity")
        .union(clusters)
    )
    release(samples, candidates, clusters, clustered)
    return edges


def _crowds(sets: DataFrame, cell_size: int) -> DataFrame:
    """Return (home, n_parts) for the hot keys: `home` values whose sets need more than one cell."""
    cell_counts = sets.groupBy("home").agg(
        ceil(F.sum(F.size("shared")) / cell_size).alias("n_parts")
    )
    return materialize(cell_counts.filter("n_parts > 1"))


def _find_candidate_clusters(
    sets: DataFrame, hot_keys: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return (set_id, crowds): the hot keys whose samples each set should be matched against.

    These are the set's own `home`, if hot, and the largest hot key whose sample shares one of the
    set's smallest hashes. The latter catches near-duplicates whose `home` was changed by an edit.
    """
    hot_key = struct("n_parts", "home").alias("crowd")
    min_hashes = explode(F.slice(sort_array("shared"), 1, _N_LEAST_HASHES)).alias(
        "hash"
    )
    hot_key_by_hash = (
        samples.select(hot_key, min_hashes)
        .groupBy("hash")
        .agg(F.max("crowd").alias("crowd"))
    )
    hash_matches = (
        lookup_join(sets.select("set_id", min_hashes), hot_key_by_hash, "hash")
        .groupBy("set_id")
        .agg(F.max("crowd"))
    )
    candidates = (
        lookup_join(sets, hot_keys, "home")
        .select("set_id", hot_key)
        .union(hash_matches)
    )
    return candidates.groupBy("set_id").agg(collect_set("crowd").alias("crowds"))


def _find_sample_edges(
    candidates: DataFrame, samples: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges from sets to the samples of their hot keys. Samples are replicated for each salt value."""
    replicated_samples = samples.withColumn(
        "part", explode(sequence(lit(0), col("n_parts") - 1))
    )
    index_entries = _to_cell_entries(
        replicated_samples, xxhash64("home", "part"), lit(False)
    )
    cell = xxhash64("crowd.home", pmod(xxhash64("set_id"), "crowd.n_parts"))
    probe_entries = _to_cell_entries(
        candidates.withColumn("crowd", explode("crowds")), cell, lit(True)
    )
    return _search(
        index_entries.union(probe_entries), threshold, every_link=False, downwards=False
    )


def _assign_cells(
    sets: DataFrame,
    hot_keys: DataFrame,
    cell_size: int,
    is_connected: Column | bool = False,
) -> DataFrame:
    """Add each set's bucket (`district`), the bucket's cell count (`n_cells`) and the set's cell (`cell_no`).

    A hot key whose sets are known to be connected gets its own bucket. Every other bucket is a single
    cell, holding many `home` values or one salted part of a hot key.
    """
    n_buckets = size_of(sets).n_bytes // (_BYTES_PER_SHINGLE * cell_size) + 1
    salt = pmod(xxhash64("set_id"), coalesce("n_parts", lit(1)))
    is_large_cluster = isnotnull("n_parts") & is_connected
    shared_bucket = (pmod("home", n_buckets) + salt) % n_buckets
    return lookup_join(sets, hot_keys, "home", "left").withColumns(
        {
            "district": when(is_large_cluster, col("home")).otherwise(shared_bucket),
            "n_cells": when(is_large_cluster, col("n_parts")).otherwise(1),
            "cell_no": when(is_large_cluster, salt).otherwise(0),
        }
    )


def _find_edges(
    assigned_sets: DataFrame, threshold: Fraction, every_link: bool
) -> DataFrame:
    """Return (node, other, similarity) edges within each cell and between different buckets.

    Each edge is found by querying with its larger set. The smaller set must share a larger fraction
    of its shingles, so it has a shorter prefix, and some sets need not be indexed at all.
    """
    size = col("n_shingles")
    index_prefix = _prefix_shingles(2 * threshold / (1 + threshold))
    prefix_index = (
        assigned_sets.withColumn("shingle", explode(index_prefix))
        .groupBy("shingle", col("district").alias("goal"), "n_cells")
        .agg(F.min(size).alias("smallest"), F.max(size).alias("largest"))
    )
    size_filter = (col("smallest") <= size) & (
        col("largest") * threshold.denominator >= size * threshold.numerator
    )
    probes = assigned_sets.select(
        "set_id",
        size,
        "district",
        explode(_prefix_shingles(threshold)).alias("shingle"),
    )
    probe_targets = (
        lookup_join(probes, prefix_index, "shingle")
        .filter(size_filter & (col("goal") != col("district")))
        .select("set_id", "goal", "n_cells")
        .distinct()
        .withColumn("goal_cell_no", explode(sequence(lit(0), col("n_cells") - 1)))
    )
    local_entries = _to_cell_entries(
        assigned_sets, xxhash64("district", "cell_no"), F.size(index_prefix) == 0
    )
    probe_sets = lookup_join(
        probe_targets, assigned_sets.select("set_id", size, "shared"), "set_id"
    )
    remote_entries = _to_cell_entries(
        probe_sets, xxhash64("goal", "goal_cell_no"), lit(True)
    )
    return _search(local_entries.union(remote_entries), threshold, every_link)


def _prefix_shingles(overlap_ratio: Fraction) -> Column:
    """Return a set's rarest shingles. Any set containing `overlap_ratio` of its shingles contains one of these."""
    min_overlap = expr(
        f"(n_shingles * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) div {overlap_ratio.denominator}"
    )
    return F.slice(
        "shared", 1, greatest(F.size("shared") - min_overlap + 1, lit(0)).cast("int")
    )


def _to_cell_entries(sets: DataFrame, cell: Column, is_probe_only: Column) -> DataFrame:
    return sets.select(
        "n_shingles",
        "set_id",
        cell.alias("cell"),
        is_probe_only.alias("is_guest"),
        "shared",
    )


def _search(
    entries: DataFrame, threshold: Fraction, every_link: bool, downwards: bool = True
) -> DataFrame:
    """Find edges to each cell's indexed sets: all if `every_link`, otherwise enough to preserve connectivity.

    With `downwards`, a query is compared only with sets that sort before it, by size and then by id.
    """

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = groupby(_iter_cell_entries(batches), lambda entry: entry.cell)
        edges = chain.from_iterable(
            _search_cell(cell, threshold, every_link, downwards) for _, cell in cells
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(zip(*edge_batch)), _LINK)

    return (
        entries.repartition(get_shuffle_partitions(entries.sparkSession), "cell")
        .sortWithinPartitions("cell", "is_guest")
        .mapInArrow(search_cells, "node binary, other binary, similarity double")
    )


class _CellEntry(NamedTuple):
    n_shingles: int
    set_id: bytes
    cell: int
    is_guest: bool
    shared: np.ndarray


def _iter_cell_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[_CellEntry]:
    for batch in batches:
        shared = (shingles.values.to_numpy() for shingles in batch["shared"])
        yield from map(
            _CellEntry,
            *[batch[name].to_pylist() for name in _CellEntry._fields[:-1]],
            shared,
        )


def _search_cell(
    entries: Iterable[_CellEntry],
    threshold: Fraction,
    every_link: bool,
    downwards: bool,
) -> Iterator[tuple]:
    """Yield one cell's edges. Entries to index come first; any number of probe-only entries are then streamed."""
    entry_groups = groupby(entries, lambda entry: entry.is_guest)
    only_probes, index_entries = next(entry_groups)
    if only_probes:
        return
    index_entries = sorted(index_entries)
    sort_keys = [entry[:2] for entry in index_entries]
    index = InvertedIndex(
        [entry.shared for entry in index_entries],
        [size for size, _ in sort_keys],
        threshold,
    )
    # Component labels from the edges found so far. The last slot is for the current probe-only entry.
    components = np.arange(len(index_entries) + 1)

    def next_unconnected(idx: int) -> int:
        if idx >= stop or components[idx] != components[query_idx]:
            return idx
        unconnected = np.flatnonzero(components[idx:stop] != components[query_idx])
        return idx + int(unconnected[0]) if len(unconnected) else stop

    for query in chain(
        index_entries, chain.from_iterable(probes for _, probes in entry_groups)
    ):
        position = bisect_left(sort_keys, query[:2])
        stop = position if downwards else len(index_entries)
        query_idx, components[-1] = -1 if query.is_guest else position, len(
            index_entries
        )
        next_candidate = int if every_link else next_unconnected
        for match_idx, overlap in index.search(
            query.shared, query.n_shingles, stop, next_candidate
        ):
            other = index_entries[match_idx]
            components[components == components[query_idx]] = components[match_idx]
            yield query.set_id, other.set_id, overlap / (
                query.n_shingles + other.n_shingles - overlap
            )
