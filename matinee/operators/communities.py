"""Community detection by greedy modularity merging, on a graph given as distinct (node, group) rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct, xxhash64

from matinee.operators.joins import lookup_join
from matinee.sources.scratch import is_empty, materialize, release, size_of


def label_communities(memberships: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return materialized (node, label) rows, where nodes with the same label form a community.

    Every node starts in its own community. In each iteration, communities merge in parallel into the
    neighbour with the highest modularity gain (Clauset et al., 2004), until an iteration gains less
    than `min_gain`. Within a group, edges go only to its dominant community, which avoids expanding
    the group into all pairs.
    """
    memberships = materialize(memberships)
    n_memberships = size_of(memberships).n_rows
    labelled = materialize(memberships.withColumn("label", col("node")))
    gain = math.inf
    while 2 * gain >= min_gain * n_memberships and not is_empty(
        merges := _find_best_merges(labelled, n_memberships)
    ):
        previous = labelled
        joined = lookup_join(labelled, merges, "label", "left")
        labelled = materialize(
            joined.select("node", "group", coalesce("into", "label").alias("label"))
        )
        gain = merges.agg(F.sum("gain")).first()[0]
        release(previous, merges)
    labels = materialize(labelled.select("node", "label").distinct())
    release(labelled)
    return labels


def _find_best_merges(labelled: DataFrame, n_memberships: int) -> DataFrame:
    """Return (label, into, gain) for communities whose best merge target is larger and is not itself merging."""
    expected_weight = col("own.volume") / max(n_memberships, 1) * col("other.volume")
    membership_counts = _count_memberships(labelled)
    candidates = materialize(
        _compute_community_edges(membership_counts)
        .withColumn("gain", col("strength") - expected_weight)
        .filter(col("gain") > 0)
        .groupBy("own")
        .agg(F.max(struct("gain", "other")).alias("best"))
        .filter(col("best.other") > col("own"))
        .select("own.label", col("best.other.label").alias("into"), "best.gain")
    )
    merge_sources = candidates.select(col("label").alias("into"))
    merges = materialize(lookup_join(candidates, merge_sources, "into", "left_anti"))
    release(membership_counts, candidates)
    return merges


def _count_memberships(labelled: DataFrame) -> DataFrame:
    """Return materialized member counts (group, community, seats). `community` is a struct that sorts by volume."""
    volumes = labelled.groupBy("label").agg(count("*").alias("volume"))
    community = struct("volume", xxhash64("label").alias("lot"), "label")
    return materialize(
        lookup_join(labelled, volumes, "label")
        .groupBy("group", community.alias("community"))
        .agg(count("*").alias("seats"))
    )


def _compute_community_edges(membership_counts: DataFrame) -> DataFrame:
    """Return weighted edges (own, other, strength) between communities, in both directions."""
    dominant_communities = membership_counts.groupBy("group").agg(
        F.max(struct("seats", "community")).alias("leader"),
        F.sum("seats").alias("size"),
    )
    endpoints = [col("community"), col("leader.community")]
    directed_edges = [
        struct(a.alias("own"), b.alias("other"))
        for a, b in (endpoints, endpoints[::-1])
    ]
    # Decimal sums are order-independent, so ties in gain are deterministic across runs.
    weight = (col("seats") * col("leader.seats") / (col("size") - 1)).cast(
        "decimal(28, 12)"
    )
    return (
        lookup_join(membership_counts, dominant_communities, "group")
        .filter(endpoints[0] != endpoints[1])
        .select(inline(array(*directed_edges)), weight.alias("strength"))
        .groupBy("own", "other")
        .agg(F.sum("strength").cast("double").alias("strength"))
    )
