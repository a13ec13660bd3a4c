"""K-means over sparse unit vectors, stored as (id, dimension, weight) rows.

MLlib keeps dense centroids on the driver and broadcasts them to every task, which limits the
number of dimensions. Here the centroids are a DataFrame, like the vectors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from matinee.operators.joins import lookup_join
from matinee.operators.ordered import first_k
from matinee.sources.scratch import materialize, release

_DISTANCE_EPSILON = 1e-6


class Clustering(NamedTuple):
    """K-means result: `members` is (id, cluster, distance); `centres` is (cluster, dimension, weight)."""

    members: DataFrame
    centres: DataFrame


def k_means(vectors: DataFrame, k: int, tolerance: float = 0.03) -> Clustering:
    """Run Lloyd's algorithm until at most a `tolerance` fraction of the vectors would be reassigned.

    Centroids are exactly the means of the returned members. No cluster stays empty while any
    vector differs from its centroid.
    """
    vectors = materialize(vectors)
    assignments = materialize(_init_clusters(vectors, k))
    sizes = assignments.agg(_sizes("cluster", k)).first()[0]
    to_release = [assignments]
    while True:
        centroids = materialize(_compute_centroids(vectors, assignments, sizes))
        members = materialize(
            _with_nearest_cluster(
                assignments.join(_compute_distances(vectors, centroids, sizes), "id")
            )
        )
        release(*to_release)
        to_release = [centroids, members]
        n_misassigned, n_off_centroid, next_sizes = members.agg(
            count_if(col("nearest") != col("cluster")),
            count_if(col("distance") > _DISTANCE_EPSILON),
            _sizes("nearest", k),
        ).first()
        empty_clusters = [cluster for cluster, size in enumerate(sizes) if size == 0]
        if empty_clusters and n_off_centroid:
            assignments = materialize(_fill_empty_clusters(members, empty_clusters))
            to_release.append(assignments)
            sizes = assignments.agg(_sizes("cluster", k)).first()[0]
        elif n_misassigned > tolerance * sum(sizes):
            assignments, sizes = (
                members.select("id", col("nearest").alias("cluster")),
                next_sizes,
            )
        else:
            components = centroids.select(
                posexplode("centre").alias("cluster", "weight"), "dimension"
            )
            return Clustering(
                members.select("id", "cluster", "distance"),
                components.filter(col("weight") != 0).select(
                    "cluster", "dimension", "weight"
                ),
            )


def _sizes(cluster_col: str, k: int) -> Column:
    return array(*[count_if(col(cluster_col) == cluster) for cluster in range(k)])


def _init_clusters(vectors: DataFrame, k: int) -> DataFrame:
    """Assign initial clusters by hashing each vector's highest-weight dimension."""
    max_component = F.max(struct("weight", xxhash64("dimension").alias("lot")))
    return vectors.groupBy("id").agg(
        pmod(max_component["lot"], lit(k)).cast("int").alias("cluster")
    )


def _compute_centroids(
    vectors: DataFrame, assignments: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return (dimension, centre), where `centre` is an array of each cluster's mean in that dimension."""
    means = [
        F.sum(when(col("cluster") == cluster, col("weight")).otherwise(0.0))
        / max(size, 1)
        for cluster, size in enumerate(sizes)
    ]
    return (
        lookup_join(vectors, assignments, "id")
        .groupBy("dimension")
        .agg(array(*means).alias("centre"))
    )


def _compute_distances(
    vectors: DataFrame, centroids: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return (id, distances) with the Euclidean distance to each centroid, or null for an empty cluster."""
    components = [col("centre")[cluster] for cluster in range(len(sizes))]
    squared_norms = centroids.agg(
        *[F.sum(component * component) for component in components]
    ).first()
    squared_distances = [
        1 - 2 * F.sum(col("weight") * component) + lit(squared_norm)
        for component, squared_norm in zip(components, squared_norms)
    ]
    distances = [
        sqrt(greatest(squared_distance, lit(0.0))) if size else lit(None).cast("double")
        for squared_distance, size in zip(squared_distances, sizes)
    ]
    joined = lookup_join(vectors, centroids, "dimension")
    return joined.groupBy("id").agg(array(*distances).alias("distances"))


def _with_nearest_cluster(assignments: DataFrame) -> DataFrame:
    """Return (id, cluster, distance, nearest). Ties for `nearest` go to the current cluster."""
    current_distance = get("distances", "cluster")
    min_distance = array_min("distances")
    argmin = (array_position("distances", min_distance) - 1).cast("int")
    nearest = when(
        current_distance - min_distance > _DISTANCE_EPSILON, argmin
    ).otherwise(col("cluster"))
    return assignments.select(
        "id", "cluster", current_distance.alias("distance"), nearest.alias("nearest")
    )


def _fill_empty_clusters(members: DataFrame, empty_clusters: list[int]) -> DataFrame:
    """Reseed the empty clusters with the vectors that are farthest from their centroids."""
    candidates = members.filter(col("distance") > _DISTANCE_EPSILON).select(
        "id", "distance"
    )
    seeds = first_k(candidates, [-col("distance"), "id"], len(empty_clusters)).select(
        "id", element_at(lit(empty_clusters), col("rank_no")).alias("founded")
    )
    joined = members.join(broadcast(seeds), "id", "left")
    return joined.select("id", coalesce("founded", "cluster").alias("cluster"))
