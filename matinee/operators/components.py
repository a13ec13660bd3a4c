"""Connectivity in graphs given as distinct (node, group) rows, where a group connects all its nodes.

Groups are never expanded into pairs, so a group of any size costs one row per member.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from matinee.operators.joins import lookup_join
from matinee.sources.scratch import is_empty, materialize, release


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return (node, component) for every non-isolated node. Each component is identified by one of its nodes."""
    memberships = materialize(memberships)
    representatives = memberships.groupBy("group").agg(F.min("node").alias("other"))
    return components_of_edges(lookup_join(memberships, representatives, "group"))


def components_of_edges(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for every non-isolated node in a (node, other) edge list.

    Uses randomized contraction (Boegeholz et al., 2020). Each iteration assigns every node to the
    lowest-hashed node among itself and its neighbours, then replaces the graph with the graph of these
    supernodes. The graph shrinks by a constant factor each time, so even a path graph needs only a
    logarithmic number of iterations.
    """
    edges = _distinct_edges(edge_list, "node", "other")
    contractions = []
    while not is_empty(edges):
        supernodes = materialize(_assign_supernodes(edges, seed=len(contractions)))
        contractions.append(supernodes)
        half_contracted = lookup_join(edges, supernodes, "node").select(
            col("other").alias("node"), col("team").alias("other")
        )
        previous = edges
        edges = _distinct_edges(
            lookup_join(half_contracted, supernodes, "node"), "team", "other"
        )
        release(previous)

    components = edges.withColumnRenamed("other", "component")
    for supernodes in reversed(contractions):
        supernode_components = components.withColumnRenamed("node", "team")
        components = lookup_join(
            supernodes, supernode_components, "team", "left"
        ).select("node", coalesce("component", "team").alias("component"))
    components = materialize(components)
    release(edges, *contractions)
    return components


def breadth_first_search(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, distance, via) for every node reachable from the nodes in `sources`.

    `via` is the smallest neighbour one hop closer to a source. The graph is undirected, so a hop can
    only revisit nodes in the last two layers, and no full visited set is needed.
    """
    memberships = materialize(memberships)
    null_predecessor = lit(None).cast(memberships.schema["node"].dataType)
    layers = [
        materialize(
            sources.select(
                "node", lit(0).alias("distance"), null_predecessor.alias("via")
            )
        )
    ]
    while not is_empty(layers[-1]):
        frontier_groups = (
            lookup_join(memberships, layers[-1], "node", "left_semi")
            .groupBy("group")
            .agg(F.min("node").alias("via"))
        )
        neighbours = lookup_join(memberships, frontier_groups, "group").select(
            "node", lit(len(layers)).alias("distance"), "via"
        )
        layers.append(
            materialize(
                reduce(DataFrame.unionByName, layers[-2:], neighbours)
                .groupBy("node")
                .agg(F.min("distance").alias("distance"), F.min("via").alias("via"))
                .filter(col("distance") == len(layers))
            )
        )
    return reduce(DataFrame.unionByName, layers)


def _distinct_edges(rows: DataFrame, a: str, b: str) -> DataFrame:
    endpoints = [least(a, b).alias("node"), greatest(a, b).alias("other")]
    return materialize(rows.filter(col(a) != col(b)).select(*endpoints).distinct())


def _assign_supernodes(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("team"))
        for endpoint in ("node", "other")
    ]
    return (
        edges.select(
            explode(array("node", "other")).alias("node"),
            least(*hashed_endpoints).alias("low"),
        )
        .groupBy("node")
        .agg(F.min("low")["team"].alias("team"))
    )
