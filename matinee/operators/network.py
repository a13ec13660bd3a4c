"""Node degrees and PageRank for a graph defined by distinct (node, group) rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit

from matinee.operators.joins import fanout_join, lookup_join
from matinee.operators.sets import find_large_groups, set_fingerprint
from matinee.sources.scratch import is_empty, materialize, release


class Network:
    """Unweighted graph in which two nodes are neighbours if they share at least one group.

    Only small groups are expanded into explicit edges. Nodes in the same set of large groups are
    collapsed into a supernode (the `crowd` column). Two supernodes are fully connected if they
    share a large group.
    """

    def __init__(self, members: DataFrame):
        self._members = members = materialize(members)
        self._crowds = self._crowd_links = None
        large_groups = find_large_groups(members, ["group"])
        if is_empty(large_groups):
            self._edges = materialize(_edges(members))
            return
        large_group_members = lookup_join(members, large_groups, "group", "left_semi")
        supernodes = materialize(
            large_group_members.groupBy("node").agg(
                set_fingerprint("group").alias("crowd")
            )
        )
        supernode_groups = (
            lookup_join(large_group_members, supernodes, "node")
            .select("crowd", "group")
            .distinct()
        )
        self._crowds = supernodes
        self._crowd_links = materialize(_self_join_on_group(supernode_groups, "crowd"))
        small_group_members = lookup_join(members, large_groups, "group", "left_anti")
        edges = _edges(lookup_join(small_group_members, supernodes, "node", "left"))
        explicit_edges = lookup_join(
            edges, self._crowd_links, ["crowd", "other_crowd"], "left_anti"
        )
        self._edges = materialize(explicit_edges.select("node", "other_node"))

    @cached_property
    def degrees(self) -> DataFrame:
        """Materialized (node, degree) rows for all nodes."""
        nodes = materialize(
            self._members.select("node").distinct().withColumn("value", lit(0))
        )
        node_degrees = nodes.select("node").join(
            self.sum_of_neighbours(nodes), "node", "left"
        )
        return materialize(
            node_degrees.select("node", coalesce("degree", lit(0)).alias("degree"))
        )

    def sum_of_neighbours(self, node_values: DataFrame) -> DataFrame:
        """Sum the values of each node's neighbours, returning (node, degree, value) for non-isolated nodes.

        `node_values` must hold (node, value) for every node. It is never broadcast, since an iterative
        algorithm would send all the values through the driver on every iteration.
        """
        node_values = materialize(node_values).hint("merge")
        outgoing = lookup_join(self._edges, node_values, "node")
        incoming = outgoing.select(
            col("other_node").alias("node"), lit(1).alias("degree"), "value"
        )
        if self._crowds is not None:
            incoming = incoming.unionByName(self._from_crowds(node_values))
        return _sums(incoming, "node")

    def _from_crowds(self, node_values: DataFrame) -> DataFrame:
        """Sum over the supernodes linked to each node's supernode, excluding the node's own contribution."""
        contributions = self._crowds.join(node_values, "node").withColumn(
            "degree", lit(1)
        )
        outgoing = lookup_join(
            self._crowd_links, _sums(contributions, "crowd"), "crowd"
        )
        incoming_totals = _sums(outgoing, "other_crowd").toDF(
            "crowd", "nearby_degree", "nearby_value"
        )
        neighbour_sums = [
            (col(f"nearby_{name}") - col(name)).alias(name)
            for name in ("degree", "value")
        ]
        return lookup_join(contributions, incoming_totals, "crowd").select(
            "node", *neighbour_sums
        )


def page_rank(network: Network, iterations: int, damping: float) -> DataFrame:
    """Return (node, degree, score) after a fixed number of PageRank iterations from uniform scores.

    Isolated nodes redistribute their score evenly across all nodes. They all have the same score,
    so it is tracked as a scalar and needs no pass over the data.
    """
    nodes = network.degrees
    is_isolated = col("degree") == 0
    n_nodes, n_isolated = nodes.agg(
        greatest(count("*"), lit(1)), count_if(is_isolated)
    ).first()
    base_score = 1 / n_nodes
    scores = nodes.filter(~is_isolated).withColumn("score", lit(base_score))
    to_release = []
    for _ in range(iterations):
        base_score = (1 - damping + damping * n_isolated * base_score) / n_nodes
        contributions = materialize(
            scores.select("node", (col("score") / col("degree")).alias("value"))
        )
        release(*to_release)
        to_release = [contributions]
        incoming = network.sum_of_neighbours(contributions)
        scores = incoming.select(
            "node", "degree", (base_score + damping * col("value")).alias("score")
        )
    return scores.unionByName(
        nodes.filter(is_isolated).withColumn("score", lit(base_score))
    )


def _self_join_on_group(members: DataFrame, member_col: str) -> DataFrame:
    """Return distinct pairs of rows in the same group, prefixing the second row's columns with `other_`."""
    members = materialize(members)
    other_members = members.withColumnsRenamed(
        {c: f"other_{c}" for c in members.columns if c != "group"}
    )
    pairs = fanout_join(
        other_members, members, "group", cluster_by=f"other_{member_col}"
    )
    return pairs.drop("group").distinct()


def _edges(members: DataFrame) -> DataFrame:
    return _self_join_on_group(members, "node").filter(col("node") != col("other_node"))


def _sums(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("degree").alias("degree"), F.sum("value").alias("value")
    )
