"""Connected components and cycle detection.

Both algorithms compare nodes by the ``xxhash64`` of their id. The hash is one-to-one on a single
bigint, so it randomises node order without collisions and avoids worst-case id orderings on chains.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablelens.graph.paths import least_values
from tablelens.plans.concurrency import run_concurrently
from tablelens.plans.in_task import least_linked
from tablelens.plans.joins import join_lookup
from tablelens.plans.limits import task_rows
from tablelens.plans.staging import StagedTable, discard, materialize, stage

_LABEL_SCHEMA = "node bigint, label bigint"

# Trimming is no longer worthwhile once an iteration retains at least this fraction of the edges,
# or leaves at most this many.
_TRIM_RATIO = 0.8
_TRIM_MIN_EDGES = 2_500


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with its ``group_id`` and ``group_size``, treating edges as undirected.

    In each iteration, every task computes the local components of its partition. Each node is then
    contracted into the smallest node any task connected it to, and only edges between contracted
    nodes are kept. This removes a constant fraction of the nodes per iteration regardless of graph
    diameter, and more as the graph shrinks.
    """
    spark = nodes.sparkSession
    hashed_edges = edges.selectExpr(
        "xxhash64(node) AS node", "xxhash64(parent) AS parent"
    )
    members, active_edges = run_concurrently(
        spark,
        lambda: stage(nodes.selectExpr("node AS member", "xxhash64(node) AS node")),
        lambda: stage(hashed_edges.filter("node <> parent")),
    )
    while active_edges.n_rows:
        # Coalesce into full-size partitions: the more edges a task sees, the more nodes it merges.
        coalesced_edges = active_edges.rows.coalesce(
            math.ceil(active_edges.n_rows / task_rows(spark))
        )
        local_labels = coalesced_edges.mapInArrow(
            partial(least_linked, n_edges=task_rows(spark)), _LABEL_SCHEMA
        )
        min_labels = stage(
            local_labels.groupBy("node").agg(expr("min(label) AS label"))
        )
        relabelled = join_lookup(
            members.rows, min_labels.rows, "node", "left"
        ).selectExpr("member", "xxhash64(coalesce(label, node)) AS node")
        contracted = (
            _join_endpoint_labels(active_edges.rows, min_labels.rows)
            .filter("label <> parent_label")
            .selectExpr(
                "xxhash64(greatest(label, parent_label)) AS node",
                "xxhash64(least(label, parent_label)) AS parent",
            )
            .distinct()
        )
        superseded = members, active_edges, min_labels
        members, active_edges = run_concurrently(
            spark, partial(stage, relabelled), partial(stage, contracted)
        )
        discard(*superseded)
    return _assign_group_ids(members.rows.toDF("node", "label"))


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each node on a cycle with the ``group_id`` and ``group_size`` of its component.

    Each group is a strongly connected component (SCC). Trimming removes most of the graph first.
    All nodes in an SCC share the same minimum ancestor and minimum descendant, so an edge whose
    endpoints differ in either cannot be on a cycle. Connected nodes whose minimum ancestor equals
    their minimum descendant form a complete SCC. These steps repeat until no edges remain.
    """
    spark = edges.sparkSession
    all_edges = stage(edges.select("node", "parent"))
    cycle_nodes = all_edges.rows.filter("node = parent").selectExpr(
        "node", "bigint(NULL) AS label"
    )
    active_edges = _trim_edges(all_edges)
    while active_edges.n_rows:
        seeds = active_edges.rows.selectExpr("node", "xxhash64(node) AS value")
        min_ancestors, min_descendants = run_concurrently(
            spark,
            partial(least_values, seeds, active_edges.rows),
            partial(least_values, seeds, active_edges.rows.toDF("parent", "node")),
        )
        bounds = min_ancestors.toDF("node", "above").join(
            min_descendants.toDF("node", "below"), "node"
        )
        labels = materialize(bounds.selectExpr("node", "struct(above, below) AS label"))
        same_label_edges = _join_endpoint_labels(active_edges.rows, labels).filter(
            "label = parent_label"
        )
        cycle_nodes = cycle_nodes.union(
            same_label_edges.filter("label.above = label.below").select(
                "node", "label.above"
            )
        )
        active_edges = _trim_edges(
            stage(
                same_label_edges.filter("label.above <> label.below").select(
                    "node", "parent"
                )
            )
        )

    members = cycle_nodes.groupBy("node").agg(
        expr("coalesce(max(label), xxhash64(node)) AS label")
    )
    return _assign_group_ids(materialize(members))


def _trim_edges(edges: StagedTable) -> StagedTable:
    """Repeatedly drop self-loops and the edges of nodes that lack a parent or a child."""
    remaining = edges
    while True:
        previous = remaining
        non_loop_edges = remaining.rows.filter("node <> parent")
        internal_nodes = (
            non_loop_edges.selectExpr(
                "stack(2, node, true, parent, false) AS (node, is_child)"
            )
            .groupBy("node")
            .agg(expr("any(is_child) AND any(NOT is_child) AS label"))
            .filter("label")
        )
        remaining = stage(
            _join_endpoint_labels(non_loop_edges, internal_nodes).select(
                "node", "parent"
            )
        )
        if previous is not edges:
            discard(previous)
        if not _TRIM_MIN_EDGES < remaining.n_rows < _TRIM_RATIO * previous.n_rows:
            return remaining


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the edges between labelled nodes, adding ``label`` and ``parent_label``."""
    with_parent_label = join_lookup(
        edges, labels.toDF("parent", "parent_label"), "parent"
    )
    return join_lookup(with_parent_label, labels, "node", typical_rows=edges)


def _assign_group_ids(members: DataFrame) -> DataFrame:
    groups = members.groupBy("label").agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_size")
    )
    return join_lookup(members, groups, "label").drop("label")
