"""Shortest and longest paths using edge relaxation and path doubling.

An edge ``(node, parent, lag)`` bounds the node's value by the parent's value plus ``lag``. Each
iteration relaxes all edges once and concurrently replaces them with shortcuts that skip their
parents. Chains and sparse graphs of depth d therefore take about log2(d) iterations instead of d.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tablelens.plans.concurrency import run_concurrently
from tablelens.plans.joins import join_lookup
from tablelens.plans.limits import task_rows
from tablelens.plans.staging import StagedTable, discard, materialize, stage

# Shortcutting multiplies edges, so only parents with at most this in-degree are skipped. Edges to
# higher-degree parents are kept unchanged and take more iterations.
_NARROW = 8

# Lags keep doubling on a cycle, so sums saturate at the maximum bigint.
_TOO_LONG = 2**63 - 1


def least_values(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the ``value`` of seed nodes from parents to children.

    Returns each reachable node with the minimum value propagated to it.
    """
    spark = seeds.sparkSession
    values, active_edges = run_concurrently(
        spark,
        lambda: stage(seeds.groupBy("node").agg(expr("bigint(min(value)) AS value"))),
        lambda: stage(edges.selectExpr("node", "parent", "0L AS lag")),
    )

    def relax_edges() -> DataFrame:
        candidates = join_lookup(
            active_edges.rows, values.rows.withColumnRenamed("node", "parent"), "parent"
        )
        return (
            values.rows.selectExpr("node", "value", "value AS previous")
            .union(candidates.selectExpr("node", "value", "NULL"))
            .groupBy("node")
            .agg(
                expr("min(value) AS value"),
                expr("min(value) IS DISTINCT FROM min(previous) AS changed"),
            )
        )

    n_edges = active_edges.n_rows
    while values.n_rows and active_edges.n_rows:
        superseded = values, active_edges
        values, active_edges = run_concurrently(
            spark,
            lambda: stage(relax_edges(), n_changed=expr("count_if(changed)")),
            lambda: stage(
                _shortcut_edges(active_edges, n_edges).filter("node <> parent")
            ),
        )
        discard(*superseded)
        if not values.metrics["n_changed"]:
            break
    return values.rows.select("node", "value")


def compute_finish_times(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's earliest ``finish``: its ``cost`` plus the latest finish of its parents.

    ``nodes`` must contain the child of every edge, and costs must be non-negative. A node never
    finishes, and is omitted, if its cost is null, if it is on a cycle, or if a parent is null,
    unknown or never finishes. Finish times are exact; reaching the maximum bigint fails the query.

    Each iteration carries forward only unsettled nodes and settled nodes that edges still
    reference. The rest remain in the staged table of the iteration that settled them.
    """
    spark = nodes.sparkSession
    costs = nodes.filter("cost IS NOT NULL").selectExpr(
        "node", "bigint(cost) AS finish"
    )
    active_nodes = materialize(costs).withColumn("is_final", lit(False))
    active_edges = stage(
        edges.join(active_nodes, "node").selectExpr("node", "parent", "finish AS lag")
    )

    def relax_edges() -> StagedTable:
        parent_times = active_nodes.withColumnRenamed("node", "parent")
        candidates = join_lookup(active_edges.rows, parent_times, "parent", "left")
        # Each edge emits a candidate finish time for its child and marks its parent as needed.
        messages_expr = f"""stack(2, node, {_saturating_add("finish", "lag")}, is_final, NULL, false,
            parent, 0L, true, NULL, true)"""
        finish_times = (
            active_nodes.selectExpr(
                "node", "finish", "true AS is_sure", "is_final", "false AS is_needed"
            )
            .union(candidates.selectExpr(messages_expr))
            .groupBy("node")
            .agg(
                expr("if(count(finish) = count(*), max(finish), NULL) AS finish"),
                expr("every(is_sure) AS is_final"),
                expr("any(is_final) AS was_final"),
                expr("any(is_needed) AS is_needed"),
            )
        )
        return stage(
            finish_times.filter(
                "finish IS NOT NULL AND (NOT was_final OR was_final AND is_needed)"
            ),
            n_settled=expr("count_if(is_final AND NOT was_final)"),
            n_open=expr("count_if(NOT is_final)"),
        )

    n_edges, settled_dfs = active_edges.n_rows, []
    while active_edges.n_rows:
        previous_edges = active_edges
        finish_times, active_edges = run_concurrently(
            spark, relax_edges, lambda: stage(_shortcut_edges(active_edges, n_edges))
        )
        discard(previous_edges)
        settled_dfs.append(
            finish_times.rows.filter("is_final AND NOT was_final").select(
                "node", "finish"
            )
        )
        active_nodes = finish_times.rows.filter("is_needed OR NOT is_final").select(
            *active_nodes.columns
        )
        if not (finish_times.metrics["n_settled"] and finish_times.metrics["n_open"]):
            # If no new node was settled, all remaining nodes are on or downstream of a cycle.
            break
    else:
        settled_dfs.append(active_nodes.filter("NOT is_final").select("node", "finish"))
    overflow_error = "raise_error('The finish of ' || node || ' does not fit a bigint')"
    return reduce(DataFrame.union, settled_dfs).selectExpr(
        "node", f"if(finish = {_TOO_LONG}, {overflow_error}, finish) AS finish"
    )


def _shortcut_edges(active_edges: StagedTable, n_edges: int) -> DataFrame:
    """Build the next iteration's edges, assuming the current ones are being relaxed.

    An edge is dropped if its parent has no incoming edges, and replaced with shortcuts to its
    grandparents if the parent has a low in-degree. While the edge count exceeds twice the initial
    ``n_edges``, the in-degree limit drops to 1, which keeps the count proportional to graph size.
    """
    max_degree = _NARROW if active_edges.n_rows <= 2 * n_edges else 1
    # One edge over the limit identifies a high-degree node without collecting all of its edges.
    adjacency_lists = (
        active_edges.rows.selectExpr(
            "*", "row_number() OVER (PARTITION BY node ORDER BY parent) AS place"
        )
        .filter(f"place <= {max_degree + 1}")
        .groupBy("node")
        .agg(expr("collect_list(struct(parent, lag))"))
    )
    hops_expr = (
        f"if(size(onward) <= {max_degree}, onward, array(struct(parent, 0L AS lag)))"
    )
    return (
        join_lookup(
            active_edges.rows, adjacency_lists.toDF("parent", "onward"), "parent"
        )
        .selectExpr("node", "lag", f"inline({hops_expr}) AS (parent, further)")
        .groupBy("node", "parent")
        .agg(expr(f"max({_saturating_add('lag', 'further')}) AS lag"))
    )


def _saturating_add(left: str, right: str) -> str:
    return f"if({left} > {_TOO_LONG} - {right}, {_TOO_LONG}, {left} + {right})"


def shortest_distances(
    seeds: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each seed or descendant ``node`` with its shortest ``distance``, per ``by`` group.

    Uses breadth-first search: each iteration expands only the frontier and stages only newly
    visited nodes. The stride doubles as long as the table of node pairs within one stride stays
    within a fixed multiple of the edge count.
    """
    spark, keys = seeds.sparkSession, [*by, "node"]
    newly_visited, paths = run_concurrently(
        spark,
        lambda: stage(
            seeds.selectExpr(*keys, "0 AS distance").distinct(), n_rim=count("*")
        ),
        lambda: stage(_direct_ancestors(edges)),
    )
    max_extensions = max(_NARROW * paths.n_rows, task_rows(spark))
    visited, depth, stride, can_double = newly_visited.rows, 0, 1, True

    def expand_frontier() -> StagedTable:
        frontier = newly_visited.rows.filter(f"distance = {depth}").selectExpr(
            *by, "node AS ancestor"
        )
        discovered = (
            join_lookup(paths.rows, frontier, "ancestor")
            .groupBy(*keys)
            .agg(expr(f"{depth} + min(distance) AS distance"))
            .join(visited, keys, "left_anti")
        )
        return stage(discovered, n_rim=expr(f"count_if(distance = {depth + stride})"))

    def try_double_paths() -> StagedTable | None:
        if (
            not can_double
            or not 0 < _count_path_extensions(paths.rows, stride) <= max_extensions
        ):
            return None
        return stage(_extend_paths(paths.rows, paths.rows, stride))

    while newly_visited.metrics["n_rim"]:
        newly_visited, doubled_paths = run_concurrently(
            spark, expand_frontier, try_double_paths
        )
        visited, depth, can_double = (
            visited.union(newly_visited.rows),
            depth + stride,
            bool(doubled_paths),
        )
        if doubled_paths:
            discard(paths)
            paths, stride = doubled_paths, 2 * stride
    return visited


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return all ``(node, ancestor)`` pairs with their shortest ``distance``, excluding self-pairs.

    Computes the transitive closure by path doubling. Once all pairs within distance d are known,
    any longer path up to 2d is a frontier path of exactly length d followed by a known path.
    Extending only the frontier avoids deriving each pair of a long chain once per intermediate node.
    """
    new_paths = stage(_direct_ancestors(edges), n_rim=count("*"))
    known_paths, depth = new_paths.rows, 1
    while new_paths.metrics["n_rim"]:
        longer_paths = _extend_paths(known_paths, new_paths.rows, depth).filter(
            f"distance > {depth}"
        )
        depth *= 2
        new_paths = stage(longer_paths, n_rim=expr(f"count_if(distance = {depth})"))
        known_paths = known_paths.union(new_paths.rows)
    return known_paths


def _direct_ancestors(edges: DataFrame) -> DataFrame:
    direct_paths = edges.selectExpr("node", "parent AS ancestor", "1 AS distance")
    return direct_paths.filter("node <> ancestor").distinct()


def _extend_paths(
    known_paths: DataFrame, new_paths: DataFrame, depth: int
) -> DataFrame:
    """Extend ``known_paths`` from ``depth`` to twice that, using the frontier in ``new_paths``."""
    frontier = new_paths.filter(f"distance = {depth}").toDF("node", "middle", "so_far")
    extensions = join_lookup(
        frontier, known_paths.withColumnRenamed("node", "middle"), "middle"
    )
    return (
        known_paths.union(
            extensions.selectExpr("node", "ancestor", "so_far + distance")
        )
        .groupBy("node", "ancestor")
        .agg(expr("min(distance) AS distance"))
        .filter("node <> ancestor")
    )


def _count_path_extensions(known_paths: DataFrame, depth: int) -> float:
    """Count the rows the join in ``_extend_paths`` would produce, without running it."""
    endpoints_expr = f"stack(2, ancestor, int(distance = {depth}), 0, node, 0, 1) AS (middle, n_in, n_out)"
    by_join_key = known_paths.selectExpr(endpoints_expr).groupBy("middle")
    counts_per_key = by_join_key.agg(expr("double(sum(n_in)) * sum(n_out) AS n"))
    return counts_per_key.selectExpr("coalesce(sum(n), 0)").first()[0]
