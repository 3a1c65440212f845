"""Lineage and impact analysis over transitive script dependencies.

A pending script is *blocked by* each parent that is pending and not completed. ``files`` contains
the available files, with one row per ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from tablelens.functions.reports import FAILED
from tablelens.graph.components import connected_components, find_cycles
from tablelens.graph.paths import (
    find_ancestors,
    shortest_distances,
    compute_finish_times,
)
from tablelens.operators.ordering import running_totals
from tablelens.operators.readiness import missing_files, unmet_parents
from tablelens.operators.scripts import (
    get_completed_scripts,
    get_dependency_edges,
    is_pending,
    needed_files,
    pending_scripts,
)
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import materialize, stage


def _to_graph_edges(script_edges: DataFrame) -> DataFrame:
    return script_edges.selectExpr("script_id AS node", "parent_id AS parent")


def _uncompleted_scripts(metadata: DataFrame, history: DataFrame) -> DataFrame:
    return pending_scripts(metadata).join(
        get_completed_scripts(history), "script_id", "left_anti"
    )


def _unmet_dependency_edges(metadata: DataFrame, history: DataFrame) -> DataFrame:
    return _to_graph_edges(
        get_dependency_edges(
            pending_scripts(metadata), _uncompleted_scripts(metadata, history)
        )
    )


def _node_costs(pending: DataFrame, files: DataFrame, cost: Column) -> DataFrame:
    """Return a node with ``cost`` per pending script; the cost is null if a file is missing."""
    missing_file_flags = (
        missing_files(pending, files)
        .selectExpr("script_id", "true AS lacks_file")
        .distinct()
    )
    return pending.join(missing_file_flags, "script_id", "left").select(
        expr("script_id AS node"), when(isnull("lacks_file"), cost).alias("cost")
    )


def dependency_levels(
    metadata: DataFrame, history: DataFrame, files: DataFrame
) -> DataFrame:
    """Compute each pending script's ``run_level``: 0 if ready, else its highest parent level + 1.

    The level is null for a script that cannot be scheduled: it has a missing file, references an
    invalid or unknown parent or a non-pending one with no recorded success, is part of a cycle, or
    is blocked by any such script.
    """
    pending = pending_scripts(metadata)
    finish_times = compute_finish_times(
        _node_costs(pending, files, lit(1)),
        _to_graph_edges(unmet_parents(pending, history)),
    )
    levels = finish_times.selectExpr(
        "node AS script_id", "int(finish - 1) AS run_level"
    )
    return pending.select("script_id").join(levels, "script_id", "left")


def level_summary(levels: DataFrame) -> DataFrame:
    """Return ``n_scripts``, the cumulative ``total_released`` and ``n_left`` per ``run_level``."""
    level_counts = stage(
        levels.groupBy("run_level").agg(expr("count(*) AS n_scripts")),
        n_stuck=expr("coalesce(sum(if(run_level IS NULL, n_scripts, 0)), 0)"),
    )
    # Scripts with a null level sort first, so subtract them from the running total.
    released_sql = f"scripts_upto - {level_counts.metrics['n_stuck']}"
    return (
        running_totals(level_counts, [], "run_level", scripts=col("n_scripts"))
        .filter("run_level IS NOT NULL")
        .selectExpr(
            "run_level",
            "n_scripts",
            f"{released_sql} AS total_released",
            f"scripts_total - ({released_sql}) AS n_left",
        )
    )


def critical_path(
    metadata: DataFrame, history: DataFrame, files: DataFrame
) -> DataFrame:
    """Compute each runnable script's earliest start and finish, assuming unlimited parallelism.

    Times accumulate the catalog's ``execution_duration``, treating null or negative values as 0.
    ``critical_parent`` is the uncompleted parent that finishes last; ties go to the lowest id.
    """
    pending = pending_scripts(metadata)
    edges = materialize(_to_graph_edges(unmet_parents(pending, history)))
    finish_times = compute_finish_times(
        _node_costs(pending, files, expr("greatest(execution_duration, 0)")), edges
    )
    critical_parents = (
        join_lookup(edges, finish_times.toDF("parent", "parent_finish"), "parent")
        .groupBy("node")
        .agg(
            expr("max(parent_finish) AS start"),
            expr("min_by(parent, struct(-parent_finish, parent)) AS critical_parent"),
        )
    )
    return finish_times.join(critical_parents, "node", "left").selectExpr(
        "node AS script_id",
        "coalesce(start, 0) AS earliest_start",
        "finish AS earliest_finish",
        "critical_parent",
    )


def upstream_lineage(metadata: DataFrame) -> DataFrame:
    """Return each script's ancestors, excluding itself, with the shortest distance to each."""
    ancestors = find_ancestors(
        _to_graph_edges(get_dependency_edges(metadata, metadata))
    )
    return ancestors.toDF("script_id", "ancestor_id", "distance")


def dependency_cycles(metadata: DataFrame) -> DataFrame:
    """Return the scripts in dependency cycles, with each cycle's lowest script id and size."""
    cycles = find_cycles(_to_graph_edges(get_dependency_edges(metadata, metadata)))
    return cycles.toDF("script_id", "cycle_id", "cycle_size")


def independent_groups(metadata: DataFrame, history: DataFrame) -> DataFrame:
    """Group pending scripts into connected components over their blocking dependencies.

    Each component is identified by its lowest script id.
    """
    nodes = pending_scripts(metadata).selectExpr("script_id AS node")
    components = connected_components(nodes, _unmet_dependency_edges(metadata, history))
    return components.withColumnRenamed("node", "script_id")


def missing_file_impact(
    metadata: DataFrame, history: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the pending scripts blocked by each missing file, directly and in total."""
    seeds = missing_files(pending_scripts(metadata), files).selectExpr(
        "file_name", "script_id AS node"
    )
    return (
        shortest_distances(
            seeds, _unmet_dependency_edges(metadata, history), by=["file_name"]
        )
        .groupBy("file_name")
        .agg(expr("count_if(distance = 0) AS n_direct"), expr("count(*) AS n_blocked"))
    )


def failure_impact(metadata: DataFrame, history: DataFrame) -> DataFrame:
    """Return blocked script counts and maximum distance per failed script that never succeeded."""
    failed = _uncompleted_scripts(metadata, history).filter(
        col("execution_status") == FAILED
    )
    seeds = failed.selectExpr("script_id", "script_id AS node")
    return (
        shortest_distances(
            seeds, _unmet_dependency_edges(metadata, history), by=["script_id"]
        )
        .groupBy("script_id")
        .agg(
            expr("count_if(distance = 1) AS n_direct"),
            expr("count_if(distance > 0) AS n_blocked"),
            expr("max(distance) AS max_distance"),
        )
    )


def find_stale_scripts(metadata: DataFrame, files: DataFrame) -> DataFrame:
    """Return the finished scripts with stale results and their ``distance`` from the cause.

    Distance 0 means that an input file's ``modified_at`` is later than the script's last run.
    Staleness propagates to finished children only.
    """
    finished = metadata.filter(~is_pending())
    seeds = (
        needed_files(finished, "last_execution_time")
        .transform(join_lookup, files.select("file_name", "modified_at"), "file_name")
        .filter("modified_at > last_execution_time")
        .selectExpr("script_id AS node")
    )
    stale = shortest_distances(
        seeds, _to_graph_edges(get_dependency_edges(finished, finished))
    )
    return stale.selectExpr("node AS script_id", "distance")
