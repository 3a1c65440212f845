"""Dependency checks that determine which scripts are ready and why others are blocked.

A pending script is *ready* when all its required files exist and all its parents have completed.
An empty dependency list is satisfied; an invalid parent ID never is. ``files`` is any table with
one row per available ``file_name``, such as the latest directory listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode_outer, expr, size

from tablelens.functions.lists import parse_id, join_list, split_ids, split_names
from tablelens.operators.ordering import sort_rows
from tablelens.operators.scripts import (
    key_by_parent_id,
    get_completed_scripts,
    downstream_scripts,
    is_pending,
    needed_files,
    get_required_parents,
    parent_entries,
    pending_scripts,
    successes,
)
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import materialize


def missing_files(scripts: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per script and required ``file_name`` that is missing from ``files``."""
    return join_lookup(
        needed_files(scripts), files.select("file_name"), "file_name", "left_anti"
    )


def unmet_parents(scripts: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per script and uncompleted ``parent_id``; invalid IDs appear as null."""
    completed = key_by_parent_id(get_completed_scripts(history))
    return join_lookup(
        get_required_parents(scripts), completed, "parent_id", "left_anti"
    )


def filter_file_deps_met(scripts: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows of ``scripts`` whose file dependencies are all met."""
    return scripts.join(missing_files(scripts, files), "script_id", "left_anti")


def file_deps_met(scripts: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``n_files``, ``n_missing`` and ``file_deps_met`` for each script."""
    file_name_col = explode_outer(array_distinct(split_names("dependencies"))).alias(
        "file_name"
    )
    present_files = files.selectExpr("file_name", "true AS is_present")
    return (
        join_lookup(
            scripts.select("script_id", file_name_col),
            present_files,
            "file_name",
            "left",
        )
        .groupBy("script_id")
        .agg(
            expr("count(file_name) AS n_files"),
            expr("count(file_name) - count(is_present) AS n_missing"),
        )
        .selectExpr("*", "n_missing = 0 AS file_deps_met")
    )


def script_deps_met(scripts: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``n_parents``, ``n_unmet``, ``n_invalid`` and ``sql_deps_met`` for each script."""
    entries = array_distinct(split_names("sql_dependencies"))
    n_invalid = size(F.filter(entries, lambda entry: parse_id(entry).isNull()))
    parent_id_col = explode_outer(array_distinct(split_ids("sql_dependencies"))).alias(
        "parent_id"
    )
    completed = key_by_parent_id(
        get_completed_scripts(history), expr("true AS is_completed")
    )
    return (
        scripts.withColumn("n_invalid", n_invalid)
        .select("script_id", "n_invalid", parent_id_col)
        .transform(join_lookup, completed, "parent_id", "left")
        .groupBy("script_id")
        .agg(
            expr("count(parent_id) AS n_parents"),
            expr("count(parent_id) - count(is_completed) AS n_unmet"),
            expr("bigint(max(n_invalid)) AS n_invalid"),
        )
        .selectExpr("*", "n_unmet = 0 AND n_invalid = 0 AS sql_deps_met")
    )


def dependency_graph(
    metadata: DataFrame, history: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the dependency and readiness status of every pending script.

    ``sql_deps`` lists its parent IDs as declared, and ``downstream_scripts`` lists the pending
    scripts that depend on it. The latter is only computed if selected.
    """
    pending = pending_scripts(metadata)
    unmet_deps = (
        missing_files(pending, files)
        .selectExpr("script_id", "true AS is_file")
        .union(unmet_parents(pending, history).selectExpr("script_id", "false"))
        .groupBy("script_id")
        .agg(
            expr("any(is_file) AS lacks_file"), expr("any(NOT is_file) AS lacks_parent")
        )
    )
    return (
        pending.join(unmet_deps, "script_id", "left")
        .join(downstream_scripts(metadata), "script_id", "left")
        .withColumn("sql_deps", join_list(split_ids("sql_dependencies")))
        .selectExpr(
            "script_id",
            "script_name",
            "script_path",
            "lacks_file IS NOT TRUE AS file_deps_met",
            "sql_deps",
            "lacks_parent IS NOT TRUE AS sql_deps_met",
            "(lacks_file OR lacks_parent) IS NOT TRUE AS execution_ready",
            "coalesce(downstream_scripts, '') AS downstream_scripts",
        )
    )


def ready_scripts(graph: DataFrame) -> DataFrame:
    """Return the ID, name and path of each ready script in a ``dependency_graph``."""
    return graph.filter("execution_ready").select(
        "script_id", "script_name", "script_path"
    )


def all_complete(graph: DataFrame) -> DataFrame:
    """Return a single row of pending, ready and blocked script counts.

    ``all_complete`` is true when no script is ready, even if some are still blocked.
    """
    return graph.selectExpr(
        "count(*) AS n_pending",
        "count_if(execution_ready) AS n_ready",
        "count_if(NOT execution_ready) AS n_blocked",
        "count_if(execution_ready) = 0 AS all_complete",
    )


def script_states(metadata: DataFrame, graph: DataFrame) -> DataFrame:
    """Return each script's ``state``: done, ready or blocked."""
    done = metadata.filter(~is_pending()).selectExpr("script_id", "'done' AS state")
    return done.union(
        graph.selectExpr("script_id", "if(execution_ready, 'ready', 'blocked')")
    )


def blocked_reasons(
    metadata: DataFrame, history: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per pending script and unmet direct ``dependency``.

    The ``reason`` is missing_file, invalid_parent (not a valid ID), unknown_parent (not in the
    catalog), pending_parent, or unproven_parent (marked successful with no success in the history).
    """
    pending = pending_scripts(metadata)
    missing_file_reasons = missing_files(pending, files).selectExpr(
        "script_id", "'missing_file' AS reason", "file_name AS dependency"
    )
    invalid_parent_reasons = (
        parent_entries(pending)
        .filter("parent_id IS NULL")
        .selectExpr(
            "script_id", "'invalid_parent' AS reason", "entry_text AS dependency"
        )
        .distinct()
    )
    parent_statuses = key_by_parent_id(
        metadata, is_pending().alias("parent_is_pending")
    )
    unmet_parent_reasons = (
        unmet_parents(pending, history)
        .filter("parent_id IS NOT NULL")
        .transform(join_lookup, parent_statuses, "parent_id", "left")
        .selectExpr(
            "script_id",
            """CASE parent_is_pending WHEN true THEN 'pending_parent'
                WHEN false THEN 'unproven_parent' ELSE 'unknown_parent' END AS reason""",
            "string(parent_id) AS dependency",
        )
    )
    return missing_file_reasons.unionByName(invalid_parent_reasons).unionByName(
        unmet_parent_reasons
    )


def awaited_parents(
    metadata: DataFrame, history: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the ``unmet_parents`` of pending scripts whose file dependencies are met."""
    pending = pending_scripts(metadata)
    unmet_file_deps = missing_files(pending, files)
    return unmet_parents(pending, history).join(
        unmet_file_deps, "script_id", "left_anti"
    )


def first_successes(results: DataFrame) -> DataFrame:
    """Return the report time of the earliest success for each script that has one."""
    return (
        successes(results)
        .groupBy("script_id")
        .agg(expr("min(reported_at) AS succeeded_at"))
    )


def releases(blocking_parents: DataFrame, success_times: DataFrame) -> DataFrame:
    """Return the unblocked scripts, whose ``awaited_parents`` all appear in ``first_successes``.

    ``n_released_by`` counts those parents, and ``released_at`` is when the last one succeeded.
    """
    return (
        join_lookup(
            blocking_parents,
            key_by_parent_id(success_times, "succeeded_at"),
            "parent_id",
            "left",
        )
        .groupBy("script_id")
        .agg(
            expr("count(*) AS n_released_by"),
            expr(
                "if(count(succeeded_at) = count(*), max(succeeded_at), NULL) AS released_at"
            ),
        )
        .filter("released_at IS NOT NULL")
    )


def find_newly_ready_scripts(
    metadata: DataFrame, history: DataFrame, files: DataFrame, results: DataFrame
) -> DataFrame:
    """Return scripts that are unblocked by unrecorded run ``results`` and have not yet succeeded.

    Only successful runs unblock a script, and only direct children are unblocked.
    """
    success_times = materialize(first_successes(results))
    unblocked = releases(awaited_parents(metadata, history, files), success_times)
    return (
        unblocked.join(success_times, "script_id", "left_anti")
        .join(metadata, "script_id")
        .select("script_id", "script_path", "n_released_by")
    )


def readiness_changes(
    metadata: DataFrame, history: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return ready/blocked transitions across listings for pending scripts with no unmet parents.

    To avoid cross joining scripts with listings, each file emits an event when it is added or
    removed. A running sum of each script's events gives the number of its files that are present.
    """
    listing_times = sort_rows(listings.select("listed_at").distinct(), "listed_at")
    listing_times = listing_times.withColumnRenamed("row_no", "listing_no")
    # Emit +1 at each listing containing the file and -1 at the next, so consecutive ones cancel out.
    delta_expr = "stack(2, listing_no, 1, listing_no + 1, -1) AS (listing_no, step)"
    file_events = materialize(
        join_lookup(
            listings.select("file_name", "listed_at"), listing_times, "listed_at"
        )
        .selectExpr("file_name", delta_expr)
        .groupBy("file_name", "listing_no")
        .agg(expr("sum(step) AS step"))
        .filter("step <> 0")
    )
    pending = pending_scripts(metadata)
    file_deps = (
        pending.join(unmet_parents(pending, history), "script_id", "left_anti")
        .withColumn("n_files", size(array_distinct(split_names("dependencies"))))
        .transform(needed_files, "n_files")
    )
    cumulative_window = Window.partitionBy("script_id").orderBy("listing_no")
    return (
        join_lookup(file_deps, file_events, "file_name")
        .groupBy("script_id", "n_files", "listing_no")
        .agg(expr("sum(step) AS n_gained"))
        .withColumn(
            "n_missing", col("n_files") - F.sum("n_gained").over(cumulative_window)
        )
        .filter("listing_no > 1 AND (n_missing = 0) <> (n_missing + n_gained = 0)")
        .transform(join_lookup, listing_times, "listing_no")
        .selectExpr("script_id", "listed_at", "n_missing = 0 AS is_ready", "n_missing")
    )
