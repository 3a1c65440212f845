"""Script catalog queries: execution status, dependencies and metadata validation.

``dependencies`` lists a script's required files and ``sql_dependencies`` lists its parent scripts.
A script is *pending* if its catalog status is not exactly SUCCESS, and *completed* if the history
contains any successful run. A script can be both, or neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
)

from tablelens.functions.lists import (
    parse_id,
    from_json_list,
    is_blank,
    join_list,
    split_ids,
    split_names,
)
from tablelens.functions.reports import SUCCESS
from tablelens.plans.joins import join_lookup

# Child IDs that differ only in this many low bits are sorted and concatenated by the same task.
_CHILD_RANGE_BITS = 16


def is_pending() -> Column:
    """Return a predicate matching catalog rows that still need to run."""
    return expr(f"execution_status IS DISTINCT FROM '{SUCCESS}'")


def pending_scripts(metadata: DataFrame) -> DataFrame:
    """Return the pending catalog rows, including those with a failed or null status."""
    return metadata.filter(is_pending())


def successes(history: DataFrame) -> DataFrame:
    """Return the successful attempts or run results."""
    return history.filter(f"status = '{SUCCESS}'")


def get_completed_scripts(history: DataFrame) -> DataFrame:
    """Return the IDs of scripts that have succeeded at least once, even if they later failed."""
    return successes(history).select("script_id").distinct()


def key_by_parent_id(scripts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``script_id`` as ``parent_id``, plus ``columns``, for joining to dependency edges."""
    return scripts.select(expr("script_id AS parent_id"), *columns)


def file_entries(metadata: DataFrame) -> DataFrame:
    """Explode each script's declared files, keeping duplicates, with a 1-based ``entry_no``."""
    return _explode_entries(metadata, "dependencies", "file_name")


def parent_entries(metadata: DataFrame, strict: bool = False) -> DataFrame:
    """Explode each script's declared parents into ``entry_no``, ``entry_text`` and ``parent_id``.

    An invalid ID yields a null ``parent_id``, or fails the query if ``strict``.
    """
    entries = _explode_entries(metadata, "sql_dependencies", "entry_text")
    return entries.withColumn("parent_id", parse_id("entry_text", strict))


def _explode_entries(metadata: DataFrame, input_col: str, output_col: str) -> DataFrame:
    entries = metadata.select("script_id", posexplode(split_names(input_col)))
    return entries.selectExpr(
        "script_id", "pos + 1 AS entry_no", f"col AS {output_col}"
    )


def needed_files(metadata: DataFrame, *carried: str) -> DataFrame:
    """Return one row per script and distinct required ``file_name``, plus ``carried`` columns."""
    file_names = array_distinct(split_names("dependencies"))
    return metadata.select(
        "script_id", *carried, explode(file_names).alias("file_name")
    )


def get_required_parents(metadata: DataFrame) -> DataFrame:
    """Return one row per script and distinct ``parent_id``. Invalid IDs collapse to one null."""
    parent_ids = array_distinct(
        transform(split_names("sql_dependencies"), lambda e: parse_id(e))
    )
    return metadata.select("script_id", explode(parent_ids).alias("parent_id"))


def get_dependency_edges(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the distinct ``(script_id, parent_id)`` edges from ``children`` to ``parents``."""
    return join_lookup(
        get_required_parents(children),
        key_by_parent_id(parents),
        "parent_id",
        "left_semi",
    )


def downstream_scripts(metadata: DataFrame) -> DataFrame:
    """Return the count and ascending ID list of pending children for each pending parent.

    Each list is a single value, so one task must assemble it. IDs are first sorted and concatenated
    per ID range, so the final task for a high fan-out parent only concatenates partial lists. Use
    ``get_dependency_edges`` to get one row per edge instead.
    """
    pending = pending_scripts(metadata)
    sorted_chunks = sort_array(collect_list(struct("id_range", "piece")))["piece"]
    return (
        get_dependency_edges(pending, pending)
        .groupBy(
            "parent_id", shiftright("script_id", _CHILD_RANGE_BITS).alias("id_range")
        )
        .agg(
            count("*").alias("size"),
            join_list(sort_array(collect_list("script_id"))).alias("piece"),
        )
        .groupBy(col("parent_id").alias("script_id"))
        .agg(
            F.sum("size").alias("n_children"),
            join_list(sorted_chunks).alias("downstream_scripts"),
        )
    )


def export_json_lists(metadata: DataFrame) -> DataFrame:
    """Serialize each script's files and parent IDs as JSON arrays, keeping order and duplicates."""
    return metadata.select(
        "script_id",
        to_json(split_names("dependencies")).alias("files_json"),
        to_json(split_ids("sql_dependencies")).alias("parents_json"),
    )


def import_json_lists(exported: DataFrame) -> DataFrame:
    """Add parsed ``files`` and ``parents`` arrays to the output of ``export_json_lists``."""
    return exported.withColumns(
        {
            "files": from_json_list("files_json", "string"),
            "parents": from_json_list("parents_json", "bigint"),
        }
    )


def find_metadata_issues(metadata: DataFrame) -> DataFrame:
    """Return one row per script and metadata issue type, with the count in ``n_cases``.

    The issue types are no_path, invalid_parent, unknown_parent, self_parent, repeated_parent and
    repeated_file. All except unknown_parent are row-level checks.
    """
    parsed = metadata.select(
        "script_id",
        is_blank("script_path").alias("has_no_path"),
        split_names("dependencies").alias("files"),
        split_names("sql_dependencies").alias("entries"),
        split_ids("sql_dependencies").alias("ids"),
    )
    row_level_issues = parsed.selectExpr(
        "script_id",
        "int(has_no_path) AS no_path",
        "size(entries) - size(ids) AS invalid_parent",
        "int(array_contains(ids, script_id)) AS self_parent",
        "size(ids) - size(array_distinct(ids)) AS repeated_parent",
        "size(files) - size(array_distinct(files)) AS repeated_file",
    ).unpivot("script_id", None, "issue", "n_cases")
    unknown_parent_issues = (
        get_required_parents(metadata)
        .filter("parent_id IS NOT NULL")
        .transform(join_lookup, key_by_parent_id(metadata), "parent_id", "left_anti")
        .groupBy("script_id")
        .agg(lit("unknown_parent").alias("issue"), count("*").alias("n_cases"))
    )
    return row_level_issues.filter("n_cases > 0").unionByName(unknown_parent_issues)
