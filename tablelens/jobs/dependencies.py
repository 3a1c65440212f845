"""Jobs that resolve script dependencies and publish the ready scripts for a runner.

``listings`` is one or more listings of the scripts' input folder, stored or from ``list_folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablelens.jobs.ledger import open_ledger
from tablelens.jobs.recording import record_run_results
from tablelens.operators.files import (
    get_earlier_listings,
    get_first_seen_times,
    new_files,
    get_latest_listing,
    latest_listing_time,
)
from tablelens.operators.lineage import dependency_levels, level_summary
from tablelens.operators.readiness import (
    all_complete,
    dependency_graph,
    ready_scripts,
    script_states,
)
from tablelens.operators.scripts import (
    get_dependency_edges,
    needed_files,
    parent_entries,
    pending_scripts,
)
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import discarding_staged, materialize
from tablelens.sources.catalog import ScriptTables
from tablelens.sources.versions import VersionedFolder, fingerprint_tables


def _build_graph_tables(
    metadata: DataFrame, history: DataFrame, files: DataFrame
) -> dict[str, DataFrame]:
    """Return the pending scripts as ``graph`` and the dependencies between them as ``edges``."""
    nodes = dependency_graph(metadata, history, files)
    pending = pending_scripts(metadata)
    return {
        "graph": nodes.drop("downstream_scripts"),
        "edges": get_dependency_edges(pending, pending),
    }


@discarding_staged()
def check_dependencies(
    listings: DataFrame, state_folder: str, tables: ScriptTables
) -> DataFrame:
    """Detect new files, build the graph and return the ready scripts with their ``n_new_files``.

    Publishes ``new_files``, ``invalid_parents``, ``graph``, ``edges``, ``pending_scripts`` and
    ``ready_scripts`` in ``<state_folder>/outputs``. The ledger in ``<state_folder>/ledger`` is
    updated only after publishing, so an interrupted run never marks an unreported file as seen.
    """
    spark = listings.sparkSession
    metadata, history = tables.read(spark)
    ledger = open_ledger(spark, f"{state_folder}/ledger")
    outputs = VersionedFolder(spark, f"{state_folder}/outputs")
    if outputs.latest():
        # The previous run may have been interrupted between publishing and updating the ledger.
        ledger.append_new(get_first_seen_times(outputs.read("new_files")))

    files = materialize(get_latest_listing(listings))
    prior_entries = ledger.read().filter(
        col("first_listed_at") < latest_listing_time(files)
    )
    seen_files = (
        get_earlier_listings(listings)
        .select("file_name")
        .union(prior_entries.select("file_name"))
    )
    with outputs.new_version() as version:
        stored = version.write(
            **_build_graph_tables(metadata, history, files),
            new_files=new_files(files, seen_files),
            invalid_parents=parent_entries(metadata)
            .filter("parent_id IS NULL")
            .drop("parent_id"),
        )
        new_file_counts = (
            join_lookup(
                needed_files(metadata), stored["new_files"], "file_name", "left_semi"
            )
            .groupBy("script_id")
            .agg(expr("count(*) AS n_new_files"))
        )
        ready = ready_scripts(stored["graph"]).join(
            new_file_counts, "script_id", "left"
        )
        published = version.write(
            pending_scripts=stored["graph"].select("script_id"),
            ready_scripts=ready.fillna(0, ["n_new_files"]),
        )
    ledger.append_new(get_first_seen_times(listings))
    return published["ready_scripts"]


@discarding_staged()
def refresh_cycle(
    reports: DataFrame, listings: DataFrame, cycle_folder: str, tables: ScriptTables
) -> DataFrame:
    """Record ``reports``, rebuild the graph from the stored tables and publish what runs next.

    Publishes ``graph``, ``edges``, ``ready_scripts``, ``completion`` and ``transitions`` in
    ``<cycle_folder>/after``, and returns the last: each script's state before and after. Other
    reports or files than last time start a new cycle. The same ones are a restart, which finds the
    earlier states saved, and so ends the same way even if the reports were recorded in part.
    """
    spark = reports.sparkSession
    before = VersionedFolder(spark, f"{cycle_folder}/before")
    after = VersionedFolder(spark, f"{cycle_folder}/after")
    files = materialize(get_latest_listing(listings))
    input_fingerprint = fingerprint_tables(reports, files.select("file_name"))
    if not (before.latest() and before.latest().is_made_from(input_fingerprint)):
        metadata, history = tables.read(spark)
        states = script_states(metadata, dependency_graph(metadata, history, files))
        with before.new_version(inputs=input_fingerprint) as version:
            version.write(states=states)
    cycle = before.latest().number
    if after.latest() and after.latest().number == cycle:
        return after.read("transitions")
    record_run_results(reports, tables, f"{cycle_folder}/unusable_reports")

    metadata, history = tables.read(spark)
    with after.new_version(cycle) as version:
        graph = version.write(**_build_graph_tables(metadata, history, files))["graph"]
        states_before = before.read("states").withColumnRenamed("state", "state_before")
        states_after = script_states(metadata, graph).withColumnRenamed(
            "state", "state_after"
        )
        stored = version.write(
            transitions=states_before.join(states_after, "script_id", "right"),
            ready_scripts=ready_scripts(graph),
            completion=all_complete(graph),
        )
    return stored["transitions"]


@discarding_staged()
def release_waves(
    listings: DataFrame, output_folder: str, tables: ScriptTables
) -> DataFrame:
    """Schedule the pending scripts in waves, assuming every released script succeeds.

    Publishes ``waves`` in run order, the ``unreached`` scripts and the ``summary``, which it
    returns. All waves are published in a single commit and a committed folder is never rewritten,
    so a restart cannot release a script twice. Raises ``ValueError`` if the stored plan is stale
    because the catalog, history or files have changed.
    """
    spark = listings.sparkSession
    output = VersionedFolder(spark, output_folder)
    metadata, history = tables.read(spark)
    files = get_latest_listing(listings)
    input_fingerprint = fingerprint_tables(metadata, history, files.select("file_name"))
    if latest_version := output.latest():
        if not latest_version.is_made_from(input_fingerprint):
            raise ValueError(
                f"{output_folder} holds the waves of other inputs; use a new folder"
            )
        return latest_version.read("summary")

    levels = dependency_levels(metadata, history, files)
    scripts = materialize(
        levels.join(metadata.select("script_id", "script_path"), "script_id")
    )
    waves = scripts.selectExpr("run_level AS wave", "script_id", "script_path")
    with output.new_version(inputs=input_fingerprint) as version:
        stored = version.write(
            summary=lambda: level_summary(scripts).withColumnRenamed(
                "run_level", "wave"
            ),
            waves=waves.filter("wave IS NOT NULL").orderBy("wave", "script_id"),
            unreached=waves.filter("wave IS NULL").drop("wave"),
        )
    return stored["summary"]
