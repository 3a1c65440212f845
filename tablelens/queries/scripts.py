"""Reports on SQL scripts: file dependencies, readiness and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.lists import join_list
from tablelens.jobs.dependencies import check_dependencies, refresh_cycle, release_waves
from tablelens.jobs.ledger import update_ledger
from tablelens.jobs.script_catalog import export_lists, validate_catalog
from tablelens.operators import files, lineage, readiness, scripts
from tablelens.operators.relational import project
from tablelens.operators.runs import run_status
from tablelens.plans.staging import scratch_path
from tablelens.queries.workspace import (
    HISTORY,
    METADATA,
    load_catalog_and_history,
    load_graph_inputs,
    load_latest_listing,
    registered,
)
from tablelens.sources import catalog
from tablelens.sources.tables import load_table, table_path


def _metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, METADATA)


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "folder_listings")


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that first appear in the latest listing."""
    listings = _load_listings(spark, data_dir)
    added_files = files.new_files(
        files.get_latest_listing(listings), files.get_earlier_listings(listings)
    )
    return added_files.drop("listed_at")


def ledger_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest listing into the stored ledger of seen files and return the result."""
    return update_ledger(_load_listings(spark, data_dir), scratch_path(spark, "ledger"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the script catalog as a Spark catalog table and read it back by name."""
    with registered(spark, data_dir, writable=[METADATA]) as tables:
        return catalog.scan_table(spark, tables.metadata)


def pending_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows of scripts that still need to run."""
    return scripts.pending_scripts(_metadata(spark, data_dir))


def split_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each script's file list into one row per entry."""
    return scripts.file_entries(_metadata(spark, data_dir))


def split_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each script's parent list into one row per entry, with a null ID for invalid entries."""
    return scripts.parent_entries(_metadata(spark, data_dir))


def json_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each script's dependency lists as exported JSON alongside the round-tripped values."""
    exported = export_lists(
        _metadata(spark, data_dir), scratch_path(spark, "json-lists")
    )
    return project(
        scripts.import_json_lists(exported),
        *exported.columns,
        files_back=join_list("files"),
        parents_back=join_list("parents"),
    )


def metadata_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the script definitions and return the issues found."""
    metadata = spark.read.parquet(table_path(data_dir, METADATA))
    return validate_catalog(metadata, scratch_path(spark, "validation"))


def file_deps_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each script's required files are all in the latest listing."""
    return readiness.file_deps_met(
        _metadata(spark, data_dir), load_latest_listing(spark, data_dir)
    )


def script_deps_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all parents of each script have succeeded."""
    return readiness.script_deps_met(*load_catalog_and_history(spark, data_dir))


def downstream_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending scripts that directly depend on each pending script."""
    return scripts.downstream_scripts(_metadata(spark, data_dir))


def dependency_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependencies and readiness of each pending script."""
    return readiness.dependency_graph(*load_graph_inputs(spark, data_dir))


def ready_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scripts that are ready to run."""
    return readiness.ready_scripts(dependency_graph(spark, data_dir))


def all_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any ready scripts remain and how many scripts are blocked."""
    return readiness.all_complete(dependency_graph(spark, data_dir))


def blocked_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmet dependencies of each blocked script."""
    return readiness.blocked_reasons(*load_graph_inputs(spark, data_dir))


def newly_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scripts unblocked by run reports that have not been recorded yet."""
    results = run_status(load_table(spark, data_dir, "run_reports"))
    return readiness.find_newly_ready_scripts(
        *load_graph_inputs(spark, data_dir), results
    )


def readiness_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scripts that switched between blocked and ready at each listing."""
    listings = _load_listings(spark, data_dir)
    return readiness.readiness_changes(
        *load_catalog_and_history(spark, data_dir), listings
    )


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending script's topological level, or null if it can never run."""
    return lineage.dependency_levels(*load_graph_inputs(spark, data_dir))


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scripts at each topological level, with running totals."""
    return lineage.level_summary(dependency_levels(spark, data_dir))


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runnable script's earliest start, earliest finish and critical-path parent."""
    return lineage.critical_path(*load_graph_inputs(spark, data_dir))


def upstream_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each script's direct and transitive upstream dependencies."""
    return lineage.upstream_lineage(_metadata(spark, data_dir))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of scripts with circular dependencies."""
    return lineage.dependency_cycles(_metadata(spark, data_dir))


def independent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pending scripts into connected components that can be scheduled independently."""
    return lineage.independent_groups(*load_catalog_and_history(spark, data_dir))


def missing_file_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scripts blocked by each missing file."""
    return lineage.missing_file_impact(*load_graph_inputs(spark, data_dir))


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scripts blocked by each failed script."""
    return lineage.failure_impact(*load_catalog_and_history(spark, data_dir))


def rerun_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed scripts that are stale because an upstream file was modified."""
    return lineage.find_stale_scripts(
        _metadata(spark, data_dir), load_latest_listing(spark, data_dir)
    )


def dependency_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one dependency check and return the ready scripts it publishes."""
    with registered(spark, data_dir) as tables:
        return check_dependencies(
            _load_listings(spark, data_dir), scratch_path(spark, "check"), tables
        )


def dependency_wave_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release pending scripts in dependency order and return a summary of each wave."""
    with registered(spark, data_dir) as tables:
        return release_waves(
            _load_listings(spark, data_dir), scratch_path(spark, "waves"), tables
        )


def dependency_refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each script's state before and after a refresh cycle that records the run reports."""
    reports = load_table(spark, data_dir, "run_reports")
    listings = _load_listings(spark, data_dir)
    with registered(spark, data_dir, writable=[METADATA, HISTORY]) as tables:
        return refresh_cycle(reports, listings, scratch_path(spark, "cycle"), tables)
