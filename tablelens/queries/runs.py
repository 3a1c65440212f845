"""Reports on script run results and execution history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tablelens.jobs import recording
from tablelens.jobs.execution import execute_scripts
from tablelens.jobs.script_catalog import repair_catalog
from tablelens.models.runs import duration_model, failure_model
from tablelens.operators import runs, scripts
from tablelens.operators.runs import STATUS_COLUMNS
from tablelens.operators.sales import Sales
from tablelens.plans.staging import scratch_path
from tablelens.queries.defaults import TRAINING_CUTOFF
from tablelens.queries.workspace import (
    HISTORY,
    METADATA,
    load_catalog_and_history,
    registered,
)
from tablelens.sources.catalog import scan_table
from tablelens.sources.tables import SCHEMAS, load_table


def _load_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "run_reports")


def _load_valid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.filter_valid_results(
        runs.run_status(_load_run_reports(spark, data_dir))
    )


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct run report into status, duration and error message."""
    return runs.run_status(_load_run_reports(spark, data_dir)).drop("report")


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid run results to the history table and return the updated table."""
    with registered(spark, data_dir, writable=[HISTORY]) as tables:
        recording.append_history(_load_valid_results(spark, data_dir), tables.history)
        return scan_table(spark, tables.history).select(*SCHEMAS[HISTORY].names)


def status_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full script catalog updated with each script's latest run report."""
    return runs.status_update(
        load_table(spark, data_dir, METADATA), _load_valid_results(spark, data_dir)
    )


def record_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the run reports and return each script's stored status and history row count."""
    with registered(spark, data_dir, writable=[METADATA, HISTORY]) as tables:
        quarantine_path = scratch_path(spark, "unusable-reports")
        recording.record_run_results(
            _load_run_reports(spark, data_dir), tables, quarantine_path
        )
        metadata, history = tables.read(spark)
    history_counts = history.groupBy("script_id").agg(count("*").alias("n_history"))
    statuses = metadata.select("script_id", *STATUS_COLUMNS)
    return statuses.join(history_counts, "script_id", "left").fillna(0, ["n_history"])


def status_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored catalog from the execution history and return each script's status."""
    with registered(spark, data_dir, writable=[METADATA]) as tables:
        return repair_catalog(spark, tables).select(
            "script_id", *STATUS_COLUMNS, "repaired"
        )


def completed_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of scripts with at least one successful run."""
    return scripts.get_completed_scripts(load_table(spark, data_dir, HISTORY))


def last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each completed script's latest successful run."""
    return runs.last_success(load_table(spark, data_dir, HISTORY))


def status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scripts whose status is inconsistent between the catalog and the execution history."""
    return runs.status_conflicts(*load_catalog_and_history(spark, data_dir))


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure and duration statistics for each script."""
    return runs.run_statistics(load_table(spark, data_dir, HISTORY))


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs whose duration is a high outlier for their script."""
    return runs.slow_runs(load_table(spark, data_dir, HISTORY))


def run_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each script's next attempt."""
    return failure_model(*load_catalog_and_history(spark, data_dir), TRAINING_CUTOFF)


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each script, including scripts that have never run."""
    return duration_model(*load_catalog_and_history(spark, data_dir), TRAINING_CUTOFF)


def execute_sql_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pending reports and checks on orders and sales, and return the attempts by wave."""

    def register_views(session: SparkSession) -> None:
        load_table(session, data_dir, "shop_orders").createTempView("shop_orders")
        for name, df in vars(Sales.load(session, data_dir)).items():
            df.createTempView(name)

    listings = load_table(spark, data_dir, "folder_listings")
    script_texts = load_table(spark, data_dir, "script_texts")
    with registered(spark, data_dir, writable=[METADATA, HISTORY]) as tables:
        return execute_scripts(
            listings, script_texts, tables, read_only=True, prepare=register_views
        )
