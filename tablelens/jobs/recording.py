"""Record run reports in the execution history and the script catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators.runs import (
    run_status,
    status_update,
    unusable_reports,
    filter_valid_results,
)
from tablelens.plans.concurrency import run_concurrently
from tablelens.plans.staging import discarding_staged, materialize
from tablelens.sources.catalog import (
    ScriptTables,
    append_rows,
    check_replaceable,
    replace_rows,
    scan_table,
)
from tablelens.sources.incremental import (
    AppendOnlyTable,
    partition_by_day,
    filter_new_rows,
)
from tablelens.sources.tables import SCHEMAS


def open_quarantine(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the quarantine table at ``path``, which stores each invalid report once."""
    keys = ["run_id", "reported_at"]
    return AppendOnlyTable(
        spark, path, SCHEMAS["run_reports"], keys, partition_by_day("reported_at")
    )


def add_run_id_column(spark: SparkSession, table: str) -> None:
    """Add a ``run_id`` column to a history table if missing, without rewriting existing rows."""
    if "run_id" not in spark.table(table).columns:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:table) ADD COLUMN run_id bigint", {"table": table}
        )


def append_history(results: DataFrame, table: str) -> None:
    """Append distinct run results to a history table, skipping those already recorded.

    Separate attempts can have identical values, so appended rows include their ``run_id``. Reports
    are keyed by run id and time, which makes it safe to replay a batch or send overlapping ones.
    """
    history = scan_table(results.sparkSession, table)
    attempts = results.withColumnRenamed("reported_at", "execution_time")
    if "run_id" in history.columns:
        existing = history.filter("run_id IS NOT NULL")
        keys = ["run_id", "execution_time"]
        attempts = filter_new_rows(attempts, existing, keys, time_key="execution_time")
    add_run_id_column(results.sparkSession, table)
    append_rows(attempts, table)


@discarding_staged()
def record_run_results(
    reports: DataFrame, tables: ScriptTables, quarantine_path: str
) -> None:
    """Log valid reports, quarantine the rest, and update each script to its latest status.

    The history is written before the catalog, so every status has a matching attempt. Every step
    is idempotent, so an interrupted job can simply be rerun.
    """
    spark = reports.sparkSession
    metadata, _ = tables.read(spark)
    check_replaceable(spark, tables.metadata)
    statuses = materialize(run_status(reports))
    results = filter_valid_results(statuses)
    run_concurrently(
        spark,
        lambda: open_quarantine(spark, quarantine_path).append_new(
            unusable_reports(statuses)
        ),
        lambda: append_history(results, tables.history),
    )
    replace_rows(status_update(metadata, results), tables.metadata)
