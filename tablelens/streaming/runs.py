"""Streaming jobs on run reports, which may be late, out of order or duplicated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from tablelens.functions.reports import FAILED
from tablelens.jobs.recording import open_quarantine
from tablelens.operators.readiness import awaited_parents, first_successes, releases
from tablelens.operators.runs import (
    latest_result_agg,
    run_status,
    build_status_updates,
    unusable_reports,
    filter_valid_results,
)
from tablelens.operators.scripts import key_by_parent_id
from tablelens.plans.concurrency import run_concurrently
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import materialize
from tablelens.sources.incremental import AppendOnlyTable, UpsertTable, partition_by_day
from tablelens.sources.versions import VersionedFolder
from tablelens.streaming.base import StreamJob, for_each_batch


class RunRecorder(StreamJob):
    """Logs each valid report once, quarantines invalid ones, and tracks each script's latest status.

    The stored catalog is initialized from ``metadata``. Each micro-batch merges only the reports it
    appended to the log, and a late report never overwrites a newer one.
    """

    def __init__(self, metadata: DataFrame, state_folder: str) -> None:
        super().__init__(metadata.sparkSession, state_folder)
        self.unreported = metadata.selectExpr(
            "*", "bigint(NULL) AS last_run_id", "0L AS n_recorded", "0L AS n_failed"
        )
        self.quarantine = open_quarantine(
            self.spark, f"{state_folder}/unusable_reports"
        )
        self.log = AppendOnlyTable(
            self.spark,
            f"{state_folder}/log",
            "run_id bigint, reported_at timestamp_ntz, script_id bigint, status string,"
            " execution_duration bigint, error_message string, batch_id bigint",
            keys=["run_id", "reported_at"],
            partition=partition_by_day("reported_at"),
        )
        self.catalog = UpsertTable(
            self.spark,
            f"{state_folder}/catalog",
            self.unreported.schema,
            keys=["script_id"],
        )

    def read(self) -> DataFrame:
        """Return the script catalog with ``last_run_id``, ``n_recorded`` and ``n_failed`` added."""
        return self.catalog.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self.catalog.initialize(lambda: self.unreported)
        return for_each_batch(stream, self._record)

    def _record(self, reports: DataFrame, batch_id: int) -> None:
        statuses = materialize(run_status(reports))
        results = filter_valid_results(statuses).withColumn("batch_id", lit(batch_id))
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append_new(unusable_reports(statuses)),
            lambda: self.log.append_new(results),
        )
        self.catalog.upsert(batch_id, partial(self._merged, results, batch_id))

    def _merged(self, results: DataFrame, batch_id: int) -> DataFrame:
        new_results = self.log.read(near=results).filter(col("batch_id") == batch_id)
        updates = new_results.groupBy("script_id").agg(
            latest_result_agg().alias("run"),
            expr("count(*) AS n_new"),
            expr(f"count_if(status = '{FAILED}') AS n_new_failed"),
        )
        is_newer = """last_run_id IS NULL OR run.last_execution_time > last_execution_time
            OR run.last_execution_time = last_execution_time AND run.run_id > last_run_id"""
        return (
            self.catalog.read(only=new_results)
            .join(updates, "script_id")
            .withColumn("run", expr(f"if({is_newer}, run, NULL)"))
            .withColumns(
                {
                    **build_status_updates("run"),
                    "last_run_id": expr("coalesce(run.run_id, last_run_id)"),
                    "n_recorded": expr("n_recorded + n_new"),
                    "n_failed": expr("n_failed + n_new_failed"),
                }
            )
        )


class ScriptRelease(StreamJob):
    """Releases each blocked script once all of its outstanding parents have reported success.

    The catalog, history and files are snapshotted on first start. Each script has at most one row;
    a late report of an earlier success can only move its ``released_at`` earlier.
    """

    def __init__(
        self,
        metadata: DataFrame,
        history: DataFrame,
        files: DataFrame,
        state_folder: str,
    ) -> None:
        super().__init__(metadata.sparkSession, state_folder)
        self.awaited_parents = partial(awaited_parents, metadata, history, files)
        self.successes = UpsertTable(
            self.spark,
            f"{state_folder}/first_successes",
            "script_id bigint, succeeded_at timestamp_ntz",
            keys=["script_id"],
        )
        self.releases = UpsertTable(
            self.spark,
            f"{state_folder}/releases",
            "script_id bigint, released_at timestamp_ntz",
            keys=["script_id"],
        )

    def read(self) -> DataFrame:
        """Return the released scripts with the time at which their last parent first succeeded."""
        return self.releases.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        baseline = VersionedFolder(self.spark, f"{self.state_folder}/baseline")
        pending_deps = baseline.publish_once("awaited_parents", self.awaited_parents)
        return for_each_batch(stream, partial(self._release, pending_deps))

    def _release(
        self, pending_deps: DataFrame, reports: DataFrame, batch_id: int
    ) -> None:
        batch_successes = materialize(first_successes(run_status(reports)))

        def merge_first_successes() -> DataFrame:
            combined = batch_successes.unionByName(
                self.successes.read(only=batch_successes)
            )
            return combined.groupBy("script_id").agg(
                expr("min(succeeded_at) AS succeeded_at")
            )

        def compute_releases() -> DataFrame:
            children = join_lookup(
                pending_deps,
                key_by_parent_id(batch_successes),
                "parent_id",
                "left_semi",
            )
            child_deps = materialize(
                pending_deps.join(children, "script_id", "left_semi")
            )
            parents = child_deps.selectExpr("parent_id AS script_id")
            return releases(child_deps, self.successes.read(only=parents))

        self.successes.upsert(batch_id, merge_first_successes)
        self.releases.upsert(batch_id, compute_releases)
