"""Run report parsing, catalog status updates and per-script execution statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tablelens.functions.reports import SUCCESS, parse_report, report_outcome
from tablelens.functions.values import IQR_MULTIPLIER
from tablelens.operators.distribution import Distribution
from tablelens.operators.outliers import outlier_rows
from tablelens.operators.scripts import is_pending, successes
from tablelens.plans.joins import join_lookup
from tablelens.plans.projection import with_column_no_pushdown

# The columns of the script catalog that record a script's latest run.
STATUS_COLUMNS = ("execution_status", "last_execution_time", "execution_duration")


def run_status(reports: DataFrame) -> DataFrame:
    """Return one row per distinct report with its outcome; see ``report_outcome`` for the columns.

    Reports are deduplicated first because parsing is expensive. ``report`` retains the raw text
    only for invalid reports.
    """
    deduplicated = reports.select(
        "run_id", "reported_at", "script_id", "report"
    ).distinct()
    return (
        with_column_no_pushdown(deduplicated, "_parsed", parse_report(col("report")))
        .withColumns(report_outcome(col("_parsed")))
        .withColumn("report", expr("if(is_usable, NULL, report)"))
        .drop("_parsed")
    )


def filter_valid_results(statuses: DataFrame) -> DataFrame:
    """Return the ``run_status`` rows that are valid and can be recorded."""
    return statuses.filter("is_usable").drop("is_usable", "report")


def unusable_reports(statuses: DataFrame) -> DataFrame:
    """Return the raw reports for the invalid ``run_status`` rows."""
    return statuses.filter("NOT is_usable").select(
        "run_id", "script_id", "reported_at", "report"
    )


def latest_result_agg() -> Column:
    """Return an aggregate that selects the latest run result, breaking ties by highest run ID.

    The result is a struct of ``STATUS_COLUMNS`` and ``run_id`` that sorts by report time, then
    run ID.
    """
    return expr("""max(struct(reported_at AS last_execution_time, run_id,
            status AS execution_status, execution_duration))""")


def build_status_updates(run_col: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that sets ``STATUS_COLUMNS`` from the struct ``run_col``.

    Rows where the struct is null keep their current values.
    """
    return {
        name: expr(f"if({run_col} IS NULL, {name}, {run_col}.{name})")
        for name in STATUS_COLUMNS
    }


def status_update(metadata: DataFrame, results: DataFrame) -> DataFrame:
    """Return the catalog updated with each script's latest result. Unknown scripts are ignored."""
    latest_results = results.groupBy("script_id").agg(latest_result_agg().alias("_run"))
    updated = metadata.join(latest_results, "script_id", "left").withColumns(
        build_status_updates("_run")
    )
    return updated.select(*metadata.columns)


def rebuild_status(metadata: DataFrame, history: DataFrame) -> DataFrame:
    """Return the catalog with stale statuses updated from newer attempts in the history.

    ``repaired`` flags the updated rows. Timestamp ties prefer a success, then the longer duration.
    """
    latest_attempt_expr = """max(struct(execution_time AS last_execution_time,
        status AS execution_status, execution_duration)) AS _run"""
    attempts_by_script = history.filter("execution_time IS NOT NULL").groupBy(
        "script_id"
    )
    is_newer = (
        "last_execution_time IS NULL OR _run.last_execution_time > last_execution_time"
    )
    return (
        metadata.join(
            attempts_by_script.agg(expr(latest_attempt_expr)), "script_id", "left"
        )
        .withColumn("_run", expr(f"if({is_newer}, _run, NULL)"))
        .withColumns(build_status_updates("_run"))
        .select(*metadata.columns, expr("_run IS NOT NULL AS repaired"))
    )


def last_success(history: DataFrame) -> DataFrame:
    """Return the latest success time per script that has succeeded; null if none is timestamped."""
    successes_by_script = successes(history).groupBy("script_id")
    return successes_by_script.agg(expr("max(execution_time) AS last_execution"))


def status_conflicts(metadata: DataFrame, history: DataFrame) -> DataFrame:
    """Return scripts whose catalog status conflicts with the history, classified by ``finding``.

    - unproven: marked successful with no recorded success, so it neither runs nor unblocks its
      children.
    - reopened: pending despite an earlier success.
    - unregistered: has attempts but no catalog row.
    """
    attempt_counts = history.groupBy("script_id").agg(
        expr("count(*) AS n_attempts"),
        expr(f"count_if(status = '{SUCCESS}') AS n_successes"),
    )
    finding_expr = """CASE WHEN is_pending IS NULL THEN 'unregistered'
        WHEN is_pending AND n_successes > 0 THEN 'reopened'
        WHEN NOT is_pending AND n_successes = 0 THEN 'unproven' END AS finding"""
    return (
        metadata.select("script_id", is_pending().alias("is_pending"))
        .join(attempt_counts, "script_id", "full")
        .fillna(0, ["n_attempts", "n_successes"])
        .selectExpr("script_id", finding_expr, "n_attempts", "n_successes")
        .filter("finding IS NOT NULL")
    )


def filter_timed_successes(history: DataFrame) -> DataFrame:
    """Return successful runs with a known duration. The history stores unknown durations as 0."""
    return successes(history).filter("execution_duration > 0")


def run_statistics(history: DataFrame) -> DataFrame:
    """Summarize attempts, failures, durations, current failure streak and top error per script.

    Mean and median durations use ``filter_timed_successes``. Attempts without a timestamp neither
    start nor end a streak. Ties for the most frequent error go to the message that sorts first.
    """
    is_failed = f"status <> '{SUCCESS}'"
    is_after_last_success = (
        "coalesce(execution_time > last_execution, execution_time IS NOT NULL)"
    )
    attempt_counts = (
        history.select("script_id", "status", "execution_time")
        .transform(join_lookup, last_success(history), "script_id", "left")
        .groupBy("script_id")
        .agg(
            expr("count(*) AS n_attempts"),
            expr(f"count_if({is_failed}) AS n_failed"),
            expr(
                f"count_if({is_failed} AND {is_after_last_success}) AS failures_since_success"
            ),
        )
    )
    durations = Distribution.of(
        filter_timed_successes(history), "execution_duration", ["script_id"]
    )
    top_errors = (
        history.filter(f"{is_failed} AND error_message <> ''")
        .groupBy("script_id", "error_message")
        .count()
        .groupBy("script_id")
        .agg(expr("min(struct(-count, error_message)).error_message AS top_error"))
    )
    return (
        attempt_counts.join(durations.summary(), "script_id", "left")
        .join(top_errors, "script_id", "left")
        .selectExpr(
            "script_id",
            "n_attempts",
            "n_failed",
            "mean AS mean_duration",
            "q2 AS median_duration",
            "failures_since_success",
            "top_error",
        )
    )


def slow_runs(history: DataFrame, whis: float = IQR_MULTIPLIER) -> DataFrame:
    """Return the ``filter_timed_successes`` runs that exceed their script's upper IQR fence."""
    runs = filter_timed_successes(history).select(
        "script_id", "execution_time", "execution_duration"
    )
    outliers = outlier_rows(runs, "execution_duration", ["script_id"], whis)
    return outliers.filter("side = 'high'").select(*runs.columns, "upper_fence")
