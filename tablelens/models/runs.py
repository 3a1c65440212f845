"""Models that predict the failure probability and duration of a script's next run.

Scripts in the same folder, and folders in the same area, tend to behave alike, so estimates for
scripts with few or no runs are partially pooled over the script path hierarchy. Runs before
``cutoff`` are the training set; the rest are held out for evaluation and only counted. Runs without
a timestamp are ignored.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tablelens.functions.reports import SUCCESS
from tablelens.models.shrinkage import estimate_hierarchical_means
from tablelens.operators.distribution import NORMAL_IQR, QUARTILES, Distribution
from tablelens.operators.runs import filter_timed_successes

# Fallback predictions for an empty training set.
_DEFAULT_FAILURE_RATE = 0.5
_DEFAULT_DURATION_MS = 60_000

# Round off floating-point noise caused by nondeterministic summation order.
_ROUND_DIGITS = 8


def failure_model(
    metadata: DataFrame, history: DataFrame, cutoff: datetime
) -> DataFrame:
    """Estimate ``p_fail`` per script, with ``n_train``, ``n_test`` and ``n_test_failed`` counts."""
    runs = _split_train_test(history, f"double(status <> '{SUCCESS}')", cutoff)
    sample_stats = (
        runs.filter("trains")
        .groupBy("script_id")
        .agg(
            expr("count(*) AS n"),
            expr("avg(outcome) AS mean"),
            expr("var_samp(outcome) AS variance"),
        )
    )
    return _fit_estimates(
        metadata, runs, sample_stats, _DEFAULT_FAILURE_RATE
    ).selectExpr(
        "script_id",
        "n_train",
        "n_test",
        "bigint(test_outcomes) AS n_test_failed",
        "least(greatest(estimate, 0), 1) AS p_fail",
    )


def duration_model(
    metadata: DataFrame, history: DataFrame, cutoff: datetime
) -> DataFrame:
    """Estimate ``predicted_duration`` per script, with ``n_train`` and ``n_test`` counts.

    Only successful runs are used. Log durations are summarized by their quartiles, which keeps the
    estimate robust to outliers such as a run that hung for days.
    """
    runs = _split_train_test(
        filter_timed_successes(history), "ln(execution_duration)", cutoff
    )
    log_durations = Distribution.of(runs.filter("trains"), "outcome", ["script_id"])
    # Under normality, the sampling variance of the median is about pi / 2 times that of the mean.
    sample_stats = log_durations.quantiles(**QUARTILES).selectExpr(
        "script_id",
        "n_values AS n",
        "q2 AS mean",
        f"pi() / 2 * pow((q3 - q1) / {NORMAL_IQR}, 2) AS variance",
    )
    return _fit_estimates(
        metadata, runs, sample_stats, math.log(_DEFAULT_DURATION_MS)
    ).selectExpr(
        "script_id", "n_train", "n_test", "exp(estimate) AS predicted_duration"
    )


def _split_train_test(
    history: DataFrame, outcome_sql: str, cutoff: datetime
) -> DataFrame:
    is_train = col("execution_time") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    timestamped_runs = history.filter("execution_time IS NOT NULL")
    return timestamped_runs.select(
        "script_id", expr(outcome_sql).alias("outcome"), is_train.alias("trains")
    )


def _fit_estimates(
    metadata: DataFrame, runs: DataFrame, sample_stats: DataFrame, default: float
) -> DataFrame:
    scripts = metadata.selectExpr(
        "script_id",
        "regexp_extract(coalesce(script_path, ''), '(?s)^(.*)/') AS folder",
        "regexp_extract(coalesce(script_path, ''), '(?s)^(.*)/[^/]*/') AS area",
    )
    levels = ["area", "folder", "script_id"]
    run_counts = runs.groupBy("script_id").agg(
        expr("count_if(trains) AS n_train"),
        expr("count_if(NOT trains) AS n_test"),
        expr("sum(outcome) FILTER (WHERE NOT trains) AS test_outcomes"),
    )
    return (
        estimate_hierarchical_means(sample_stats, scripts, levels, default)
        .withColumn("estimate", F.round("estimate", _ROUND_DIGITS))
        .join(run_counts, "script_id", "left")
        .fillna(0, ["n_train", "n_test", "test_outcomes"])
    )
