"""Iterative per-group outlier removal using IQR fences."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablelens.functions.values import (
    IQR_MULTIPLIER,
    fences,
    finite_or_null,
    within_fences,
)
from tablelens.operators.distribution import Distribution, quantile
from tablelens.plans.in_task import trim_histograms
from tablelens.plans.joins import join_lookup, join_group_stats
from tablelens.plans.limits import groups_fit_tasks, find_oversized_groups
from tablelens.plans.staging import materialize, stage

_TRIM_STATS_SCHEMA = (
    "n_amounts bigint, n_kept bigint, n_rounds int, "
    "mean_kept double, min_kept double, max_kept double"
)


def iterative_outlier_trim(
    df: DataFrame, key: str, value_col: str, whis: float = IQR_MULTIPLIER
) -> DataFrame:
    """Per ``key``, drop values outside the IQR fences and recompute the fences until convergence.

    ``n_amounts`` and ``n_kept`` count the values before and after trimming, ``n_rounds`` counts the
    iterations that dropped values, and ``mean_kept``, ``min_kept`` and ``max_kept`` summarize the
    remaining values. A group whose distinct values fit in one task is trimmed entirely within that
    task. Larger groups need one distributed pass per iteration.
    """
    if whis <= 0.5:
        raise ValueError(
            f"whis must be above 0.5, or a group of two could lose both: {whis}"
        )
    counts = Distribution.of(
        df.filter(finite_or_null(value_col).isNotNull()), value_col, [key]
    ).counts
    if groups_fit_tasks(counts, [key]):
        return _trim_within_tasks(counts.rows, key, whis)
    oversized_keys = materialize(find_oversized_groups(counts.rows, [key]))
    small_groups = _trim_within_tasks(
        join_lookup(counts.rows, oversized_keys, key, "left_anti"), key, whis
    )
    large_groups = _trim_distributed(
        join_lookup(counts.rows, oversized_keys, key, "left_semi"), key, whis
    )
    return small_groups.union(large_groups.select(*small_groups.columns))


def _trim_distributed(counts: DataFrame, key: str, whis: float) -> DataFrame:
    """Rank the values once, then narrow each group's retained value range on every iteration."""
    ranked = Distribution(stage(counts), (key,)).ranked()
    ranked = materialize(
        ranked.selectExpr(key, "value", "n", "rank_upto AS overall_upto")
    )

    def summarize_retained(retained: DataFrame) -> DataFrame:
        return retained.groupBy(key).agg(
            expr("sum(n) AS n_kept"),
            expr("sum(value * n) / sum(n) AS mean_kept"),
            expr("min(value) AS min_kept"),
            expr("max(value) AS max_kept"),
            expr("min(overall_upto - n) AS n_cut_below"),
        )

    group_stats = materialize(
        summarize_retained(ranked).selectExpr(
            "*", "n_kept AS n_amounts", "0 AS n_rounds"
        )
    )
    while True:
        retained = join_lookup(ranked, group_stats, key).filter(
            "value BETWEEN min_kept AND max_kept"
        )
        group_fences = (
            retained.selectExpr(
                key,
                "value",
                "overall_upto - n_cut_below AS rank_upto",
                "n_kept AS rank_total",
            )
            .groupBy(key)
            .agg(quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
            .withColumns(fences("q1", "q3", whis))
        )
        inliers = join_group_stats(retained, group_fences, [key]).filter(
            within_fences("value")
        )
        previous_stats = group_stats.selectExpr(
            key, "n_amounts", "n_rounds", "n_kept AS n_before"
        )
        trimmed = stage(
            summarize_retained(inliers)
            .join(previous_stats, key)
            .withColumn("n_rounds", expr("n_rounds + int(n_kept < n_before)")),
            n_trimmed=expr("count_if(n_kept < n_before)"),
        )
        group_stats = trimmed.rows
        if not trimmed.metrics["n_trimmed"]:
            return group_stats


def _trim_within_tasks(counts: DataFrame, key: str, whis: float) -> DataFrame:
    histograms = counts.groupBy(col(key).alias("group")).agg(
        expr("sort_array(collect_list(struct(value, n))) AS histogram")
    )
    output_schema = (
        f"group {counts.schema[key].dataType.simpleString()}, {_TRIM_STATS_SCHEMA}"
    )
    trimmed = histograms.mapInArrow(partial(trim_histograms, whis=whis), output_schema)
    return trimmed.withColumnRenamed("group", key)
