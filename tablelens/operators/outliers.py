"""Detection of outlier values, groups and members that distort an average.

Null, NaN and infinite values are ignored, as are rows with a null key. Fences are inclusive: a
value exactly on a fence is not an outlier.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from tablelens.functions.values import (
    IQR_MULTIPLIER,
    fences,
    finite_or_null,
    within_fences,
)
from tablelens.operators.distribution import QUARTILES, Distribution
from tablelens.operators.order_value import aov_by_group
from tablelens.plans.joins import join_lookup, join_group_stats
from tablelens.plans.staging import materialize

# A group is inflated if its mean exceeds this multiple of the median of all group means.
INFLATION_FACTOR = 10.0


def box_stats(
    df: DataFrame, value_col: str, by: Sequence[str] = (), whis: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute box plot statistics, overall or for each ``by`` group with at least one value.

    A whisker ends at the furthest value inside its fence, but never inside the box.
    """
    distribution = Distribution.of(df, value_col, by)
    group_stats = distribution.fences(whis).withColumnRenamed("n_values", "n_amounts")
    return (
        distribution.with_figures(group_stats)
        .groupBy(*group_stats.columns)
        .agg(
            expr(
                "least(q1, min(value) FILTER (WHERE value >= lower_fence)) AS lower_whisker"
            ),
            expr(
                "greatest(q3, max(value) FILTER (WHERE value <= upper_fence)) AS upper_whisker"
            ),
            F.sum(when(~within_fences("value"), col("n")).otherwise(0)).alias(
                "n_outliers"
            ),
        )
    )


def box_stats_by_group(
    df: DataFrame, key_col: str, value_col: str, whis: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute ``box_stats`` grouped by ``key_col``."""
    return box_stats(df, value_col, [key_col], whis)


def group_fences(
    df: DataFrame, value_col: str, by: Sequence[str] = (), whis: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return ``lower_fence`` and ``upper_fence`` for each group with at least one value."""
    return (
        Distribution.of(df, value_col, by)
        .fences(whis)
        .select(*by, "lower_fence", "upper_fence")
    )


def outlier_rows(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    whis: float = IQR_MULTIPLIER,
    keep: Literal["outliers", "inliers"] = "outliers",
) -> DataFrame:
    """Return the outlier or inlier rows, based on each group's fences.

    Adds both fence columns and ``side``: 'low', 'high', or null for inliers.
    """
    if keep not in ("outliers", "inliers"):
        raise ValueError(f"keep must be 'outliers' or 'inliers': {keep!r}")
    amount = finite_or_null(value_col)
    side = when(amount < col("lower_fence"), "low").when(
        amount > col("upper_fence"), "high"
    )
    return (
        join_group_stats(df, group_fences(df, value_col, by, whis), by)
        .filter(within_fences(amount) == (keep == "inliers"))
        .select(*df.columns, "lower_fence", "upper_fence", side.alias("side"))
    )


def group_scorecard(
    df: DataFrame, key_col: str, value_col: str, whis: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each group's naive average and two robust alternatives: median and inlier mean."""
    distribution = Distribution.of(df, value_col, [key_col])
    group_stats = distribution.quantiles(**QUARTILES).withColumns(
        fences("q1", "q3", whis)
    )
    return (
        distribution.with_figures(group_stats)
        .withColumn("n_inside", when(within_fences("value"), col("n")).otherwise(0))
        .groupBy(key_col)
        .agg(
            expr("sum(n) AS n_rows"),
            expr("coalesce(sum(value * n), 0) / sum(n) AS naive_aov"),
            expr("max(q2) AS median_amount"),
            expr("sum(n_inside) AS n_inliers"),
            expr("try_divide(sum(value * n_inside), sum(n_inside)) AS inlier_mean"),
        )
    )


def outlier_groups(
    df: DataFrame, key_col: str, value_col: str, factor: float = INFLATION_FACTOR
) -> DataFrame:
    """Return groups whose mean exceeds ``threshold``: ``factor`` times the median group mean."""
    means = materialize(aov_by_group(df, key_col, value_col))
    median = (
        Distribution.of(means, "mean_amount").quantiles(median=0.5).first()["median"]
    )
    threshold = lit(median).cast("double") * float(factor)
    return means.withColumn("threshold", threshold).filter("mean_amount > threshold")


def attribute_outliers(
    df: DataFrame,
    key_col: str,
    member_col: str,
    value_col: str,
    factor: float = INFLATION_FACTOR,
    cause_labels: tuple[str, str] = ("shop", "user"),
) -> DataFrame:
    """Attribute each inflated mean in ``outlier_groups`` to the whole group or to specific members.

    If a group's median also exceeds the threshold, the group itself is reported, with a null
    ``member_col``. Otherwise, each member whose mean within the group exceeds the threshold is
    reported. ``cause_labels`` names the two cases, and ``n_amounts`` and ``mean_amount`` cover the
    values of the reported group or member.
    """
    inflated_groups = outlier_groups(df, key_col, value_col, factor).select(
        key_col, "threshold"
    )
    valid_df = df.select(
        key_col, member_col, finite_or_null(value_col).alias("_amount")
    ).filter("_amount IS NOT NULL")
    member_stats = materialize(
        join_group_stats(valid_df, inflated_groups, [key_col])
        .groupBy(key_col, member_col, "threshold")
        .agg(
            expr("count(*) AS n_amounts"),
            expr("sum(_amount) AS amount_sum"),
            expr("count_if(_amount > threshold) AS n_above"),
            expr("max(_amount) FILTER (WHERE _amount <= threshold) AS just_below"),
            expr("min(_amount) FILTER (WHERE _amount > threshold) AS just_above"),
        )
    )
    # Counts alone determine whether the median exceeds the threshold, unless exactly half the
    # values do. In that case the median is the midpoint of the nearest value on each side.
    median_is_above_sql = """CASE WHEN 2 * sum(n_above) = sum(n_amounts)
        THEN (max(just_below) + min(just_above)) / 2 > max(threshold)
        ELSE 2 * sum(n_above) > sum(n_amounts) END"""
    group_outliers = (
        member_stats.groupBy(key_col)
        .agg(
            expr("sum(n_amounts) AS n_amounts"),
            expr("sum(amount_sum) AS amount_sum"),
            expr(median_is_above_sql).alias("median_is_above"),
        )
        .filter("median_is_above")
    )
    member_outliers = (
        member_stats.filter(isnotnull(member_col))
        .filter("amount_sum / n_amounts > threshold")
        .transform(join_lookup, group_outliers.select(key_col), key_col, "left_anti")
    )
    return group_outliers.unionByName(member_outliers, allowMissingColumns=True).select(
        key_col,
        member_col,
        when(isnull(member_col), cause_labels[0])
        .otherwise(cause_labels[1])
        .alias("cause"),
        "n_amounts",
        expr("amount_sum / n_amounts AS mean_amount"),
    )
