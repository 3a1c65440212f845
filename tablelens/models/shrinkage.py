"""Shrinkage estimates of per-member means in a hierarchy where most members have little data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import stage

# Keeps weights finite when the data has zero variance.
_MIN_VARIANCE = 1e-9

# Caps each member's weight in the pooled variance at this many observations. Otherwise one
# high-volume, high-variance member would make every other member's mean look unreliable.
_MAX_WEIGHT = 20


def estimate_hierarchical_means(
    sample_stats: DataFrame, members: DataFrame, levels: Sequence[str], default: float
) -> DataFrame:
    """Return ``members`` with an ``estimate`` of each member's true mean.

    ``levels`` lists non-null columns of ``members``, from the top-level group down to the member
    id. ``sample_stats`` contains that id and the observed ``n``, ``mean`` and ``variance``.

    This is a nested random-effects model: each group's mean is shrunk towards its parent's
    estimate, and noisier means are shrunk more. The between-group variance at each level is
    estimated by the method of moments. Members without observations inherit their group's
    estimate, or ``default`` if there are no observations at all.
    """
    weight_sql = f"least(n - 1, {_MAX_WEIGHT})"
    observed = stage(
        sample_stats.join(members.select(*levels), levels[-1]),
        noise=expr(f"try_divide(sum({weight_sql} * variance), sum({weight_sql}))"),
    )
    if not observed.n_rows:
        return members.withColumn("estimate", lit(float(default)))

    # Bottom-up pass: pool each level into its parent using precision-weighted means.
    pooled_variance = max(observed.metrics["noise"] or 0.0, _MIN_VARIANCE)
    groups = observed.rows.select(
        *levels, "mean", (pooled_variance / col("n")).alias("error")
    )
    level_stats = []
    for depth in range(len(levels), 0, -1):
        keys = list(levels[:depth])
        parent_keys = list(levels[: depth - 1])
        between_variance = _between_group_variance(groups, parent_keys)
        precision = 1 / (between_variance + col("error"))
        level_stats.append(
            (
                keys,
                groups.select(
                    *keys, "mean", (between_variance * precision).alias("trust")
                ),
            )
        )
        groups = groups.groupBy(*parent_keys).agg(*_precision_weighted_mean(precision))

    # Top-down pass: adjust the parent's estimate towards each group's own mean.
    estimates = members.withColumn("estimate", lit(groups.first()["mean"]))
    for keys, group_stats in reversed(level_stats):
        estimates = (
            join_lookup(estimates, group_stats, keys, "left", typical_rows=members)
            .withColumn(
                "estimate", expr("estimate + coalesce(trust * (mean - estimate), 0)")
            )
            .select(*members.columns, "estimate")
        )
    return estimates


def _between_group_variance(groups: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the variance of sibling group means in excess of their sampling variance."""
    sibling_stats = groups.groupBy(*parent_keys).agg(
        expr("count(*) - 1 AS freedom"), expr("var_samp(mean) - avg(error) AS excess")
    )
    variance = sibling_stats.selectExpr(
        "try_divide(sum(freedom * excess), sum(freedom))"
    ).first()[0]
    return max(variance or 0.0, _MIN_VARIANCE)


def _precision_weighted_mean(precision: Column) -> tuple[Column, Column]:
    total_weight = F.sum(precision)
    return (F.sum(precision * col("mean")) / total_weight).alias("mean"), (
        1 / total_weight
    ).alias("error")
