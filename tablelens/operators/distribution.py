"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in a single task's memory. This module
instead aggregates the input into value counts, shuffling on both group and value to avoid hot keys.
Running totals over the counts give each value's rank, and a regular aggregation selects the values
at the requested ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tablelens.functions.values import IQR_MULTIPLIER, fences, finite_or_null
from tablelens.operators.ordering import running_totals
from tablelens.plans.joins import join_group_stats
from tablelens.plans.staging import StagedTable, stage

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def quantile(fraction: float) -> Column:
    """Build an aggregate expression that computes a quantile from ranked value counts.

    The quantile is the value at zero-based position ``fraction * (n_values - 1)``, with linear
    interpolation for fractional positions.
    """
    lower = f"min(value) FILTER (WHERE rank_upto > {_quantile_position(fraction)})"
    upper = f"min(value) FILTER (WHERE rank_upto - 1 >= {_quantile_position(fraction)})"
    return expr(
        f"{lower} + ({upper} - {lower}) * ({_quantile_position(fraction, 'max(rank_total)')} % 1)"
    )


def _quantile_position(fraction: float, count_sql: str = "rank_total") -> str:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A quantile needs a fraction from 0 to 1: {fraction}")
    return f"{float(fraction)!r}D * ({count_sql} - 1)"


@dataclass(frozen=True)
class Distribution:
    """Per-group value counts, staged as rows of ``by``, ``value`` and ``n``.

    The input is scanned once, regardless of how many statistics are computed. Null, NaN and
    infinite values are counted under a null ``value``. Rows with a null group key are dropped.
    """

    counts: StagedTable
    by: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, value_col: Column | str, by: Sequence[str] = ()
    ) -> Distribution:
        """Eagerly compute and stage the value counts of ``df``."""
        keyed_df = df.dropna(subset=list(by)) if by else df
        counts = keyed_df.groupBy(*by, finite_or_null(value_col).alias("value")).agg(
            expr("count(*) AS n")
        )
        return cls(stage(counts), tuple(by))

    def ranked(self) -> DataFrame:
        """Return the value counts with a running count (``rank``) and running sum (``sum``)."""
        return running_totals(
            self.counts,
            self.by,
            "value",
            rank=expr("if(value IS NULL, 0, n)"),
            sum=expr("coalesce(value * n, 0)"),
        )

    def quantiles(self, **fractions: float) -> DataFrame:
        """Return ``n_values`` and one quantile column for each of ``fractions``, per group."""
        return self._per_group(fractions)

    def summary(self) -> DataFrame:
        """Return summary statistics per group; undefined statistics are null.

        ``n_rows`` and ``naive_mean`` include rows with a missing value. ``n_values``, ``mean``,
        ``std`` (sample standard deviation), ``min``, ``q1``, ``q2``, ``q3`` and ``max`` do not.
        """
        deviation_sql = "value - try_divide(sum_total, rank_total)"
        return self._per_group(
            QUARTILES,
            "coalesce(sum(n), 0) AS n_rows",
            "try_divide(coalesce(sum(value * n), 0), sum(n)) AS naive_mean",
            "try_divide(sum(value * n), max(rank_total)) AS mean",
            f"sqrt(try_divide(sum(n * pow({deviation_sql}, 2)), max(rank_total) - 1)) AS std",
            "min(value) AS min",
            "max(value) AS max",
        )

    def fences(self, whis: float = IQR_MULTIPLIER) -> DataFrame:
        """Return ``n_values``, quartiles and outlier fences for groups with at least one value."""
        quartiles = self.quantiles(**QUARTILES).filter("n_values > 0")
        return quartiles.withColumns(fences("q1", "q3", whis))

    def with_figures(self, group_stats: DataFrame) -> DataFrame:
        """Join ``group_stats`` to the value counts for use in further aggregations."""
        return join_group_stats(self.counts.rows, group_stats, self.by)

    def _per_group(self, fractions: dict[str, float], *aggregates: str) -> DataFrame:
        return (
            self.ranked()
            .groupBy(*self.by)
            .agg(
                expr("coalesce(max(rank_total), 0) AS n_values"),
                *(
                    quantile(fraction).alias(name)
                    for name, fraction in fractions.items()
                ),
                *map(expr, aggregates),
            )
        )
