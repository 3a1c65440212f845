"""Exact summary statistics for a few large series, such as table columns, without a full sort.

A single wide aggregation computes all moments and uses a sketch with bounded rank error to find a
narrow range guaranteed to contain each quartile. Only values in those ranges, about 1% of a series
regardless of its distribution, are then counted, shuffled and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, when

from tablelens.functions.values import finite_or_null
from tablelens.operators.distribution import QUARTILES
from tablelens.operators.ordering import running_totals
from tablelens.plans.concurrency import run_concurrently
from tablelens.plans.limits import fits_broadcast
from tablelens.plans.staging import discard, stage

# The sketch's relative rank error is at most 1 / _ACCURACY. The rest of the margin covers rounding.
_ACCURACY = 2_000
_MARGIN = 3 / _ACCURACY


class Summary(NamedTuple):
    """Summary statistics for one series. Undefined statistics are None."""

    n_values: int
    mean: float | None
    std: float | None
    min: float | None
    q1: float | None
    q2: float | None
    q3: float | None
    max: float | None


def summarize(df: DataFrame, series: Sequence[Column]) -> list[Summary]:
    """Compute summary statistics for each expression in ``series``, ignoring missing values."""
    if not series:
        return []
    values_df = df.select(
        *(finite_or_null(expr).alias(f"v{i}") for i, expr in enumerate(series))
    )
    probabilities_sql = ", ".join(
        str(q + sign * _MARGIN) for q in QUARTILES.values() for sign in (-1, 1)
    )
    overviews = (
        _repartition_small_input(values_df, df)
        .selectExpr(
            *(
                f"""struct(count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS std,
                min({v}) AS least, max({v}) AS most,
                percentile_approx({v}, array({probabilities_sql}), {_ACCURACY}) AS ends)"""
                for v in values_df.columns
            )
        )
        .first()
    )
    return [
        Summary(
            overview.n,
            overview.mean,
            overview.std,
            overview.least,
            *quartiles,
            overview.most,
        )
        for overview, quartiles in zip(
            overviews, _exact_quartiles(values_df, overviews)
        )
    ]


def _repartition_small_input(values_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition across all cores if the source is small enough to be read by a single task.

    Building the sketches costs more than the extra shuffle.
    """
    n_cores = values_df.sparkSession.sparkContext.defaultParallelism
    return values_df.repartition(n_cores) if fits_broadcast(source_df) else values_df


def _quartile_bounds(overview: Row) -> list[tuple[float | None, float | None]]:
    """Return the lower and upper bound for each quartile.

    Short series use their full value range because the margin covers less than a rank or two.
    """
    if overview.n < 2 * _ACCURACY:
        return [(overview.least, overview.most)] * len(QUARTILES)
    return list(zip(overview.ends[::2], overview.ends[1::2]))


def _exact_quartiles(
    values_df: DataFrame, overviews: Sequence[Row]
) -> list[list[float | None]]:
    bounds_by_series = list(map(_quartile_bounds, overviews))
    skipped_count_exprs = []
    for value, bounds in zip(map(col, values_df.columns), bounds_by_series):
        is_outside = ~_in_any_range(value, bounds)
        skipped_count_exprs.append(
            array(*(count_if((value < low) & is_outside) for low, _ in bounds))
        )
    # Look up bounds by series index to keep the generated code small enough to compile.
    bound_exprs = [
        [
            lit([*endpoints]).cast("array<double>")[col("series")]
            for endpoints in zip(*quartile_bounds)
        ]
        for quartile_bounds in zip(*bounds_by_series)
    ]
    value_counts = (
        values_df.select(posexplode(array(*values_df.columns)).alias("series", "value"))
        .filter(_in_any_range(col("value"), bound_exprs))
        .groupBy("series", "value")
        .count()
    )
    staged_counts, skipped_counts = run_concurrently(
        values_df.sparkSession,
        lambda: stage(value_counts),
        values_df.agg(*skipped_count_exprs).first,
    )

    # Zero-based rank of each quartile among the in-range values of its series.
    ranks_by_series = [
        [
            q * (overview.n - 1) - offset
            for q, offset in zip(QUARTILES.values(), offsets)
        ]
        for overview, offsets in zip(overviews, skipped_counts)
    ]
    quartile_exprs = []
    for ranks in zip(*ranks_by_series):
        lower, upper = (
            _value_at_rank([*map(round_fn, ranks)])
            for round_fn in (math.floor, math.ceil)
        )
        quartile_exprs.append(
            lower + (upper - lower) * (lit([*ranks])[col("series")] % 1)
        )
    ranked = running_totals(staged_counts, ["series"], "value", rank=col("count"))
    quartiles_by_series = dict(
        ranked.groupBy("series").agg(array(*quartile_exprs)).collect()
    )
    discard(staged_counts)
    return [
        quartiles_by_series.get(i, [None] * len(QUARTILES))
        for i in range(len(overviews))
    ]


def _in_any_range(value: Column, bounds: Sequence[Sequence]) -> Column:
    return reduce(or_, (value.between(low, high) for low, high in bounds))


def _value_at_rank(ranks: list[int]) -> Column:
    return F.min(when(col("rank_upto") > lit(ranks)[col("series")], col("value")))
