"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

Each task builds partial sketches and only those are shuffled, so hot keys add no extra cost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tablelens.functions.values import (
    IQR_MULTIPLIER,
    fences,
    finite_or_null,
    within_fences,
)
from tablelens.operators.distribution import QUARTILES
from tablelens.operators.profile import numeric_columns
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import materialize

_PROFILE_QUANTILES = {
    "q1_value": 0.25,
    "median_value": 0.5,
    "q3_value": 0.75,
    "p99_value": 0.99,
}


def _sketch_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy for ``rank_error``, doubled to cover merge error."""
    return math.ceil(2 / rank_error)


def approx_describe(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute exact count, min and max and approximate quantiles per numeric column in one scan.

    An estimate's rank is off by at most ``rank_error`` times the number of values.
    """
    probabilities = list(_PROFILE_QUANTILES.values())
    numeric_cols = numeric_columns(df)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            percentile_approx(name, probabilities, _sketch_accuracy(rank_error)).alias(
                "estimates"
            ),
            F.max(name).alias("max_value"),
        )
        for name in numeric_cols
    ]
    quantile_cols = [
        get("estimates", i).alias(name) for i, name in enumerate(_PROFILE_QUANTILES)
    ]
    return (
        df.withColumns({name: finite_or_null(name) for name in numeric_cols})
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .select("column_name", "n_values", "min_value", *quantile_cols, "max_value")
    )


def approx_quartiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    rank_error: float = 0.01,
    whis: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Estimate quartiles per ``key_col``, with an exact count of values outside their IQR fences."""
    valid_values = df.select(
        key_col, finite_or_null(value_col).alias("_amount")
    ).dropna()
    estimates = percentile_approx(
        "_amount", list(QUARTILES.values()), _sketch_accuracy(rank_error)
    )
    # Estimates depend on merge order; materialize them so a retry cannot mix inconsistent results.
    quartiles = materialize(
        valid_values.groupBy(key_col).agg(
            *(estimates[i].alias(name) for i, name in enumerate(QUARTILES))
        )
    )
    return (
        join_lookup(
            valid_values, quartiles.withColumns(fences("q1", "q3", whis)), key_col
        )
        .groupBy(key_col)
        .agg(
            count("*").alias("n_amounts"),
            *(F.max(name).alias(name) for name in QUARTILES),
            count_if(~within_fences("_amount")).alias("n_outliers"),
        )
    )


def approx_distinct_buyers(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Return ``n_rows`` and estimated ``n_buyers`` per shop, plus a total with a null ``shop_id``.

    The standard error is about ``1.04 / sqrt(2 ** precision)``. The total merges the shops'
    HyperLogLog sketches, so the orders are scanned once.
    """
    shop_sketches = (
        orders.filter("shop_id IS NOT NULL")
        .groupBy("shop_id")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("user_id", precision).alias("buyers"),
        )
    )
    grand_total = shop_sketches.agg(
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        hll_union_agg("buyers").alias("buyers"),
    )
    return shop_sketches.unionByName(grand_total, allowMissingColumns=True).select(
        "shop_id", "n_rows", hll_sketch_estimate("buyers").alias("n_buyers")
    )


def approx_heavy_buyers(
    orders: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find buyers who placed more than ``min_share`` of the ``n_total`` orders that have a buyer.

    Uses a frequent-items sketch in a single scan. There are no false negatives, no buyer below
    ``min_share - error`` is reported, and ``n_orders`` is off by at most ``error`` times the total.
    """
    if not 0 < error < min_share:
        raise ValueError(f"error must be above 0 and below share: {error}, {min_share}")
    # The sketch overcounts by at most 3.5 / n_tracked of the total, and never undercounts.
    n_tracked = math.ceil(8 / error)
    n_candidates = math.ceil(1 / (min_share - error))
    top_k_expr = (
        f"approx_top_k(user_id, {n_candidates}, {max(n_tracked, n_candidates)})"
    )
    return (
        orders.filter("user_id IS NOT NULL")
        .selectExpr(f"{top_k_expr} AS commonest", "count(*) AS n_total")
        .selectExpr("inline(commonest) AS (user_id, n_orders)", "n_total")
        .filter(col("n_orders") >= col("n_total") * (min_share - error / 2))
    )
