"""Anomaly scoring of orders to detect suspected fraud or data entry errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, expr, greatest, lit, ln

from tablelens.functions.values import finite_or_null
from tablelens.operators.distribution import NORMAL_IQR, QUARTILES, Distribution
from tablelens.operators.relational import nan_to_null
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import materialize

# Scores are robust z-scores. Orders at or above this threshold are flagged.
ANOMALY_THRESHOLD = 4.0

# Floor on the log-scale spread, so that a two-item order at a single-price shop is not flagged.
_MIN_SPREAD = 0.3
# Shrinkage: the global prior has the weight of this many of a shop's or buyer's own orders.
_SHOP_PRIOR_ORDERS = 10
_BUYER_PRIOR_ORDERS = 1


def order_anomaly_scores(
    orders: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute three anomaly scores for each order, all based on log amounts.

    ``order_score``: deviation of the amount from its shop's median, ``expected_amount``.
    ``buyer_score``: how far the buyer's orders exceed their shops' medians on average.
    ``shop_score``: how far the shop's median exceeds the median across shops.

    ``anomaly_score`` is the maximum of the three. ``reason`` is null below ``threshold``; otherwise
    it is the most likely cause: non_positive_amount, overpriced_shop, bulk_buyer or unusual_amount.
    Baselines use medians and quartiles, so they are robust to outliers. Orders with no shop use the
    global baseline; orders with no amount are scored on shop and buyer only.
    """
    log_orders = nan_to_null(orders).withColumn(
        "log_amount", ln(finite_or_null("order_amount"))
    )
    shop_stats = materialize(
        Distribution.of(log_orders, "log_amount", ["shop_id"])
        .quantiles(**QUARTILES)
        .selectExpr(
            "shop_id", "n_values", "q2 AS centre", f"(q3 - q1) / {NORMAL_IQR} AS spread"
        )
    )
    global_centre, between_shop_spread, prior_spread = _compute_global_priors(
        shop_stats
    )
    weight = col("n_values") / (col("n_values") + _SHOP_PRIOR_ORDERS)
    spread = coalesce(
        weight * col("spread") + (1 - weight) * prior_spread, lit(prior_spread)
    )
    centre = coalesce("centre", lit(global_centre))
    order_deviations = join_lookup(
        log_orders, shop_stats, "shop_id", "left"
    ).withColumns(
        {
            "expected_amount": exp(centre),
            "deviation": (col("log_amount") - centre)
            / greatest(spread, lit(_MIN_SPREAD)),
            "shop_score": greatest(
                (centre - global_centre) / between_shop_spread, lit(0.0)
            ),
        }
    )
    buyer_stats = materialize(
        order_deviations.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            expr(
                f"sum(deviation) / (count(deviation) + {_BUYER_PRIOR_ORDERS}) AS habit"
            )
        )
        .filter("habit > 0")
    )
    threshold_sql = f"{float(threshold)!r}D"
    reason_sql = f"""CASE WHEN order_amount <= 0 THEN 'non_positive_amount'
        WHEN shop_score >= {threshold_sql} THEN 'overpriced_shop'
        WHEN buyer_score >= {threshold_sql} THEN 'bulk_buyer'
        WHEN order_score >= {threshold_sql} THEN 'unusual_amount' END"""
    # Non-positive and infinite amounts have a null log amount and are always flagged.
    order_score_sql = (
        f"coalesce(abs(deviation), if(order_amount IS NULL, 0, {threshold_sql}))"
    )
    return (
        join_lookup(
            order_deviations, buyer_stats, "user_id", "left", typical_rows=orders
        )
        .selectExpr(
            *orders.columns,
            "expected_amount",
            f"{order_score_sql} AS order_score",
            "coalesce(habit, 0) AS buyer_score",
            "shop_score",
        )
        .withColumn(
            "anomaly_score", greatest("order_score", "buyer_score", "shop_score")
        )
        .withColumn("reason", expr(reason_sql))
    )


def _compute_global_priors(shop_stats: DataFrame) -> tuple[float, float, float]:
    """Return the median shop centre, the between-shop spread and the median within-shop spread."""
    metrics = shop_stats.unpivot([], ["centre", "spread"], "figure", "value").dropna()
    quartiles = Distribution.of(metrics, "value", ["figure"]).quantiles(**QUARTILES)
    by_metric = {row["figure"]: row for row in quartiles.collect()}
    if not by_metric:
        return 0.0, _MIN_SPREAD, _MIN_SPREAD
    between_shop_spread = (
        by_metric["centre"]["q3"] - by_metric["centre"]["q1"]
    ) / NORMAL_IQR
    return (
        by_metric["centre"]["q2"],
        max(between_shop_spread, _MIN_SPREAD),
        by_metric["spread"]["q2"],
    )
