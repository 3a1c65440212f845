"""Naive and outlier-robust measures of average order value (AOV).

Null, NaN and infinite amounts are treated as missing. A naive AOV divides the total by the row
count; a mean divides it by the count of non-missing amounts. Rows with a null group key are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, expr, isnotnull, unix_date

from tablelens.functions.values import (
    finite_or_null,
    naive_average,
    period_start,
    total,
)
from tablelens.operators.distribution import Distribution
from tablelens.operators.relational import (
    ALL,
    CLEANED,
    Exclusions,
    project,
    with_empty_groups,
    with_populations,
)
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import materialize

PERIOD_DAYS = 30


def naive_aov(df: DataFrame, value_col: str) -> DataFrame:
    """Return a single row with ``n_rows`` and ``naive_aov``."""
    return df.agg(
        count("*").alias("n_rows"), naive_average(value_col).alias("naive_aov")
    )


def mean_value(df: DataFrame, value_col: str) -> DataFrame:
    """Return a single row with ``n_amounts`` and ``mean_amount``."""
    return df.agg(*_count_and_mean(value_col))


def median_value(df: DataFrame, value_col: str) -> DataFrame:
    """Return a single row with ``n_amounts`` and the exact ``median_amount``."""
    median = Distribution.of(df, value_col).quantiles(median_amount=0.5)
    return median.withColumnRenamed("n_values", "n_amounts")


def aov_by_group(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return ``n_amounts`` and ``mean_amount`` grouped by ``key_col``."""
    return (
        df.filter(isnotnull(key_col)).groupBy(key_col).agg(*_count_and_mean(value_col))
    )


def _count_and_mean(value_col: str) -> tuple[Column, Column]:
    amount = finite_or_null(value_col)
    return count(amount).alias("n_amounts"), avg(amount).alias("mean_amount")


def aov_by_period(
    df: DataFrame, time_col: str, value_col: str, start: date, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute the naive AOV over tumbling windows of ``days`` days, aligned to ``start``."""
    return (
        df.filter(isnotnull(time_col))
        .withColumn("period_start", period_start(time_col, start, days))
        .groupBy("period_start")
        .agg(
            date_add("period_start", days).cast("timestamp_ntz").alias("period_end"),
            count("*").alias("n_rows"),
            total(value_col).alias("amount_sum"),
            naive_average(value_col).alias("naive_aov"),
        )
    )


def rolling_aov(
    df: DataFrame, key_col: str, time_col: str, value_col: str, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute the naive AOV per key and order date over the ``days`` days ending on that date.

    Orders are pre-aggregated by day, so the window processes one row per day even for hot keys.
    """
    trailing_window = (
        Window.partitionBy(key_col)
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    n_rows = F.sum("day_rows").over(trailing_window)
    return (
        df.filter(isnotnull(key_col) & isnotnull(time_col))
        .groupBy(key_col, col(time_col).cast("date").alias("order_date"))
        .agg(count("*").alias("day_rows"), total(value_col).alias("day_sum"))
        .select(
            key_col,
            "order_date",
            n_rows.alias("n_rows"),
            (F.sum("day_sum").over(trailing_window) / n_rows).alias("naive_aov"),
        )
    )


def spend_by_member(
    df: DataFrame,
    predicate: Column | str,
    member_col: str,
    value_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` and ``total_spend`` per member for the rows matching ``predicate``."""
    return (
        df.filter(predicate)
        .filter(isnotnull(member_col))
        .groupBy(*within, member_col)
        .agg(count("*").alias("n_rows"), total(value_col).alias("total_spend"))
    )


def top_buyer_per_shop(orders: DataFrame) -> DataFrame:
    """Return each shop's top buyer by spend, and its mean order value with and without them.

    Ties go to the lowest id. The mean without the buyer requires a second pass, because subtracting
    a very large spend from the shop's total would cause catastrophic cancellation.
    """
    valid_orders = orders.select(
        "shop_id", "user_id", finite_or_null("order_amount").alias("amount")
    ).filter("shop_id IS NOT NULL AND amount IS NOT NULL")
    top_buyers = materialize(
        valid_orders.filter("user_id IS NOT NULL")
        .groupBy("shop_id", "user_id")
        .agg(expr("sum(amount) AS spend"))
        .groupBy("shop_id")
        .agg(expr("min_by(user_id, struct(-spend, user_id)) AS leader"))
    )
    return (
        join_lookup(valid_orders, top_buyers, "shop_id")
        .groupBy("shop_id", "leader")
        .agg(
            expr("sum(amount) FILTER (WHERE user_id <=> leader) AS user_spend"),
            expr("sum(amount) AS shop_spend"),
            expr("avg(amount) AS mean_amount"),
            expr(
                "avg(amount) FILTER (WHERE NOT user_id <=> leader) AS mean_without_user"
            ),
        )
        .withColumnRenamed("leader", "user_id")
    )


def robust_aov_report(
    df: DataFrame,
    value_col: str,
    exclusions: Exclusions,
    populations: Sequence[str] = (ALL, CLEANED),
) -> DataFrame:
    """Summarize order value before and after applying ``exclusions``.

    Returns one row per population, including empty ones, with ``n_rows``, ``n_amounts``,
    ``naive_aov`` and the mean, standard deviation, min, max and exact quartiles of its amounts.
    """
    labelled_df = with_populations(df, exclusions, populations)
    report = project(
        Distribution.of(labelled_df, value_col, ["population"]).summary(),
        "population",
        "n_rows",
        n_amounts="n_values",
        naive_aov="naive_mean",
        mean_amount="mean",
        std_amount="std",
        min_amount="min",
        q1_amount="q1",
        median_amount="q2",
        q3_amount="q3",
        max_amount="max",
    )
    return with_empty_groups(report, ["n_rows", "n_amounts"], population=populations)
