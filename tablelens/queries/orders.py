"""Reports on the loaded shop orders: profiling, order value, outliers and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.jobs.orders import AMOUNT_COLUMN, auto_clean_orders, clean_orders
from tablelens.models import anomalies, segments
from tablelens.operators import (
    order_value,
    ordering,
    outliers,
    profile,
    relational,
    sketches,
    trimming,
)
from tablelens.plans.staging import scratch_path
from tablelens.queries.defaults import (
    BULK_BUYER_SHOP,
    KNOWN_OUTLIER_KEYS,
    OVERPRICED_SHOP,
    PERIOD_ORIGIN,
    SUSPECT_SHOPS,
)
from tablelens.sources.tables import load_table, table_path


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.nan_to_null(load_table(spark, data_dir, "shop_orders"))


def _load_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.exclude_keys(_load_orders(spark, data_dir), KNOWN_OUTLIER_KEYS)


def _load_order_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.with_populations(
        _load_orders(spark, data_dir), KNOWN_OUTLIER_KEYS
    )


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each order column."""
    return profile.table_info(spark.read.parquet(table_path(data_dir, "shop_orders")))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each numeric order column, with and without known outliers."""
    return profile.describe_populations(
        _load_orders(spark, data_dir), KNOWN_OUTLIER_KEYS
    )


def describe_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the order amounts."""
    return profile.describe_column(_load_orders(spark, data_dir), AMOUNT_COLUMN)


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders, shops, buyers, amounts and timestamps."""
    return profile.count_distinct(_load_orders(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate order rows that deduplication would remove."""
    return relational.duplicate_rows(_load_orders(spark, data_dir))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's ID, ``shop`` and ``amount``."""
    return relational.project(
        _load_orders(spark, data_dir), "order_id", shop="shop_id", amount=AMOUNT_COLUMN
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders for the overpriced shop."""
    return relational.filter_rows(
        _load_orders(spark, data_dir), f"shop_id = {OVERPRICED_SHOP}"
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five orders, sorted by all columns for a deterministic preview."""
    orders = _load_orders(spark, data_dir)
    return ordering.head_rows(orders, orders.columns)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all orders by descending amount."""
    return ordering.sort_rows(
        _load_orders(spark, data_dir), AMOUNT_COLUMN, ascending=False
    )


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 orders by amount for each suspect shop."""
    return ordering.top_orders(
        _load_orders(spark, data_dir), "shop_id", SUSPECT_SHOPS, AMOUNT_COLUMN
    )


def exclude_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the orders table, excluding the bulk buyer and the overpriced shop."""
    return clean_orders(
        _load_orders(spark, data_dir),
        scratch_path(spark, "cleaned"),
        KNOWN_OUTLIER_KEYS,
    )


def naive_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue divided by order count, an average that is sensitive to outliers."""
    return order_value.naive_aov(_load_orders(spark, data_dir), AMOUNT_COLUMN)


def mean_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean order amount, excluding known outliers."""
    return order_value.mean_value(_load_cleaned_orders(spark, data_dir), AMOUNT_COLUMN)


def median_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median order amount, excluding known outliers."""
    return order_value.median_value(
        _load_cleaned_orders(spark, data_dir), AMOUNT_COLUMN
    )


def robust_aov_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive average, mean and median order value, with and without known outliers."""
    return order_value.robust_aov_report(
        _load_orders(spark, data_dir), AMOUNT_COLUMN, KNOWN_OUTLIER_KEYS
    ).select(
        "population", "n_rows", "n_amounts", "naive_aov", "mean_amount", "median_amount"
    )


def aov_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean order value per shop."""
    return order_value.aov_by_group(
        _load_orders(spark, data_dir), "shop_id", AMOUNT_COLUMN
    )


def aov_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive average order value per 30-day period."""
    return order_value.aov_by_period(
        _load_orders(spark, data_dir), "created_at", AMOUNT_COLUMN, PERIOD_ORIGIN
    )


def rolling_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive average order value per shop and day over a trailing 30-day window."""
    return order_value.rolling_aov(
        _load_orders(spark, data_dir), "shop_id", "created_at", AMOUNT_COLUMN
    )


def spend_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per buyer in the shop that has a bulk buyer."""
    shop_filter = f"shop_id = {BULK_BUYER_SHOP}"
    return order_value.spend_by_member(
        _load_orders(spark, data_dir), shop_filter, "user_id", AMOUNT_COLUMN
    )


def dominant_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's top buyer by spend and its mean order value excluding that buyer."""
    return order_value.top_buyer_per_shop(_load_orders(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for order amounts, with and without known outliers."""
    return outliers.box_stats(
        _load_order_populations(spark, data_dir), AMOUNT_COLUMN, ["population"]
    )


def box_stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for order amounts per shop."""
    return outliers.box_stats_by_group(
        _load_orders(spark, data_dir), "shop_id", AMOUNT_COLUMN
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount is outside their shop's IQR fences."""
    outlier_orders = outliers.outlier_rows(
        _load_orders(spark, data_dir), AMOUNT_COLUMN, ["shop_id"]
    )
    return outlier_orders.drop("lower_fence", "upper_fence")


def outlier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shops whose mean order value is a high outlier among all shops."""
    return outliers.outlier_groups(
        _load_orders(spark, data_dir), "shop_id", AMOUNT_COLUMN
    )


def outlier_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each outlier shop to either shop-wide high prices or individual buyers."""
    return outliers.attribute_outliers(
        _load_orders(spark, data_dir), "shop_id", "user_id", AMOUNT_COLUMN
    )


def auto_clean_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value with and without automatically detected outlier shops and buyers."""
    return auto_clean_orders(
        _load_orders(spark, data_dir), scratch_path(spark, "auto-cleaned")
    )


def shop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's naive average order value, median, and mean excluding outliers."""
    return outliers.group_scorecard(
        _load_orders(spark, data_dir), "shop_id", AMOUNT_COLUMN
    )


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's mean order value after iteratively trimming outliers until none remain."""
    return trimming.iterative_outlier_trim(
        _load_orders(spark, data_dir), "shop_id", AMOUNT_COLUMN
    )


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric order columns in a single scan, using approximate quantiles."""
    return sketches.approx_describe(_load_orders(spark, data_dir))


def approx_shop_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and the resulting outlier count per shop."""
    return sketches.approx_quartiles(
        _load_orders(spark, data_dir), "shop_id", AMOUNT_COLUMN
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct buyer count per shop and across all shops."""
    return sketches.approx_distinct_buyers(_load_orders(spark, data_dir))


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: buyers who place more than 0.2% of all orders."""
    return sketches.approx_heavy_buyers(_load_orders(spark, data_dir))


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops into three segments by mean and median order value."""
    return segments.shop_segments(_load_orders(spark, data_dir))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score relative to its shop, buyer and market baselines."""
    return anomalies.order_anomaly_scores(_load_orders(spark, data_dir))
