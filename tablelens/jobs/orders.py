"""Jobs on shop orders. Each publishes its tables as a new version of its output folder."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablelens.operators.order_value import (
    aov_by_group,
    robust_aov_report,
    spend_by_member,
)
from tablelens.operators.ordering import top_orders
from tablelens.operators.outliers import INFLATION_FACTOR, box_stats, attribute_outliers
from tablelens.operators.profile import describe_populations, table_info
from tablelens.operators.relational import (
    ALL,
    CLEANED,
    REMOVED,
    Exclusions,
    duplicate_rows,
    exclude_keys,
    flag_excluded,
    nan_to_null,
    with_populations,
)
from tablelens.plans.staging import discarding_staged
from tablelens.sources.csv_files import (
    csv_scan,
    stage_parsed_lines,
    rejected_lines,
    select_valid_rows,
)
from tablelens.sources.tables import SCHEMAS
from tablelens.sources.versions import VersionedFolder

AMOUNT_COLUMN = "order_amount"


@discarding_staged()
def load_orders(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load order CSV files into ``orders``, quarantine ``rejected_lines``, and return the orders."""
    parsed = stage_parsed_lines(csv_scan(spark, input_folder, SCHEMAS["shop_orders"]))
    stored = VersionedFolder(spark, output_folder).publish(
        orders=select_valid_rows(parsed), rejected_lines=rejected_lines(parsed)
    )
    return stored["orders"]


def clean_orders(
    orders: DataFrame, output_folder: str, exclusions: Exclusions
) -> DataFrame:
    """Publish and return ``cleaned_orders``: the orders without the excluded buyers and shops."""
    cleaned = exclude_keys(nan_to_null(orders), exclusions)
    output = VersionedFolder(orders.sparkSession, output_folder)
    return output.publish(cleaned_orders=cleaned)["cleaned_orders"]


@discarding_staged()
def analyse_order_value(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    exclusions: Exclusions,
    suspect_shops: Collection[int] = (),
) -> DataFrame:
    """Analyse what inflates average order value (AOV) in order CSV files and report a robust AOV.

    Publishes ``rejected_lines``, ``column_profile``, ``duplicate_rows``, ``shop_means``, the
    ``numeric_profile`` and ``box_figures`` before and after cleaning, ``shop_box_figures``, the
    ``largest_orders`` and ``buyer_spend`` of the suspect shops, ``cleaned_orders`` and the
    ``report``, which it returns.
    """
    parsed = stage_parsed_lines(csv_scan(spark, input_folder, SCHEMAS["shop_orders"]))
    orders = select_valid_rows(parsed).drop("file_name")
    in_suspect_shop = col("shop_id").isin(*suspect_shops)
    stored = VersionedFolder(spark, output_folder).publish(
        report=lambda: _build_order_value_report(orders, exclusions),
        numeric_profile=lambda: describe_populations(orders, exclusions).coalesce(1),
        box_figures=lambda: box_stats(
            with_populations(orders, exclusions), AMOUNT_COLUMN, ["population"]
        ),
        shop_box_figures=lambda: box_stats(orders, AMOUNT_COLUMN, ["shop_id"]),
        rejected_lines=rejected_lines(parsed),
        column_profile=table_info(orders),
        duplicate_rows=duplicate_rows(orders),
        shop_means=aov_by_group(orders, "shop_id", AMOUNT_COLUMN),
        largest_orders=top_orders(orders, "shop_id", suspect_shops, AMOUNT_COLUMN),
        buyer_spend=spend_by_member(
            orders, in_suspect_shop, "user_id", AMOUNT_COLUMN, ["shop_id"]
        ),
        cleaned_orders=exclude_keys(orders, exclusions),
    )
    return stored["report"]


def _build_order_value_report(orders: DataFrame, exclusions: Exclusions) -> DataFrame:
    duplicate_counts = orders.groupBy(*orders.columns).agg(
        expr("count(*) - 1 AS n_surplus")
    )
    population_counts = (
        with_populations(duplicate_counts, exclusions)
        .groupBy("population")
        .agg(
            expr("sum(n_surplus) AS n_duplicates"),
            expr("count(DISTINCT shop_id) AS n_shops"),
        )
    )
    aov_stats = robust_aov_report(orders, AMOUNT_COLUMN, exclusions)
    leading_columns = ["population", "n_rows", "n_duplicates", "n_shops", "naive_aov"]
    return (
        aov_stats.join(population_counts, "population", "left")
        .fillna(0, ["n_duplicates", "n_shops"])
        .select(
            *leading_columns,
            *(name for name in aov_stats.columns if name not in leading_columns),
        )
    )


@discarding_staged()
def auto_clean_orders(
    orders: DataFrame, output_folder: str, factor: float = INFLATION_FACTOR
) -> DataFrame:
    """Automatically exclude the outlier shops and buyers identified by ``attribute_outliers``.

    A flagged buyer is removed from every shop. Publishes ``blamed``, ``cleaned_orders``,
    ``removed_orders`` and the ``report`` on all, cleaned and removed orders, which it returns.
    """
    with VersionedFolder(orders.sparkSession, output_folder).new_version() as version:
        attribution = attribute_outliers(
            orders, "shop_id", "user_id", AMOUNT_COLUMN, factor
        )
        outliers = version.write(blamed=attribution)["blamed"]
        exclusions = {
            "shop_id": outliers.filter("user_id IS NULL"),
            "user_id": outliers.filter("user_id IS NOT NULL"),
        }

        def build_report() -> DataFrame:
            aov_stats = robust_aov_report(
                orders, AMOUNT_COLUMN, exclusions, (ALL, CLEANED, REMOVED)
            )
            return aov_stats.select(
                "population", "n_rows", "mean_amount", "median_amount"
            )

        flagged = flag_excluded(orders, exclusions)
        stored = version.write(
            report=build_report,
            cleaned_orders=flagged.filter("NOT is_excluded").drop("is_excluded"),
            removed_orders=flagged.filter("is_excluded").drop("is_excluded"),
        )
    return stored["report"]
