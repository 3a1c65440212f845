"""Reports on delivered order CSV files, whose raw lines are archived in ``order_csv_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.jobs.orders import AMOUNT_COLUMN, analyse_order_value, load_orders
from tablelens.operators import csv_quality
from tablelens.plans.staging import scratch_path
from tablelens.queries.defaults import KNOWN_OUTLIER_KEYS, SUSPECT_SHOPS
from tablelens.sources.landing import land_csv_files
from tablelens.sources.tables import SCHEMAS, load_table

_ORDER = SCHEMAS["shop_orders"]


def _prepare_landing_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = scratch_path(spark, "landing")
    land_csv_files(
        load_table(spark, data_dir, "order_csv_lines"), landing_dir, _ORDER.names
    )
    return landing_dir


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a typed orders table, excluding malformed lines."""
    return load_orders(
        spark, _prepare_landing_folder(spark, data_dir), scratch_path(spark, "loaded")
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by load outcome, with a control total of the order amounts."""
    lines = load_table(spark, data_dir, "order_csv_lines")
    return csv_quality.csv_load_audit(lines, _ORDER, AMOUNT_COLUMN)


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values."""
    lines = load_table(spark, data_dir, "order_csv_lines")
    return csv_quality.csv_column_types(lines, _ORDER.names)


def order_value_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end order value analysis, from CSV ingestion to cleaned order statistics."""
    landing_dir = _prepare_landing_folder(spark, data_dir)
    output_dir = scratch_path(spark, "analysis")
    return analyse_order_value(
        spark, landing_dir, output_dir, KNOWN_OUTLIER_KEYS, SUSPECT_SHOPS
    )
