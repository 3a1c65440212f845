"""Reports that backfill a streaming job from an archived table and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators.runs import STATUS_COLUMNS
from tablelens.plans.staging import scratch_path
from tablelens.queries.defaults import KNOWN_OUTLIER_KEYS, PERIOD_ORIGIN
from tablelens.queries.workspace import (
    METADATA,
    load_catalog_and_history,
    load_graph_inputs,
)
from tablelens.sources.tables import SCHEMAS, load_table
from tablelens.streaming.backfill import backfill, backfill_csv
from tablelens.streaming.base import StreamJob
from tablelens.streaming.files import FileArrivals, ReadinessOnArrival
from tablelens.streaming.orders import OrderIngest, OutlierAlerts, ShopOrderValue
from tablelens.streaming.runs import RunRecorder, ScriptRelease


def _backfill_from_table(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    return backfill(
        job, load_table(job.spark, data_dir, table), scratch_path(job.spark, "inbox")
    )


def _backfill_from_order_files(job: StreamJob, data_dir: str) -> DataFrame:
    csv_lines = load_table(job.spark, data_dir, "order_csv_lines")
    return backfill_csv(
        job, csv_lines, SCHEMAS["shop_orders"], scratch_path(job.spark, "inbox")
    )


def file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated files from the stream of listings."""
    job = FileArrivals(spark, scratch_path(spark, "arrivals"))
    return _backfill_from_table(job, data_dir, "folder_listings")


def readiness_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readiness of each pending script after streaming all listings."""
    metadata, history = load_catalog_and_history(spark, data_dir)
    job = ReadinessOnArrival(metadata, history, scratch_path(spark, "readiness"))
    return _backfill_from_table(job, data_dir, "folder_listings")


def stream_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each script's latest status and report counts after streaming all run reports."""
    job = RunRecorder(
        load_table(spark, data_dir, METADATA), scratch_path(spark, "recorder")
    )
    statuses = _backfill_from_table(job, data_dir, "run_reports")
    return statuses.select("script_id", *STATUS_COLUMNS, "n_recorded", "n_failed")


def stream_script_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scripts unblocked by the stream of run reports, with their release times."""
    job = ScriptRelease(
        *load_graph_inputs(spark, data_dir), scratch_path(spark, "releases")
    )
    return _backfill_from_table(job, data_dir, "run_reports")


def stream_shop_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive and cleaned average order value by shop and 30-day period from streamed orders."""
    job = ShopOrderValue(
        spark, scratch_path(spark, "order-value"), KNOWN_OUTLIER_KEYS, PERIOD_ORIGIN
    )
    return _backfill_from_table(job, data_dir, "shop_orders")


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files as a stream and return the deduplicated orders."""
    return _backfill_from_order_files(
        OrderIngest(spark, scratch_path(spark, "ingest")), data_dir
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming orders outside the IQR fences of their shop's historical orders."""
    job = OutlierAlerts(
        load_table(spark, data_dir, "shop_orders"), scratch_path(spark, "alerts")
    )
    return _backfill_from_order_files(job, data_dir)
