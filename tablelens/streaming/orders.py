"""Streaming jobs on shop orders. None uses a watermark, so late orders are never dropped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tablelens.functions.values import (
    IQR_MULTIPLIER,
    finite_or_null,
    naive_average,
    period_start,
    within_fences,
)
from tablelens.operators.order_value import PERIOD_DAYS
from tablelens.operators.outliers import group_fences
from tablelens.operators.relational import Exclusions, flag_excluded
from tablelens.plans.concurrency import run_concurrently
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import force_evaluation
from tablelens.sources.csv_files import (
    stage_parsed_lines,
    rejected_lines,
    select_valid_rows,
)
from tablelens.sources.incremental import AppendOnlyTable, UpsertTable, partition_by_day
from tablelens.sources.tables import SCHEMAS
from tablelens.sources.versions import VersionedFolder
from tablelens.streaming.base import StreamJob, for_each_batch

_ORDER_SCHEMA = SCHEMAS["shop_orders"]


class OrderIngest(StreamJob):
    """Ingests a ``csv_stream`` of orders into a table, deduplicating on all columns.

    Duplicates can arrive weeks apart. Deduplicating each micro-batch against the target table
    avoids keeping a second copy of all orders in streaming state and makes replays idempotent. The
    table is partitioned by day of ``created_at``, and a micro-batch reads only matching partitions.
    """

    def __init__(self, spark: SparkSession, state_folder: str) -> None:
        super().__init__(spark, state_folder)
        self.orders = AppendOnlyTable(
            spark,
            f"{state_folder}/orders",
            _ORDER_SCHEMA,
            _ORDER_SCHEMA.names,
            partition_by_day("created_at"),
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{state_folder}/rejected_lines",
            "batch_id bigint, file_name string, line_text string, n_lines bigint",
            keys=["batch_id", "file_name", "line_text"],
            partition=col("batch_id"),
        )

    def read(self) -> DataFrame:
        """Return the ingested orders."""
        return self.orders.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream, self._load)

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = stage_parsed_lines(batch_df)
        orders = select_valid_rows(parsed).drop("file_name").distinct()
        rejected = (
            rejected_lines(parsed)
            .groupBy("file_name", "line_text")
            .agg(
                lit(batch_id).cast("bigint").alias("batch_id"),
                count("*").alias("n_lines"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.orders.append_new(orders),
            lambda: self.quarantine.append_new(rejected),
        )


class ShopOrderValue(StreamJob):
    """Incrementally updates the naive and cleaned average order value per shop and period.

    Streaming state holds a few sums per shop and period. Micro-batches upsert only changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        exclusions: Exclusions,
        origin: date,
        days: int = PERIOD_DAYS,
    ) -> None:
        super().__init__(spark, state_folder)
        self.exclusions = exclusions
        self.period = period_start("created_at", origin, days).alias("period_start")
        self.figures = UpsertTable(
            spark,
            f"{state_folder}/order_value",
            "shop_id bigint, period_start timestamp_ntz,"
            " n_rows bigint, naive_aov double, cleaned_mean double",
            keys=["shop_id", "period_start"],
        )

    def read(self) -> DataFrame:
        """Return ``n_rows``, ``naive_aov`` and the mean after exclusions, per shop and period."""
        return self.figures.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_orders = stream.filter("shop_id IS NOT NULL AND created_at IS NOT NULL")
        metrics = (
            flag_excluded(valid_orders, self.exclusions)
            .groupBy("shop_id", self.period)
            .agg(
                count("*").alias("n_rows"),
                naive_average("order_amount").alias("naive_aov"),
                avg(when(~col("is_excluded"), finite_or_null("order_amount"))).alias(
                    "cleaned_mean"
                ),
            )
        )
        return for_each_batch(metrics, self._store).outputMode("update")

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if not self.figures.upsert(batch_id, lambda: updates):
            # Spark commits streaming state only when a batch is evaluated, even on a replay.
            force_evaluation(updates)


class OutlierAlerts(StreamJob):
    """Flags orders in a ``csv_stream`` that fall outside their shop's historical IQR fences.

    The fences are computed and persisted on first start, so restarts use the same thresholds.
    """

    def __init__(
        self, past_orders: DataFrame, state_folder: str, whis: float = IQR_MULTIPLIER
    ) -> None:
        super().__init__(past_orders.sparkSession, state_folder)
        self.past_orders = past_orders
        self.whis = whis
        self.alerts_path = f"{state_folder}/alerts"

    def read(self) -> DataFrame:
        """Return the flagged orders with their shop's ``lower_fence`` and ``upper_fence``."""
        schema = f"{_ORDER_SCHEMA.toDDL()}, lower_fence double, upper_fence double"
        return self.spark.read.schema(schema).parquet(self.alerts_path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        baseline = VersionedFolder(self.spark, f"{self.state_folder}/baseline")
        fences = baseline.publish_once(
            "fences",
            lambda: group_fences(
                self.past_orders, "order_amount", ["shop_id"], self.whis
            ),
        )
        alerts = (
            join_lookup(
                select_valid_rows(stream),
                fences,
                "shop_id",
                typical_rows=self.past_orders,
            )
            .filter(~within_fences("order_amount"))
            .select(*_ORDER_SCHEMA.names, "lower_fence", "upper_fence")
        )
        return alerts.writeStream.format("parquet").option("path", self.alerts_path)
