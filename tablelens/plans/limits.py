"""Size thresholds for choosing between a cheap plan and a more distributed one.

The chosen plan never affects the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tablelens.plans.staging import StagedTable

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

TASK_ROWS_SETTING = "spark.tablelens.maxRowsPerTask"
DEFAULT_TASK_ROWS = 250_000

BROADCAST_BYTES_SETTING = "spark.tablelens.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 2**20


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task may process before the key is split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its input files.

    The estimate ignores rows added by ``explode``, so stage exploded DataFrames first.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return estimate_size_bytes(df) <= int(threshold)


def find_oversized_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the keys of groups that exceed the per-task row limit."""
    group_sizes = df.groupBy(*group_cols).agg(count("*").alias("_size"))
    return group_sizes.filter(col("_size") > task_rows(df.sparkSession)).drop("_size")


def groups_fit_tasks(table: StagedTable, group_cols: Sequence[str]) -> bool:
    """Return whether every group in ``table`` is within the per-task row limit."""
    if table.n_rows <= task_rows(table.rows.sparkSession):
        return True
    return bool(group_cols) and find_oversized_groups(table.rows, group_cols).isEmpty()
