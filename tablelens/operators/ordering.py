"""Sorting, row numbering, top-k and running totals that avoid single-partition bottlenecks."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tablelens.plans.limits import groups_fit_tasks, task_rows
from tablelens.plans.staging import StagedTable, materialize


def sort_order(
    sort_col: str, ascending: bool, tie_breakers: Sequence[str]
) -> list[Column]:
    """Build sort expressions for ``sort_col``, then ``tie_breakers`` ascending, all nulls last."""
    primary = asc_nulls_last(sort_col) if ascending else desc_nulls_last(sort_col)
    return [
        primary,
        *(asc_nulls_last(column) for column in tie_breakers if column != sort_col),
    ]


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order, numbered in ``row_no``."""
    sort_exprs = sort_order(order_by[0], True, order_by)
    row_no = row_number().over(Window.orderBy(*sort_exprs)).alias("row_no")
    return df.orderBy(*sort_exprs).limit(n).select(row_no, *df.columns)


def sort_rows(df: DataFrame, sort_col: str, ascending: bool = True) -> DataFrame:
    """Add a global, one-based ``row_no`` ordered by ``sort_col``; the other columns break ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only each
    partition's size and first id are collected, to compute its offset. Materializing pins the
    partition boundaries, which Spark picks by sampling.
    """
    sort_exprs = sort_order(sort_col, ascending, df.columns)
    partitioned_df = materialize(
        # Use the source partition id as the last range key so duplicate rows do not cause skew.
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*sort_exprs, "_source")
        .sortWithinPartitions(*sort_exprs)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_counter"),
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_counter"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_no = 1
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = next_row_no - first_id
        next_row_no += n_rows
    row_no = col("_counter") + get(lit(offsets), "_range")
    return partitioned_df.select(row_no.alias("row_no"), *df.columns)


def top_orders(
    df: DataFrame,
    key_col: str,
    keys: Collection[object] | None,
    value_col: str,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` rows by ``value_col`` for each of ``keys``, or for every key if None.

    The other columns break ties. Spark applies the limit before the shuffle as well, so a task
    receives at most ``k`` rows per key from each input partition.
    """
    filtered_df = df if keys is None else df.filter(col(key_col).isin(*keys))
    window = Window.partitionBy(key_col).orderBy(
        *sort_order(value_col, False, df.columns)
    )
    ranked_df = filtered_df.select(
        row_number().over(window).alias("row_no"), *df.columns
    )
    return ranked_df.filter(col("row_no") <= k)


def top_group(
    totals: DataFrame,
    measure_col: str,
    name_col: str,
    with_ties: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top row by ``measure_col``, overall or ``within`` each group; nulls rank last.

    Ties go to the lowest ``name_col``, unless ``with_ties`` is set to keep all tied rows. Each
    input partition is reduced to its top-ranked rows before the shuffle.
    """
    sort_exprs = sort_order(measure_col, False, [] if with_ties else [name_col])
    rank = F.rank() if with_ties else row_number()
    ranked_df = totals.withColumn(
        "_rank", rank.over(Window.partitionBy(*within).orderBy(*sort_exprs))
    )
    return ranked_df.filter("_rank = 1").drop("_rank")


def running_totals(
    table: StagedTable, by: Sequence[str], sort_col: str, **measures: Column
) -> DataFrame:
    """Add an inclusive running total ``<name>_upto`` and group total ``<name>_total`` per measure.

    ``measures`` and group keys must not be null, and ``sort_col`` must be unique within a group.
    If any group is too large for one task, the table is split into task-sized ranges that are
    summed separately and offset by the totals of the preceding ranges.
    """
    if groups_fit_tasks(table, by):
        return table.rows.withColumns(_window_sums(by, sort_col, measures))

    range_id_sql = (
        f"monotonically_increasing_id() div {task_rows(table.rows.sparkSession)}"
    )
    sorted_df = table.rows.repartitionByRange(*by, sort_col).sortWithinPartitions(
        *by, sort_col
    )
    partitioned_df = materialize(sorted_df.withColumn("_range", expr(range_id_sql)))
    range_keys = [*by, "_range"]
    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(measure).alias(f"_{name}") for name, measure in measures.items()))
        .withColumns(
            _window_sums(by, "_range", {name: col(f"_{name}") for name in measures})
        )
        .select(
            *range_keys,
            *(expr(f"{name}_upto - _{name} AS _{name}_earlier") for name in measures),
            *(f"{name}_total" for name in measures),
        )
    )
    local_sums = _window_sums(range_keys, sort_col, measures)
    running_sums = {
        f"{name}_upto": col(f"_{name}_earlier") + local_sums[f"{name}_upto"]
        for name in measures
    }
    joined_df = partitioned_df.join(offsets.hint("shuffle_hash"), range_keys)
    return joined_df.withColumns(running_sums).select(*table.rows.columns, *local_sums)


def _window_sums(
    by: Sequence[str], sort_col: str, measures: dict[str, Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(sort_col)
    frames = {
        "upto": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{name}_{suffix}": F.sum(measure).over(frame)
        for name, measure in measures.items()
        for suffix, frame in frames.items()
    }
