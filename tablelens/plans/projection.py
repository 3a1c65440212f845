"""Prevent an expensive expression from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, blocking predicate pushdown so filters reuse the result.

    The optimizer pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do that with the output of a single-element ``explode``.
    """
    return df.withColumn(name, explode(array(expr)))
