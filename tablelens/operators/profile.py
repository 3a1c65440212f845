"""Table profiling: column metadata, distinct counts and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when
from pyspark.sql.types import NumericType

from tablelens.functions.names import named
from tablelens.operators.relational import (
    ALL,
    CLEANED,
    Exclusions,
    flag_excluded,
    nan_to_null,
)
from tablelens.operators.summaries import summarize

_SUMMARY_ARROW_FIELDS = {
    "population": pa.string(),
    "column_name": pa.string(),
    "n_values": pa.int64(),
    **{
        f"{stat}_value": pa.float64()
        for stat in "mean std min q1 median q3 max".split()
    },
}


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of numeric columns not in ``exclude``, including ID columns."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, total row count and non-missing count."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            expr("count(*) AS n_rows"),
            count(named(name)).alias("n_present"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return (
        nan_to_null(df)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def count_distinct(df: DataFrame, *columns: str) -> DataFrame:
    """Return exact distinct counts for ``columns`` (default: all), ignoring nulls and NaNs."""
    names = list(columns or df.columns)
    counts = nan_to_null(df).agg(
        *(F.count_distinct(named(name)).alias(name) for name in names)
    )
    return counts.unpivot([], list(map(named, names)), "column_name", "n_distinct")


def describe_table(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles.

    Returns one row per numeric column. Missing values are ignored independently in each column.
    """
    return _compute_summary_stats(df, {ALL: lit(True)}).drop("population")


def describe_populations(df: DataFrame, exclusions: Exclusions) -> DataFrame:
    """Compute ``describe_table`` statistics per ``population``: before and after ``exclusions``."""
    populations = {ALL: lit(True), CLEANED: ~col("is_excluded")}
    return _compute_summary_stats(flag_excluded(df, exclusions), populations)


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Compute ``describe_table`` statistics for a single column."""
    return describe_table(df.select(named(column)))


def _compute_summary_stats(
    df: DataFrame, populations: Mapping[str, Column]
) -> DataFrame:
    keys = list(product(populations, numeric_columns(df)))
    summaries = summarize(
        df, [when(populations[population], named(name)) for population, name in keys]
    )
    records = [(*key, *summary) for key, summary in zip(keys, summaries)]
    return df.sparkSession.createDataFrame(
        pa.table(pa.array(records, pa.struct(_SUMMARY_ARROW_FIELDS)))
    )
