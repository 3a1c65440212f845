"""Projection, filtering, key exclusion and duplicate detection."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, nanvl, when
from pyspark.sql.types import DoubleType, FloatType

from tablelens.functions.names import named
from tablelens.functions.values import as_column
from tablelens.plans.joins import join_lookup
from tablelens.plans.limits import get_shuffle_partitions, task_rows

# Maps a column to its excluded IDs: a small collection, or a DataFrame of any size with that column.
Exclusions = Mapping[str, Collection[object] | DataFrame]

ALL = "all"
CLEANED = "cleaned"
REMOVED = "removed"


def project(df: DataFrame, *columns: str, **aliases: Column | str) -> DataFrame:
    """Select ``columns``, followed by each expression in ``aliases`` under its keyword name."""
    return df.select(
        *columns, *(as_column(expr).alias(name) for name, expr in aliases.items())
    )


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Return the rows matching a column expression or SQL predicate."""
    return df.filter(predicate)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            field.name: nanvl(named(field.name), lit(None).cast(field.dataType))
            for field in df.schema
            if isinstance(field.dataType, (DoubleType, FloatType))
        }
    )


def flag_excluded(df: DataFrame, exclusions: Exclusions) -> DataFrame:
    """Add ``is_excluded``, true if any column matches its excluded IDs. Nulls never match."""
    flagged, is_excluded = df, lit(False)
    for column, ids in exclusions.items():
        if isinstance(ids, DataFrame):
            flag_col = f"_excluded_{column}"
            excluded_ids = (
                ids.select(named(column)).distinct().withColumn(flag_col, lit(True))
            )
            flagged = join_lookup(flagged, excluded_ids, column, "left")
            is_match = named(flag_col)
        else:
            is_match = named(column).isin(*ids)
        is_excluded = is_excluded | coalesce(is_match, lit(False))
    return flagged.select(*map(named, df.columns), is_excluded.alias("is_excluded"))


def exclude_keys(df: DataFrame, exclusions: Exclusions) -> DataFrame:
    """Drop rows with an excluded ID. Unlike a ``!=`` filter, this keeps rows with a null ID."""
    filtered = df
    for column, ids in exclusions.items():
        key = named(column)
        if isinstance(ids, DataFrame):
            filtered = join_lookup(
                filtered, ids.select(key).distinct(), column, "left_anti", df
            )
        else:
            filtered = filtered.filter(
                key.isNull() | ~key.isin([x for x in ids if x is not None])
            )
    return filtered.select(*map(named, df.columns))


def with_populations(
    df: DataFrame, exclusions: Exclusions, populations: Sequence[str] = (ALL, CLEANED)
) -> DataFrame:
    """Emit each row once per requested ``population`` it belongs to: all, cleaned or removed.

    Group by that column to compare metrics before and after cleaning in a single scan.
    """
    subset_label = when(col("is_excluded"), REMOVED).otherwise(CLEANED)
    return (
        flag_excluded(df, exclusions)
        .select(
            *map(named, df.columns),
            explode(array(lit(ALL), subset_label)).alias("population"),
        )
        .filter(col("population").isin(*populations))
    )


def with_empty_groups(
    report: DataFrame, count_cols: Sequence[str], **dimensions: Sequence[str]
) -> DataFrame:
    """Reindex ``report`` to every combination of ``dimensions``, zero-filling ``count_cols``."""
    all_groups = report.sparkSession.range(1, numPartitions=1)
    for column, values in dimensions.items():
        all_groups = all_groups.withColumn(column, explode(lit(list(values))))
    return (
        all_groups.drop("id")
        .join(report, list(dimensions), "left")
        .fillna(0, list(count_cols))
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return n - 1 duplicates for each group of n identical rows. Nulls and NaNs compare equal.

    Duplicates are counted before the shuffle and expanded again in chunks, so even a row with
    billions of duplicates causes no task skew.
    """
    chunk_size = task_rows(df.sparkSession)
    return (
        nan_to_null(df)
        .groupBy(*map(named, df.columns))
        .agg(F.expr("count(*) - 1 AS _surplus"))
        .filter("_surplus > 0")
        .withColumn(
            "_done", F.expr(f"explode(sequence(0, _surplus - 1, {chunk_size}))")
        )
        # Chunks are tiny until exploded; an explicit partition count stops AQE from coalescing them.
        .repartition(
            get_shuffle_partitions(df.sparkSession), *map(named, df.columns), "_done"
        )
        .withColumn(
            "_copy",
            F.expr(f"explode(sequence(1, least({chunk_size}, _surplus - _done)))"),
        )
        .select(*map(named, df.columns))
    )
