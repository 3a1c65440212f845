"""Strict batch and streaming CSV readers that preserve malformed lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from tablelens.functions.csv_fields import (
    MISSING_TOKENS,
    build_line_pattern,
    split_fields,
)
from tablelens.functions.names import named
from tablelens.functions.values import matches
from tablelens.plans.projection import with_column_no_pushdown
from tablelens.plans.staging import materialize
from tablelens.sources.csv_headers import parse_by_header
from tablelens.sources.csv_lines import read_lines, stream_lines
from tablelens.sources.file_streams import FILES_PER_BATCH


def csv_scan(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse the CSV files in ``folder``.

    Returns one row per line, excluding each file's header (line 1) and zero-length lines. Split
    the result with ``select_valid_rows`` and ``rejected_lines``.

    With a ``schema``, fields are mapped by position as in ``parse_lines``, and the job fails if a
    header has the same names in a different order. Without one, see ``parse_by_header``. Large
    files are split across tasks. Raises ``UnreadableFilesError`` if Spark would skip a file
    because of its name.
    """
    lines_df = read_lines(spark, folder)
    if schema is None:
        return parse_by_header(lines_df, missing)
    return parse_lines(_filter_data_lines(lines_df, schema), schema, missing)


def csv_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    missing: Sequence[str] = MISSING_TOKENS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream CSV files, parsing them as ``csv_scan`` does and processing each file once.

    Unreadable files are only detected at call time. For a long-running stream, call
    ``check_readable`` periodically.
    """
    lines_df = stream_lines(spark, folder, files_per_batch)
    return parse_lines(_filter_data_lines(lines_df, schema), schema, missing)


def _filter_data_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    actual = split_fields(col("line_text"))
    expected = lit(schema.names)
    is_reordered = (actual != expected) & (sort_array(actual) == sort_array(expected))
    error_message = concat(lit("The columns are in another order in "), "file_name")
    is_record = when(
        col("is_header"), assert_true(~is_reordered, error_message).isNotNull()
    )
    return lines_df.filter(is_record.otherwise(col("line_text") != "")).select(
        "file_name", "line_text"
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Parse ``line_text``, adding the ``schema`` columns and an ``is_valid`` flag.

    A line is valid if it has one field per column and each field either parses as the column's
    type or is one of the ``missing`` tokens. Parsed values are undefined for invalid lines.
    """
    line = col("line_text")
    is_well_formed = matches(
        line, build_line_pattern([f.dataType.simpleString() for f in schema], missing)
    )
    typed_columns, cast_checks = [], []
    for index, field in enumerate(schema):
        text = get("_fields", index)
        is_missing = text.isin(*missing)
        typed_columns.append(
            when(~is_missing, text.try_cast(field.dataType)).alias(field.name)
        )
        cast_checks.append(named(field.name).isNotNull() | is_missing)
    return (
        with_column_no_pushdown(
            lines_df, "_fields", when(is_well_formed, split_fields(line))
        )
        .select(*lines_df.columns, "_fields", *typed_columns)
        .withColumn("is_valid", reduce(and_, cast_checks, isnotnull("_fields")))
        .drop("_fields")
    )


def stage_parsed_lines(parsed_df: DataFrame) -> DataFrame:
    """Materialize parsed lines for reuse, keeping the raw text only for rejected lines."""
    return materialize(
        parsed_df.withColumn("line_text", expr("if(is_valid, NULL, line_text)"))
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the file name and typed columns of each valid line."""
    return parsed_df.filter("is_valid").drop("line_text", "is_valid")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file name and raw text of each invalid line."""
    return parsed_df.filter("NOT is_valid").select("file_name", "line_text")
