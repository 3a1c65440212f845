"""CSV schema inference: column names come from file headers, and types from all values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    get,
    posexplode,
    size,
    when,
)

from tablelens.functions.csv_fields import INFERRED_PATTERNS, split_fields
from tablelens.functions.values import matches
from tablelens.plans.joins import join_lookup
from tablelens.plans.projection import with_column_no_pushdown
from tablelens.plans.staging import materialize

MAX_COLUMNS = 10_000

_RESERVED_COLUMNS = ("file_name", "line_text", "is_valid")


def parse_by_header(lines_df: DataFrame, missing: Sequence[str]) -> DataFrame:
    """Parse ``read_lines`` output into ``file_name``, ``line_text``, data columns and ``is_valid``.

    The data columns are the union of all headers, with nulls where a file lacks a column. Names
    that would be ambiguous to Spark get an underscore suffix. Each column is cast to the first of
    bigint, double, timestamp_ntz and string that fits all its values; all-null columns are strings.
    Empty lines are skipped. A line is valid if its field count matches its header, and only invalid
    lines keep their raw text.
    """
    header_names = split_fields(col("line_text")).alias("names")
    headers_df = materialize(
        lines_df.filter("is_header").select("file_path", header_names)
    )
    names = _collect_column_names(headers_df)
    positions = array(
        *(array_position("names", name).cast("int") - 1 for name in names)
    )
    layouts_df = headers_df.select(
        "file_path", positions.alias("places"), size("names").alias("width")
    )
    records_df = join_lookup(
        lines_df.filter("NOT is_header AND line_text <> ''"), layouts_df, "file_path"
    )

    is_valid = size("fields") == col("width")
    aliases = [f"c{i}" for i in range(len(names))]
    fields = [get("fields", col("places")[i]) for i in range(len(names))]
    raw_values = [when(is_valid & ~field.isin(*missing), field) for field in fields]
    raw_df = materialize(
        with_column_no_pushdown(
            records_df, "fields", split_fields(col("line_text"))
        ).select(
            "file_name",
            when(~is_valid, col("line_text")).alias("line_text"),
            is_valid.alias("is_valid"),
            *(value.alias(alias) for value, alias in zip(raw_values, aliases)),
        )
    )
    data_types = (
        raw_df.agg(*(_infer_narrowest_type(col(alias)) for alias in aliases)).first()
        if aliases
        else []
    )
    typed_columns = [
        col(alias).cast(data_type).alias(name)
        for alias, data_type, name in zip(
            aliases, data_types, _disambiguate_names(names)
        )
    ]
    return raw_df.select("file_name", "line_text", *typed_columns, "is_valid")


def _collect_column_names(headers_df: DataFrame) -> list[str]:
    """Return distinct column names in order of first occurrence, by file path and position."""
    columns = (
        headers_df.select(
            "file_path", "names", posexplode("names").alias("place", "name")
        )
        .groupBy("name")
        .agg(
            expr("min(struct(file_path, place)) AS first"),
            expr(
                "min(if(array_position(names, name) <= place, file_path, NULL)) AS twice_in"
            ),
        )
        .orderBy("first")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"The headers name more than {MAX_COLUMNS} columns")
    for column in columns:
        if column.twice_in:
            raise ValueError(
                f"The header of {column.twice_in} names {column.name!r} twice"
            )
    return [column.name for column in columns]


def _infer_narrowest_type(text: Column) -> Column:
    inferred_type = when(count(text) == 0, "string")
    for data_type, pattern in INFERRED_PATTERNS.items():
        cast_value = when(matches(text, pattern), text.try_cast(data_type))
        inferred_type = inferred_type.when(count(cast_value) == count(text), data_type)
    return inferred_type.otherwise("string")


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    used_names = {"", *_RESERVED_COLUMNS}
    unique_names = []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
