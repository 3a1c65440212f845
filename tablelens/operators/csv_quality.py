"""Data quality checks for CSV files, as rows of ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StructType

from tablelens.functions.csv_fields import (
    MISSING_TOKENS,
    TYPE_PATTERNS,
    split_fields,
    cast_field,
)
from tablelens.plans.projection import with_column_no_pushdown
from tablelens.sources.csv_files import parse_lines


def csv_load_audit(lines: DataFrame, schema: StructType, amount_col: str) -> DataFrame:
    """Count each file's non-header lines by status and sum ``amount_col`` over the valid ones.

    ``n_lines`` is ``n_empty + n_valid + n_rejected``. ``n_incomplete`` counts the valid lines with
    at least one null field.
    """
    status_sql = """CASE WHEN line_no = 1 THEN NULL WHEN line_text = '' THEN 'empty'
        WHEN is_valid THEN 'valid' ELSE 'rejected' END"""
    is_valid = col("_fate") == "valid"
    is_incomplete = reduce(or_, map(isnull, schema.names))
    return (
        parse_lines(lines, schema)
        .withColumn("_fate", expr(status_sql))
        .groupBy("file_name")
        .agg(
            count("_fate").alias("n_lines"),
            expr("count_if(_fate = 'empty') AS n_empty"),
            count_if(is_valid).alias("n_valid"),
            expr("count_if(_fate = 'rejected') AS n_rejected"),
            count_if(is_valid & is_incomplete).alias("n_incomplete"),
            coalesce(F.sum(when(is_valid, col(amount_col))), lit(0.0)).alias(
                "amount_sum"
            ),
        )
    )


def csv_column_types(lines: DataFrame, column_names: list[str]) -> DataFrame:
    """Infer the narrowest type and count the non-missing values for each file and column.

    The header and lines with the wrong number of fields are ignored. A single nonconforming value
    widens the type, and a column without values defaults to string.
    """
    is_record = (col("line_no") != 1) & (size("fields") == len(column_names))
    empty_fields = array_repeat(lit(""), len(column_names))
    field = col("field")
    is_present = ~field.isin(*MISSING_TOKENS)
    castable_counts = {
        type_name.removesuffix("_ntz"): count(cast_field(field, type_name))
        for type_name in TYPE_PATTERNS
    }
    n_values = count_if(is_present)
    inferred_type = when(n_values == 0, "string")
    for type_name, n_castable in castable_counts.items():
        inferred_type = inferred_type.when(n_castable == n_values, type_name)
    return (
        with_column_no_pushdown(lines, "fields", split_fields(col("line_text")))
        .select(
            "file_name",
            posexplode(when(is_record, col("fields")).otherwise(empty_fields)).alias(
                "place", "field"
            ),
        )
        .groupBy("file_name", "place")
        .agg(
            get(lit(column_names), "place").alias("column_name"),
            inferred_type.otherwise("string").alias("inferred_type"),
            n_values.alias("n_values"),
        )
        .drop("place")
    )
