"""Batch and streaming readers for the physical lines of CSV files.

These use Spark's text source because its CSV source silently drops whitespace-only lines and
treats the first non-blank line as the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from tablelens import filesystem
from tablelens.plans.in_task import starts_of_runs
from tablelens.sources.file_streams import file_stream_reader, reject_glob_file_names
from tablelens.sources.landing import original_file_name, is_landed

_CSV_GLOB = "*.[cC][sS][vV]"


class UnreadableFilesError(ValueError):
    """Raised when a directory contains CSV files that Spark would skip."""


def check_readable(spark: SparkSession, folder: str) -> None:
    """Raise if the name of a CSV file starts with ``_`` or ``.``, which hides it from Spark."""
    hidden_files = filesystem.list_child_names(
        spark, folder, matching=f"{{[_.]*,}}{_CSV_GLOB[1:]}"
    )
    if hidden_files:
        raise UnreadableFilesError(
            f"Rename these files in {folder}: {', '.join(sorted(hidden_files))}"
        )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line as ``file_name``, ``file_path``, ``line_text`` and ``is_header`` (line 1)."""
    check_readable(spark, folder)
    return _with_file_metadata(
        spark.read.text(folder, pathGlobFilter=_CSV_GLOB), folder
    )


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream lines with the same columns as ``read_lines``, processing each file once."""
    check_readable(spark, folder)
    lines_df = file_stream_reader(spark, files_per_batch).text(
        folder, pathGlobFilter=_CSV_GLOB
    )
    return _with_file_metadata(reject_glob_file_names(lines_df), folder)


def _with_file_metadata(lines_df: DataFrame, folder: str) -> DataFrame:
    # Each task reads its blocks sequentially. Only one integer per line is sent to Python.
    first_block_id = expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    is_header_udf = arrow_udf(starts_of_runs, "boolean").asNondeterministic()
    file_name = original_file_name(
        col("_metadata.file_name"), is_landed(lines_df.sparkSession, folder)
    )
    return lines_df.select(
        file_name.alias("file_name"),
        "_metadata.file_path",
        col("value").alias("line_text"),
        is_header_udf(first_block_id).alias("is_header"),
    )
