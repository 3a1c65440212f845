"""Streaming file sources for landing directories."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablelens.sources.landing import GLOB_METACHARACTERS

FILES_PER_BATCH = 10_000


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a reader that processes each file once, splitting backlogs into bounded micro-batches.

    ``maxFileAge`` is raised because by default Spark ignores files a week older than the newest
    one, which can include files moved into the directory.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def reject_glob_file_names(stream_df: DataFrame) -> DataFrame:
    """Add a check that fails the stream if a file name contains glob metacharacters.

    Such a name causes Spark to read the other files in the micro-batch twice.
    """
    file_name = col("_metadata.file_name")
    pattern = "|".join(re.escape(quote(char, safe="*")) for char in GLOB_METACHARACTERS)
    error_message = concat(
        lit(f"A streamed file's name may hold none of {GLOB_METACHARACTERS}: "),
        file_name,
    )
    return stream_df.filter(
        assert_true(~file_name.rlike(pattern), error_message).isNull()
    )


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``folder``."""
    reader = file_stream_reader(spark, files_per_batch).schema(schema)
    return reject_glob_file_names(reader.parquet(folder))
