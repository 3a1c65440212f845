"""Replay an archived table through a streaming job to build or rebuild the job's state.

Rows are written to a landing directory in batches. For each batch, the job resumes from its
checkpoint, processes all available data and stops.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from tablelens.plans.limits import (
    SHUFFLE_PARTITIONS_SETTING,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from tablelens.session import overridden
from tablelens.sources.csv_files import csv_stream
from tablelens.sources.file_streams import parquet_stream
from tablelens.sources.landing import land_csv_files
from tablelens.streaming.base import StreamJob

_BYTES_PER_PARTITION = 16 * 2**20


def split_into_batches(
    df: DataFrame, key_cols: Sequence[str], n_batches: int
) -> list[DataFrame]:
    """Split ``df`` by the hash of ``key_cols``, assigning each row to exactly one batch.

    Boundaries span the observed hash range, so even two files end up in separate batches.
    """
    key_hash = xxhash64(*key_cols)
    min_hash, max_hash = df.agg(F.min(key_hash), F.max(key_hash)).first()
    if min_hash is None:
        return [df]
    bounds = [
        min_hash + (max_hash - min_hash + 1) * n // n_batches
        for n in range(n_batches + 1)
    ]
    return [
        df.filter(key_hash.between(start, end - 1)) for start, end in pairwise(bounds)
    ]


def backfill(
    job: StreamJob, df: DataFrame, landing_dir: str, n_batches: int = 2
) -> DataFrame:
    """Replay ``df`` through ``job`` as Parquet files and return the job's result."""
    for batch_df in split_into_batches(df, df.columns, n_batches):
        batch_df.write.parquet(landing_dir, mode="append")
        _run_available_now(job, parquet_stream(job.spark, landing_dir, df.schema), df)
    return job.read()


def backfill_csv(
    job: StreamJob,
    lines: DataFrame,
    schema: StructType,
    landing_dir: str,
    n_batches: int = 2,
) -> DataFrame:
    """Replay archived ``lines`` through ``job`` as CSV files and return the job's result."""
    for batch_df in split_into_batches(lines, ["file_name"], n_batches):
        land_csv_files(batch_df, landing_dir, schema.names)
        _run_available_now(job, csv_stream(job.spark, landing_dir, schema), lines)
    return job.read()


def _run_available_now(job: StreamJob, stream: DataFrame, source_df: DataFrame) -> None:
    # AQE cannot coalesce streaming state partitions, so derive their count from the input size.
    spark = job.spark
    n_cores = spark.sparkContext.defaultParallelism
    target_partitions = max(
        n_cores, estimate_size_bytes(source_df) // _BYTES_PER_PARTITION
    )
    n_partitions = min(target_partitions, get_shuffle_partitions(spark))
    with overridden(spark, SHUFFLE_PARTITIONS_SETTING, str(n_partitions)):
        query = job.start(stream)
    query.awaitTermination()
