"""Staging of intermediate tables in the cluster's shared scratch folder.

Writing a DataFrame and reading it back truncates its lineage, freezes nondeterministic results, and
gives the optimizer an actual size instead of an estimate. The files are stored under
``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tablelens import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_process_scratch_folders: dict[str, str] = {}
_scoped_staging_paths: ContextVar[dict[str, SparkSession] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors.

    Local mode falls back to a temporary folder; on a cluster it must be configured explicitly.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="tablelens-")).as_uri()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in a per-process scratch folder that is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _process_scratch_folders:
        folder = f"{shared_folder.rstrip('/')}/tablelens-{uuid.uuid4().hex}"
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _process_scratch_folders[shared_folder] = folder
    return f"{_process_scratch_folders[shared_folder]}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class StagedTable:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    metrics: Mapping[str, Any]
    _path: str


def stage(df: DataFrame, **metrics: Column) -> StagedTable:
    """Write ``df`` to a staging path, computing the aggregate ``metrics`` in the same pass."""
    path = _staging_path(df.sparkSession)
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    staged = write_table(
        df.observe(observation, expr("count(*) AS n_rows"), *aggregates), path
    )
    observed_metrics = dict(observation.get)
    return StagedTable(staged, observed_metrics.pop("n_rows"), observed_metrics, path)


def discard(*tables: StagedTable) -> None:
    """Delete the files of staged tables early. The tables must not be read afterwards."""
    for table in tables:
        _delete_staging_path(table.rows.sparkSession, table._path)


@contextmanager
def discarding_staged() -> Iterator[None]:
    """Delete all tables staged within a ``with`` block or decorated job when it exits.

    Final results must be written elsewhere.
    """
    paths: dict[str, SparkSession] = {}
    token = _scoped_staging_paths.set(paths)
    try:
        yield
    finally:
        _scoped_staging_paths.reset(token)
        for path, spark in paths.items():
            _delete_staging_path(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a staging path and read it back."""
    return write_table(df, _staging_path(df.sparkSession))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of ``df`` on the executors by writing to the ``noop`` sink."""
    df.write.format("noop").mode("append").save()


def _staging_path(spark: SparkSession) -> str:
    path = scratch_path(spark, "stage")
    if (paths := _scoped_staging_paths.get()) is not None:
        paths[path] = spark
    return path


def _delete_staging_path(spark: SparkSession, staging_path: str) -> None:
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, staging_path)
    fs.delete(hadoop_path, True)
