"""List a landing directory as a batch or streaming DataFrame."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablelens.filesystem import resolve_arrow_path
from tablelens.plans.staging import discarding_staged, materialize
from tablelens.sources.file_streams import parquet_stream
from tablelens.sources.incremental import AppendOnlyTable
from tablelens.sources.tables import SCHEMAS

_ENTRY_COLUMNS = "file_name string, size_bytes bigint, modified_at timestamp_ntz"
_ENTRY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_BATCH_ROWS = 10_000

# Every reader scans all names. Above this limit, that cost outweighs parallel metadata lookups.
_MAX_READERS = 4


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Eagerly list the top-level entries of ``folder`` using the ``folder_listings`` schema.

    Spark's file sources skip empty files, subdirectories and names starting with ``_`` or ``.``.
    Scripts often wait for exactly these marker files, so executors query the file system directly.
    On a mounted file system, each task streams the names and fetches metadata for its own shard, so
    no task holds the full listing in memory. For object stores and HDFS, Arrow returns the whole
    listing at once, so a single task is used.

    No files are opened. Subdirectories have a null size, and timestamps are in UTC. The listing is
    materialized so that all consumers see the same rows.
    """
    fs, path = resolve_arrow_path(spark, folder)
    is_mounted = isinstance(fs, LocalFileSystem)
    num_shards = (
        min(spark.sparkContext.defaultParallelism, _MAX_READERS) if is_mounted else 1
    )

    def list_shard(shard_id: int) -> Iterator[FileInfo]:
        if not is_mounted:
            yield from fs.get_file_info(FileSelector(path))
            return
        with os.scandir(path) as entries:
            shard_paths = (
                e.path
                for e in entries
                if zlib.crc32(os.fsencode(e.name)) % num_shards == shard_id
            )
            yield from (
                info
                for info in map(fs.get_file_info, shard_paths)
                if info.type != FileType.NotFound
            )

    def list_entries(
        shard_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id in (i for batch in shard_batches for i in batch["id"].to_pylist()):
            for batch in batched(list_shard(shard_id), _BATCH_ROWS):
                columns = zip(
                    *((entry.base_name, entry.size, entry.mtime) for entry in batch)
                )
                yield pa.record_batch(
                    [list(column) for column in columns], schema=_ENTRY_SCHEMA
                )

    now = datetime.now(timezone.utc).replace(tzinfo=None)
    listed_at = lit(now.isoformat()).cast("timestamp_ntz").alias("listed_at")
    entries_df = spark.range(num_shards, numPartitions=num_shards).mapInArrow(
        list_entries, _ENTRY_COLUMNS
    )
    return materialize(
        entries_df.select("file_name", listed_at, "size_bytes", "modified_at")
    )


def note_new_entries(spark: SparkSession, folder: str, listings_path: str) -> None:
    """List ``folder`` and append any new entries to the table at ``listings_path``."""
    listings_table = AppendOnlyTable(
        spark, listings_path, SCHEMAS["folder_listings"], ["file_name"]
    )
    with discarding_staged():
        listings_table.append_new(list_folder(spark, folder))


def stream_folder_listings(
    spark: SparkSession, folder: str, listings_path: str
) -> DataFrame:
    """Stream the entries of ``folder`` as listing rows, including hidden and empty files.

    The stream reads from an intermediate table at ``listings_path``. The directory is listed once
    at call time; call ``note_new_entries`` to feed later entries to a running stream.
    """
    note_new_entries(spark, folder, listings_path)
    return parquet_stream(spark, listings_path, SCHEMAS["folder_listings"])
