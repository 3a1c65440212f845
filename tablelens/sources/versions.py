"""Publish job outputs atomically as new versions, leaving earlier versions unchanged."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from tablelens import filesystem
from tablelens.functions.names import named
from tablelens.plans.concurrency import map_concurrently
from tablelens.plans.staging import write_table

_COMMIT_MARKER = "_COMMITTED"
_INPUTS_MARKER = "_INPUTS-"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]{10})-[0-9a-f]+")


def fingerprint_tables(*tables: DataFrame) -> str:
    """Compute a digest of the rows in ``tables``, independent of row order and partitioning."""
    checksum_dfs = []
    for index, df in enumerate(tables):
        columns = [named(name) for name in sorted(df.columns)]
        # xxhash64 ignores nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
        checksum_dfs.append(df.agg(lit(index), count("*"), F.sum(row_hash)))
    checksums = sorted(map(tuple, reduce(DataFrame.union, checksum_dfs).collect()))
    return hashlib.sha256(repr(checksums).encode()).hexdigest()


def fingerprint_files(df: DataFrame) -> str:
    """Hash the source files' paths, sizes and modification times without reading data columns."""
    metadata = df.metadataColumn("_metadata")
    field_names = ("file_path", "file_size", "file_modification_time")
    return fingerprint_tables(
        df.select(*(metadata[name].alias(name) for name in field_names))
    )


@dataclass(frozen=True)
class Version:
    """A set of named Parquet tables that are committed together."""

    spark: SparkSession
    number: int
    path: str

    def read(self, name: str) -> DataFrame:
        """Read a table from this version."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def is_made_from(self, inputs: str) -> bool:
        """Return whether this version was created with the input fingerprint ``inputs``."""
        return filesystem.exists(self.spark, f"{self.path}/{_INPUTS_MARKER}{inputs}")

    def write(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write tables concurrently and return the written DataFrames, keyed by name.

        Pass a callable if building a table triggers Spark jobs, so those also run concurrently.
        """

        def build_and_write(name: str) -> DataFrame:
            table = tables[name]
            return write_table(
                table() if callable(table) else table, f"{self.path}/{name}"
            )

        return dict(
            zip(tables, map_concurrently(self.spark, build_and_write, list(tables)))
        )


class VersionedFolder:
    """A directory that exposes its latest committed version. Assumes a single writer.

    Each version is written to its own subdirectory and committed with a marker file, so readers
    still see the previous version if a job is interrupted. Old versions are retained.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions from newest to oldest."""
        for name in sorted(
            filesystem.list_child_names(self.spark, self.root), reverse=True
        ):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if match and filesystem.exists(
                self.spark, f"{self.root}/{name}/{_COMMIT_MARKER}"
            ):
                yield Version(self.spark, int(match[1]), f"{self.root}/{name}")

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed version."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return latest.read(name)

    @contextmanager
    def new_version(
        self, number: int | None = None, inputs: str = ""
    ) -> Iterator[Version]:
        """Open the next version for writing and commit it if the block exits without error."""
        if number is None:
            latest = self.latest()
            number = 0 if latest is None else latest.number + 1
        version = Version(
            self.spark, number, f"{self.root}/v{number:010d}-{uuid.uuid4().hex[:8]}"
        )
        yield version
        if inputs:
            filesystem.touch(self.spark, f"{version.path}/{_INPUTS_MARKER}{inputs}")
        filesystem.touch(self.spark, f"{version.path}/{_COMMIT_MARKER}")

    def publish(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write ``tables`` as the next version, commit it and return the written DataFrames."""
        with self.new_version() as version:
            return version.write(**tables)

    def publish_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return table ``name``, building and publishing it first if no version is committed."""
        return self.read(name) if self.latest() else self.publish(**{name: build})[name]
