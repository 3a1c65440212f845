"""Streaming jobs on folder listings. They detect new files but not deletions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, expr, lit, size
from pyspark.sql.streaming import DataStreamWriter

from tablelens.functions.lists import split_names
from tablelens.operators.readiness import script_deps_met
from tablelens.operators.scripts import needed_files, pending_scripts
from tablelens.plans.joins import join_lookup
from tablelens.sources.incremental import (
    AppendOnlyTable,
    UpsertTable,
    partition_by_hash,
)
from tablelens.sources.versions import VersionedFolder
from tablelens.streaming.base import StreamJob, for_each_batch


class FileArrivals(StreamJob):
    """Deduplicates a stream of folder listings, emitting each file name once."""

    @property
    def arrivals_path(self) -> str:
        """The output path that file arrivals are appended to."""
        return f"{self.state_folder}/arrivals"

    def read(self) -> DataFrame:
        """Return each ``file_name`` seen so far, with ``listed_at`` from its first processed row."""
        reader = self.spark.read.schema("file_name string, listed_at timestamp_ntz")
        return reader.parquet(self.arrivals_path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        arrivals = stream.select("file_name", "listed_at").dropDuplicates(["file_name"])
        return arrivals.writeStream.format("parquet").option("path", self.arrivals_path)


class ReadinessOnArrival(StreamJob):
    """Incrementally updates the readiness of pending scripts from a stream of folder listings.

    The catalog and history are snapshotted on first start. Each micro-batch appends new file names
    to the ledger and decrements the missing-file count of only the scripts that depend on them.
    The ledger is hash-partitioned into ``n_ledger_partitions`` partitions, also fixed on first
    start, and a micro-batch reads only the partitions for its file names.
    """

    def __init__(
        self,
        metadata: DataFrame,
        history: DataFrame,
        state_folder: str,
        n_ledger_partitions: int = 16,
    ) -> None:
        super().__init__(metadata.sparkSession, state_folder)
        self.pending = pending_scripts(metadata)
        self.history = history
        self.ledger = AppendOnlyTable(
            self.spark,
            f"{state_folder}/ledger",
            "file_name string, batch_id bigint",
            keys=["file_name"],
            partition=partition_by_hash(
                ["file_name"], self._settled_parts(n_ledger_partitions)
            ),
        )
        self.readiness = UpsertTable(
            self.spark,
            f"{state_folder}/readiness",
            "script_id bigint, n_missing bigint,"
            " file_deps_met boolean, sql_deps_met boolean, execution_ready boolean",
            keys=["script_id"],
        )

    def read(self) -> DataFrame:
        """Return the missing-file count and readiness flags for each pending script."""
        return self.readiness.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        baseline = VersionedFolder(self.spark, f"{self.state_folder}/baseline")
        file_deps = baseline.publish_once(
            "needed_files", lambda: needed_files(self.pending)
        )
        self.readiness.initialize(self._before_any_file)
        return for_each_batch(
            stream.select("file_name"), partial(self._refresh, file_deps)
        )

    def _settled_parts(self, n_requested: int) -> int:
        layout = VersionedFolder(self.spark, f"{self.state_folder}/ledger_layout")
        partition_count_df = self.spark.range(
            n_requested, n_requested + 1, numPartitions=1
        )
        return layout.publish_once("n_parts", lambda: partition_count_df).first()[0]

    def _before_any_file(self) -> DataFrame:
        n_files = size(array_distinct(split_names("dependencies"))).alias("n_missing")
        deps_status = script_deps_met(self.pending, self.history)
        return _with_readiness_flags(
            self.pending.select("script_id", n_files).join(deps_status, "script_id")
        )

    def _refresh(
        self, file_deps: DataFrame, file_names: DataFrame, batch_id: int
    ) -> None:
        self.ledger.append_new(
            file_names.distinct().withColumn("batch_id", lit(batch_id))
        )

        def decrement_missing_counts() -> DataFrame:
            new_files = self.ledger.read(near=file_names).filter(
                col("batch_id") == batch_id
            )
            satisfied_deps = join_lookup(file_deps, new_files, "file_name", "left_semi")
            arrival_counts = satisfied_deps.groupBy("script_id").agg(
                expr("count(*) AS n_arrived")
            )
            affected_scripts = self.readiness.read(only=arrival_counts).join(
                arrival_counts, "script_id"
            )
            return _with_readiness_flags(
                affected_scripts.withColumn("n_missing", expr("n_missing - n_arrived"))
            )

        self.readiness.upsert(batch_id, decrement_missing_counts)


def _with_readiness_flags(scripts: DataFrame) -> DataFrame:
    return scripts.withColumns(
        {
            "file_deps_met": expr("n_missing = 0"),
            "execution_ready": expr("n_missing = 0 AND sql_deps_met"),
        }
    )
