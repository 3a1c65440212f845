"""An incremental index of line hashes, stored as sorted runs with LSM-style tiered compaction.

A run is a directory of Parquet files, bucketed and sorted by hash, so a merge join does not shuffle
it. Each batch adds a run to level 0, and ``fanout`` runs of one level are compacted into one of the
next. After n batches a lookup reads O(log n) runs, and an entry has been rewritten O(log n) times.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tablelens import filesystem
from tablelens.plans.limits import get_shuffle_partitions
from tablelens.session import overridden

_ENTRY_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+")
_COMPLETE = "_COMPLETE"

# Lets a sort-merge join use the buckets' existing sort order instead of sorting them again.
_BUCKET_ORDERING_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class IndexRun(NamedTuple):
    """Metadata for a sorted run covering batches ``first`` to ``last``, inclusive."""

    level: int
    first: int
    last: int
    n_buckets: int
    path: str


class LineHashIndex:
    """Maps each line hash to its document count and the ``keeper`` document that retains the line.

    The keeper is the largest ``doc_id`` with that line in the first batch that contains it. Use one
    writer at a time. A run is visible only once complete, so an interrupted job is safe to retry.
    Nothing is deleted automatically; directories not listed by ``runs`` are obsolete. ``n_buckets``
    defaults to the session's shuffle partition count and is fixed by the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        fanout: int = 3,
        n_buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("Compaction needs a fanout of at least 2")
        self._spark, self._fanout = spark, fanout
        self._folder = filesystem.qualify_path(spark, index_dir)
        runs = self.runs()
        self._n_buckets = (
            runs[0].n_buckets if runs else n_buckets or get_shuffle_partitions(spark)
        )

    def runs(self) -> list[IndexRun]:
        """Return the complete runs that compaction has not superseded, oldest first."""
        matches = map(
            _RUN_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self._spark, self._folder),
        )
        all_runs = [
            IndexRun(*map(int, m.groups()), f"{self._folder}/{m.string}")
            for m in matches
            if m
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            is_superseded = active_runs and run.first <= active_runs[-1].last
            if not is_superseded and filesystem.exists(
                self._spark, f"{run.path}/{_COMPLETE}"
            ):
                active_runs.append(run)
        return active_runs

    def n_batches(self) -> int:
        """Return the number of indexed batches."""
        return max((run.last + 1 for run in self.runs()), default=0)

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index ``lines`` (``doc_id``, ``line_hash``) under the zero-based ``batch_id``.

        Each document must belong to a single batch. Raises ``ValueError`` unless ``batch_id``
        equals ``n_batches()``, so no batch can be skipped or counted twice.
        """
        if batch_id != self.n_batches():
            raise ValueError(
                f"{self._folder} expects batch {self.n_batches()}, not {batch_id}"
            )
        line_counts = (
            lines.groupBy("line_hash")
            .agg(
                count_distinct("doc_id").alias("n_docs"),
                F.max("doc_id").alias("keeper"),
            )
            .repartition(self._n_buckets, "line_hash")
        )
        new_lines = line_counts
        for run in self.runs():
            new_lines = new_lines.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        entries = _merged([line_counts.drop("keeper"), new_lines.drop("n_docs")])
        with overridden(self._spark, _BUCKET_ORDERING_SETTING, "true"):
            self._write(entries, 0, batch_id, batch_id)
        self._compact()

    def entries(self) -> DataFrame:
        """Return one row per ``line_hash`` with its ``n_docs`` and ``keeper`` across batches."""
        run_dfs = [self._read(run) for run in self.runs()]
        return (
            _merged(run_dfs)
            if run_dfs
            else self._spark.createDataFrame([], _ENTRY_SCHEMA)
        )

    def _compact(self) -> None:
        level = 0
        while remaining_runs := [run for run in self.runs() if run.level >= level]:
            level_runs = [run for run in remaining_runs if run.level == level]
            if len(level_runs) >= self._fanout:
                entries = _merged([self._read(run) for run in level_runs])
                self._write(
                    entries, level + 1, level_runs[0].first, level_runs[-1].last
                )
            level += 1

    def _write(self, entries: DataFrame, level: int, first: int, last: int) -> None:
        run_name = f"level{level}-batches{first}to{last}-buckets{self._n_buckets}-{uuid.uuid4().hex}"
        writer = entries.repartition(self._n_buckets, "line_hash").write.format(
            "parquet"
        )
        with self._passing_table() as table:
            writer.bucketBy(self._n_buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table, path=f"{self._folder}/{run_name}")
        filesystem.touch(self._spark, f"{self._folder}/{run_name}/{_COMPLETE}")

    def _read(self, run: IndexRun) -> DataFrame:
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._passing_table() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {run.n_buckets} BUCKETS LOCATION '{location}'"
            )
            # Workaround: this filter is always true. Without it, Spark 4.1 unions the scans as
            # columnar batches, silently loses their bucketing, and leaves equal hashes unmerged.
            return self._spark.table(table).filter("n_docs > 0")

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark stores bucketing metadata only in its catalog. Dropping an external table keeps its
        files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merged(run_dfs: Sequence[DataFrame]) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), run_dfs
    )
    return combined.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    )
