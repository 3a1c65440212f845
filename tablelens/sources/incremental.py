"""Incrementally loaded Parquet tables with idempotent batch writes."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tablelens import filesystem
from tablelens.plans.limits import task_rows
from tablelens.plans.staging import discarding_staged, materialize, stage
from tablelens.sources.versions import Version, VersionedFolder

# Hadoop's committer publishes all completed task output under this ID, including output left by
# a killed job. Using a unique ID per append prevents duplicate rows.
ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"

_PARTITION_COLUMN = "part"


def generate_attempt_id() -> str:
    """Generate a random ``ATTEMPT_SETTING`` value to distinguish this write from earlier ones."""
    return str(1 + secrets.randbelow(2**31 - 1))


def filter_new_rows(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    time_key: str | None = None,
) -> DataFrame:
    """Return rows of ``batch_df`` whose ``keys`` are not in ``existing_df`` (null-safe comparison).

    ``existing_df`` is first filtered to the batch's keys to avoid shuffling it for a small batch.
    If ``time_key`` (one of the keys) is given, files outside the batch's time range are skipped.
    """
    bounds = {}
    if time_key:
        bounds = {
            "first": F.min(time_key).cast("string"),
            "last": F.max(time_key).cast("string"),
        }
    staged = stage(batch_df, **bounds)
    if time_key:
        time_col = col(time_key)
        time_type = batch_df.schema[time_key].dataType
        min_time, max_time = (
            lit(staged.metrics[bound]).cast(time_type) for bound in bounds
        )
        existing_df = existing_df.filter(
            time_col.between(min_time, max_time) | time_col.isNull()
        )
    return _anti_join_on_keys(staged.rows, existing_df, keys)


def _anti_join_on_keys(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    existing_keys_df = existing_df.select(
        *(col(key).alias(f"_stored_{key}") for key in keys)
    )
    join_condition = [col(key).eqNullSafe(col(f"_stored_{key}")) for key in keys]
    matched_keys_df = existing_keys_df.join(batch_df, join_condition, "left_semi")
    return batch_df.join(matched_keys_df, join_condition, "left_anti")


def partition_by_day(time_key: str) -> Column:
    """Return a daily partition expression. Null timestamps get their own partition."""
    return col(time_key).cast("date")


def partition_by_hash(keys: Sequence[str], num_partitions: int) -> Column:
    """Return an expression that hashes ``keys`` into ``num_partitions`` roughly even partitions."""
    return pmod(xxhash64(*keys), num_partitions)


class AppendOnlyTable:
    """An append-only Parquet table with unique keys. Assumes a single writer.

    ``partition`` is a date or integer expression derived from the keys. Each partition is stored in
    its own subdirectory, and a batch is deduplicated only against the partitions it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = _to_nullable_schema(schema)
        self.keys = keys
        self.partition = partition

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the rows of ``near`` map to."""
        if not filesystem.exists(self.spark, self.path):
            return _create_empty_df(self.spark, self.schema)
        if near is not None and self.partition is not None:
            return _read_partitions(
                self.path, self.schema, near.select(_partition_name(self.partition))
            )
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .drop(_PARTITION_COLUMN)
        )

    def append_new(self, batch_df: DataFrame) -> None:
        """Append rows whose keys are not yet in the table. Keys must be unique in ``batch_df``."""
        batch_df = batch_df.to(self.schema)
        partition_cols = []
        with discarding_staged():
            if filesystem.exists(self.spark, self.path):
                batch_df = materialize(batch_df)
                batch_df = _anti_join_on_keys(
                    batch_df, self.read(near=batch_df), self.keys
                )
            if self.partition is not None:
                batch_df, partition_cols = _repartition_for_write(
                    batch_df, self.partition
                ), [_PARTITION_COLUMN]
            writer = batch_df.write.option(ATTEMPT_SETTING, generate_attempt_id())
            writer.parquet(self.path, mode="append", partitionBy=partition_cols)


class UpsertTable:
    """A merge-on-read table that a stream upserts into once per micro-batch.

    Parquet cannot be updated in place, so each batch writes only its changed rows and readers take
    the latest row per key. Every ``fold_every`` versions, the table is compacted into a full
    snapshot to bound read cost. Snapshots are hash-partitioned by key into task-sized partitions,
    so looking up a few keys reads only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        fold_every: int = 16,
    ) -> None:
        self.versions = VersionedFolder(spark, path)
        self.schema = _to_nullable_schema(schema)
        self.keys = keys
        self.fold_every = fold_every

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``only``."""
        if only is None:
            return self._newest_rows(self._layers())
        keys_df = only.to(
            StructType([self.schema[key] for key in self.keys])
        ).distinct()
        layers = [
            df.join(keys_df, list(self.keys), "left_semi")
            for df in self._layers(keys_df)
        ]
        return self._newest_rows(layers)

    def initialize(self, build_rows: Callable[[], DataFrame]) -> None:
        """Write the initial rows unless the table already exists."""
        self._commit(0, build_rows)

    def upsert(self, batch_id: int, build_changes: Callable[[], DataFrame]) -> bool:
        """Upsert rows by key. Return False without writing if the batch was already applied."""
        return self._commit(batch_id + 1, build_changes)

    def _commit(
        self, version_number: int, build_changes: Callable[[], DataFrame]
    ) -> bool:
        latest = self.versions.latest()
        if latest is not None and latest.number >= version_number:
            return False
        with discarding_staged(), self.versions.new_version(version_number) as version:
            changes_df = build_changes().to(self.schema)
            if version_number % self.fold_every:
                version.write(rows=changes_df)
            else:
                snapshot = stage(self._newest_rows([changes_df, *self._layers()]))
                num_partitions = snapshot.n_rows // task_rows(version.spark) + 1
                partitioned_df = _repartition_for_write(
                    snapshot.rows, partition_by_hash(self.keys, num_partitions)
                )
                partitioned_df.write.parquet(
                    f"{version.path}/parts-{num_partitions}",
                    partitionBy=_PARTITION_COLUMN,
                )
        return True

    def _layers(self, keys_df: DataFrame | None = None) -> list[DataFrame]:
        layers = []
        for version in self.versions.newest_first():
            if version.number % self.fold_every == 0:
                return [*layers, self._whole_table(version, keys_df)]
            layers.append(
                version.spark.read.schema(self.schema).parquet(f"{version.path}/rows")
            )
        return layers

    def _whole_table(self, version: Version, keys_df: DataFrame | None) -> DataFrame:
        (dir_name,) = filesystem.list_child_names(
            version.spark, version.path, matching="{rows,parts-*}"
        )
        path = f"{version.path}/{dir_name}"
        num_partitions = int(dir_name.partition("-")[2] or 1)
        if keys_df is None or num_partitions == 1:
            return (
                version.spark.read.schema(self.schema)
                .parquet(path)
                .drop(_PARTITION_COLUMN)
            )
        return _read_partitions(
            path,
            self.schema,
            keys_df.select(
                _partition_name(partition_by_hash(self.keys, num_partitions))
            ),
        )

    def _newest_rows(self, layers: Sequence[DataFrame]) -> DataFrame:
        if len(layers) <= 1:
            return (
                layers[0]
                if layers
                else _create_empty_df(self.versions.spark, self.schema)
            )
        ranked_layers = [
            layer.withColumn("_age", lit(age)) for age, layer in enumerate(layers)
        ]
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        latest = reduce(DataFrame.unionByName, ranked_layers).groupBy(*self.keys)
        latest = latest.agg(min_by(values, "_age").alias("_values"))
        return latest.select(*self.keys, "_values.*").select(*self.schema.names)


def _partition_name(partition: Column) -> Column:
    return coalesce(partition.cast("string"), lit("none"))


def _repartition_for_write(df: DataFrame, partition: Column) -> DataFrame:
    """Rebalance by partition value to avoid small files while splitting skewed partitions."""
    return df.withColumn(_PARTITION_COLUMN, _partition_name(partition)).hint(
        "rebalance", _PARTITION_COLUMN
    )


def _read_partitions(
    path: str, schema: StructType, partitions_df: DataFrame
) -> DataFrame:
    """Read the partitions named in ``partitions_df`` without listing files in any others."""
    spark = partitions_df.sparkSession
    requested_dirs = {
        f"{_PARTITION_COLUMN}={name}" for (name,) in partitions_df.distinct().collect()
    }
    child_names = filesystem.list_child_names(spark, path)
    if any(name.endswith(".parquet") for name in child_names):
        raise ValueError(
            f"{path} was written without partitions; load it into a new table"
        )
    matched_dirs = sorted(requested_dirs.intersection(child_names))
    if not matched_dirs:
        return _create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(
        *(f"{path}/{name}" for name in matched_dirs)
    )


def _to_nullable_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
