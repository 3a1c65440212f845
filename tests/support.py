"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class Stop(Exception):
    """Raised by a test to stop a job at a chosen point."""


def stop(*_args: object, **_kwargs: object) -> None:
    """Raise ``Stop``. Patch this over a step to interrupt the job there."""
    raise Stop


def make_arrow_table(schema: StructType, records: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``records`` using a Spark schema."""
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_ddl: str, records: Iterable[Sequence] = ()
) -> DataFrame:
    """Build a DataFrame, taking its schema from a known table name or a DDL string."""
    schema = (
        SCHEMAS[table_or_ddl]
        if table_or_ddl in SCHEMAS
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column in ascending order."""
    return sorted(row[name] for row in df.select(name).collect())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for one, other in zip(actual_rows, expected_rows):
        assert len(one) == len(other) and all(
            map(_approx_equal, one, other)
        ), f"{one} is not {other}"


def _sort_key(row: Sequence[object]) -> tuple[list[str], list[float]]:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _approx_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the column names, types and rows DuckDB returns for ``query``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_and_written_rows(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Count the rows ``job`` shuffles and writes, using an event log in a new ``log_dir``."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        + metrics["Output Metrics"]["Records Written"]
        for event in events
        if (metrics := event.get("Task Metrics"))
    )
