"""Inputs for the script reports, loaded as DataFrames or registered under unique catalog names."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablelens.filesystem import qualify_path
from tablelens.operators.files import get_latest_listing
from tablelens.plans.concurrency import map_concurrently
from tablelens.plans.staging import scratch_path
from tablelens.sources.catalog import ScriptTables, create_table
from tablelens.sources.tables import load_table

METADATA = "sql_metadata"
HISTORY = "execution_history"


def load_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest listing of the scripts' input folder."""
    return get_latest_listing(load_table(spark, data_dir, "folder_listings"))


def load_catalog_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the script catalog and the execution history."""
    return load_table(spark, data_dir, METADATA), load_table(spark, data_dir, HISTORY)


def load_graph_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the script catalog, the execution history and the latest file listing."""
    return *load_catalog_and_history(spark, data_dir), load_latest_listing(
        spark, data_dir
    )


@contextmanager
def registered(
    spark: SparkSession, data_dir: str, writable: Collection[str] = ()
) -> Iterator[ScriptTables]:
    """Register the script metadata and history in the Spark catalog until the context exits.

    Tables in ``writable`` are copied to the scratch directory as external tables; the others
    are temporary views. Dropping them deletes no files, so DataFrames created inside the
    context remain readable.
    """
    catalog_names = {
        table: f"{table}_{uuid.uuid4().hex}" for table in (METADATA, HISTORY)
    }

    def register_table(table: str) -> None:
        df = load_table(spark, data_dir, table)
        if table in writable:
            create_table(
                df,
                catalog_names[table],
                qualify_path(spark, scratch_path(spark, table)),
            )
        else:
            df.createTempView(catalog_names[table])

    try:
        map_concurrently(spark, register_table, list(catalog_names))
        yield ScriptTables(catalog_names[METADATA], catalog_names[HISTORY])
    finally:
        for table, name in catalog_names.items():
            spark.sql(
                f"DROP {'TABLE' if table in writable else 'VIEW'} IF EXISTS {name}"
            )
