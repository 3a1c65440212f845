"""Read and write Spark catalog tables."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablelens import filesystem
from tablelens.functions.names import named, quote_identifier
from tablelens.session import overridden
from tablelens.sources.incremental import ATTEMPT_SETTING, generate_attempt_id
from tablelens.sources.tables import validate_schema

_SNAPSHOT_SUFFIX = re.compile(r"(\.snapshot-[0-9a-f]{32})?/?\Z")
_REPLACEABLE_FORMATS = ("parquet", "orc", "avro", "json")


@dataclass(frozen=True)
class ScriptTables:
    """Catalog names of the script metadata and execution history tables."""

    metadata: str = "sql_metadata"
    history: str = "execution_history"

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the current contents of both tables and validate their schemas."""
        return (
            validate_schema(scan_table(spark, self.metadata), "sql_metadata"),
            validate_schema(scan_table(spark, self.history), "execution_history"),
        )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a catalog table, including recent writes from other sessions."""
    _move_partitions(spark, name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def create_table(rows: DataFrame, name: str, location: str) -> None:
    """Write ``rows`` to ``location`` as a new external Parquet table."""
    rows.write.format("parquet").option("path", location).saveAsTable(name)


def append_rows(rows: DataFrame, name: str) -> None:
    """Append ``rows`` as new files, matching columns by name and filling missing ones with null."""
    spark = rows.sparkSession
    columns = [
        (
            named(field.name)
            if field.name in rows.columns
            else lit(None).cast(field.dataType)
        )
        for field in spark.table(name).schema
    ]
    with overridden(spark, ATTEMPT_SETTING, generate_attempt_id()):
        rows.select(*columns).write.insertInto(name)


def check_replaceable(spark: SparkSession, name: str) -> None:
    """Raise unless ``replace_rows`` supports the table's format. Call before any other writes."""
    if (
        _describe_table(spark, name).get("provider", "").lower()
        not in _REPLACEABLE_FORMATS
    ):
        raise ValueError(
            f"Only {', '.join(_REPLACEABLE_FORMATS)} tables can be updated: {name}"
        )


def replace_rows(rows: DataFrame, name: str) -> None:
    """Atomically overwrite a table, preserving its format, partitioning and bucketing.

    The data is written to a sibling snapshot directory, which then becomes the table location.
    ``rows`` can therefore be derived from the table itself, and an interrupted write leaves the
    table unchanged. Partition locations are updated one at a time; if that step is interrupted,
    the next ``scan_table`` call completes it.
    """
    spark = rows.sparkSession
    check_replaceable(spark, name)
    snapshot_id = uuid.uuid4().hex
    snapshot_path = _SNAPSHOT_SUFFIX.sub(
        f".snapshot-{snapshot_id}", _describe_table(spark, name)["location"], 1
    )
    params = {
        "name": name,
        "twin": f"snapshot_{snapshot_id}",
        "snapshot": snapshot_path,
    }
    spark.sql(
        "CREATE TABLE IDENTIFIER(:twin) LIKE IDENTIFIER(:name) LOCATION :snapshot",
        params,
    )
    try:
        append_rows(rows, params["twin"])
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:twin)", params)
    spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :snapshot", params)
    _move_partitions(spark, name)


def _describe_table(spark: SparkSession, name: str) -> dict:
    description_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    return json.loads(description_df.collect()[0][0])


def _move_partitions(spark: SparkSession, name: str) -> None:
    """Point an overwritten table's partition locations at its snapshot, if not already done."""
    table = _describe_table(spark, name)
    if (
        not table.get("partition_columns")
        or not _SNAPSHOT_SUFFIX.search(table["location"])[1]
    ):
        return
    marker_path = f"{table['location']}/_PARTITIONS_MOVED"
    if filesystem.exists(spark, marker_path):
        return
    for (partition_dir,) in spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:name)", {"name": name}
    ).collect():
        keys, values = zip(
            *(map(unquote, part.split("=", 1)) for part in partition_dir.split("/"))
        )
        partition_spec = ", ".join(f"{quote_identifier(key)} = ?" for key in keys)
        filesystem.make_folder(spark, f"{table['location']}/{partition_dir}")
        spark.sql(
            f"ALTER TABLE IDENTIFIER(?) PARTITION ({partition_spec}) SET LOCATION ?",
            [name, *values, f"{table['location']}/{partition_dir}"],
        )
    spark.catalog.recoverPartitions(name)
    filesystem.touch(spark, marker_path)
