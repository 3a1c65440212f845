"""Jobs that validate, repair and export the script catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from tablelens.operators.runs import rebuild_status
from tablelens.operators.scripts import export_json_lists, find_metadata_issues
from tablelens.plans.staging import stage
from tablelens.sources.catalog import ScriptTables, replace_rows
from tablelens.sources.tables import validate_schema
from tablelens.sources.versions import VersionedFolder


def validate_catalog(metadata: DataFrame, output_folder: str) -> DataFrame:
    """Validate the catalog's schema and every script definition.

    Publishes ``faulty_scripts``, ``sound_scripts`` and the ``issues``, which it returns.
    """
    validate_schema(metadata, "sql_metadata")
    with VersionedFolder(metadata.sparkSession, output_folder).new_version() as version:
        issues = version.write(issues=find_metadata_issues(metadata))["issues"]
        version.write(
            faulty_scripts=metadata.join(issues, "script_id", "left_semi"),
            sound_scripts=metadata.join(issues, "script_id", "left_anti"),
        )
    return issues


def repair_catalog(spark: SparkSession, tables: ScriptTables) -> DataFrame:
    """Apply attempts recorded in the history but not the catalog, e.g. after an interrupted run.

    Returns the catalog with ``repaired`` flagging the rows that changed.
    """
    rebuilt = stage(
        rebuild_status(*tables.read(spark)), n_repaired=count_if("repaired")
    )
    if rebuilt.metrics["n_repaired"]:
        replace_rows(rebuilt.rows.drop("repaired"), tables.metadata)
    return rebuilt.rows


def export_lists(metadata: DataFrame, output_folder: str) -> DataFrame:
    """Publish and return ``json_lists``: each script's files and parents as JSON arrays."""
    output = VersionedFolder(metadata.sparkSession, output_folder)
    return output.publish(json_lists=export_json_lists(metadata))["json_lists"]
