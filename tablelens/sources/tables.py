"""Schemas, schema validation and Parquet readers for the library's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = LongType()
_REAL = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "shop_orders": _build_schema(
        order_id=_INT, shop_id=_INT, user_id=_INT, order_amount=_REAL, created_at=_TIME
    ),
    "order_csv_lines": _build_schema(file_name=_TEXT, line_no=_INT, line_text=_TEXT),
    "sales_orders": _build_schema(
        order_id=_INT, customer_id=_INT, employee_id=_INT, shipper_id=_INT
    ),
    "order_details": _build_schema(order_id=_INT, product_id=_INT, quantity=_INT),
    "customers": _build_schema(customer_id=_INT, country=_TEXT),
    "products": _build_schema(product_id=_INT, product_name=_TEXT),
    "employees": _build_schema(employee_id=_INT, last_name=_TEXT),
    "shippers": _build_schema(shipper_id=_INT, shipper_name=_TEXT),
    "sql_metadata": _build_schema(
        script_id=_INT,
        script_name=_TEXT,
        script_path=_TEXT,
        dependencies=_TEXT,
        sql_dependencies=_TEXT,
        execution_status=_TEXT,
        last_execution_time=_TIME,
        execution_duration=_INT,
    ),
    "execution_history": _build_schema(
        script_id=_INT,
        status=_TEXT,
        execution_duration=_INT,
        error_message=_TEXT,
        execution_time=_TIME,
    ),
    "run_reports": _build_schema(
        run_id=_INT, script_id=_INT, reported_at=_TIME, report=_TEXT
    ),
    "script_texts": _build_schema(script_path=_TEXT, sql_text=_TEXT),
    "folder_listings": _build_schema(
        file_name=_TEXT, listed_at=_TIME, size_bytes=_INT, modified_at=_TIME
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``folder``."""
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def load_checked(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored schema, failing fast on a mismatch with the declared one."""
    return validate_schema(spark.read.parquet(table_path(folder, name)), name)


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against the schema for ``name`` and return it. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[name]
    }
    mismatches = [
        f"{column} should be {data_type} but is {actual_types.get(column, 'absent')}"
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df
