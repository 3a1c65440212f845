"""Quote column names and generate collision-free names for temporary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so dots, spaces and backticks are treated literally."""
    return f"`{name.replace('`', '``')}`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
