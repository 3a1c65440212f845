"""Registry for looking up built-in reports and their SQL statements by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tablelens.queries import deliveries, orders, runs, sales, scripts, streams

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (orders, deliveries, sales, scripts, runs, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_sql_statement(name: str) -> str | None:
    """Return a report's DuckDB SQL, or None if it has none (e.g. approximations and models)."""
    return getattr(import_module(f"{REPORTS[name].__module__}_sql"), name.upper(), None)
