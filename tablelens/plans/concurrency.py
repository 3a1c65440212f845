"""Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from operator import call
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``action`` in threads that inherit the caller's job group; return results in order.

    If it fails on one item, the others still finish before the error is raised.
    """
    # Spark mutates local properties while an action runs, so every thread needs its own copy.
    thread_initializers = [
        inheritable_thread_target(spark)(lambda: None) for _ in items[:max_workers]
    ]
    with ThreadPoolExecutor(
        max_workers, initializer=lambda: thread_initializers.pop()()
    ) as pool:
        futures = [pool.submit(copy_context().run, action, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument ``actions`` with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, call, actions)
