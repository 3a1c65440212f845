"""Execute SQL scripts on the cluster in dependency order."""

from __future__ import annotations

import math
import re
import secrets
import time
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from itertools import batched, count

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from tablelens.filesystem import qualify_path
from tablelens.functions.reports import FAILED, SUCCESS
from tablelens.jobs.recording import add_run_id_column
from tablelens.operators.files import get_latest_listing
from tablelens.operators.readiness import unmet_parents, filter_file_deps_met
from tablelens.operators.runs import rebuild_status
from tablelens.operators.scripts import key_by_parent_id, pending_scripts, successes
from tablelens.plans.concurrency import map_concurrently
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import (
    force_evaluation,
    discarding_staged,
    materialize,
    scratch_path,
    stage,
    write_table,
)
from tablelens.sources.catalog import (
    ScriptTables,
    append_rows,
    replace_rows,
    scan_table,
)
from tablelens.sources.incremental import AppendOnlyTable

# Maximum number of scripts to run before committing their outcomes to the history.
_SCRIPTS_PER_COMMIT = 1_000

_OUTCOME = """work string, status string, execution_duration bigint, error_message string,
    execution_time timestamp_ntz"""

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])++", re.DOTALL)
_NO_CODE = re.compile(rf"(?:{_COMMENT}|\s)*+", re.DOTALL)


def read_script_texts(spark: SparkSession, root: str) -> DataFrame:
    """Read each ``.sql`` file under ``root`` as ``script_path`` (e.g. /a/b.sql) and ``sql_text``."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.sql"}
    files = spark.read.format("binaryFile").options(**options).load(root)
    path_start = len(qualify_path(spark, root)) + 1
    return files.selectExpr(
        f"substring(path, {path_start}) AS script_path", "string(content) AS sql_text"
    )


@discarding_staged()
def execute_scripts(
    listings: DataFrame,
    texts: DataFrame,
    tables: ScriptTables,
    at_once: int = 8,
    read_only: bool = False,
    prepare: Callable[[SparkSession], None] = lambda session: None,
) -> DataFrame:
    """Run pending scripts wave by wave until none is ready, and return the attempts by ``wave``.

    ``texts`` holds the ``sql_text`` for each ``script_path``: semicolon-separated Spark SQL
    statements, or a ``BEGIN ... END`` block. Up to ``at_once`` scripts run concurrently, each in a
    new session initialised by ``prepare``, so their temporary views are isolated. If all scripts
    are ``read_only``, such as reports and checks, each distinct SQL text runs once and its outcome
    is joined back to every script with that text.

    Each script is attempted once, and only a success unblocks its children. Outcomes are appended
    to the history during the run and merged into the catalog at the end. After an interruption,
    only scripts that failed or have no recorded outcome are rerun, so scripts should be idempotent.
    """
    spark = listings.sparkSession
    add_run_id_column(spark, tables.history)
    _merge_statuses(spark, tables)
    metadata, history = tables.read(spark)
    scripts_with_inputs = filter_file_deps_met(
        pending_scripts(metadata), get_latest_listing(listings)
    )
    dedup_key = expr(
        "sha2(coalesce(sql_text, ''), 256)" if read_only else "string(script_id)"
    )
    paths = materialize(scripts_with_inputs.select("script_id", "script_path"))
    joined = join_lookup(paths, texts, "script_path", "left")
    scripts_with_sql = materialize(
        joined.select("script_id", dedup_key.alias("work"), "sql_text")
    )
    scripts = scripts_with_sql.drop("sql_text")
    outcomes = AppendOnlyTable(
        spark, scratch_path(spark, "outcomes"), _OUTCOME, ["work"]
    )
    run_script = partial(_attempt, spark, prepare)
    tracker = _DependencyTracker(unmet_parents(pending_scripts(metadata), history))

    def run_wave(wave_scripts: DataFrame) -> None:
        """Run scripts with no cached outcome, fetched by partition, and log the whole wave."""
        cached_outcomes = outcomes.read()
        if read_only:
            append_rows(
                join_lookup(wave_scripts, cached_outcomes, "work"), tables.history
            )
        cache_misses = wave_scripts.join(cached_outcomes, "work", "left_anti").select(
            "script_id", "work"
        )
        distinct_misses = stage(cache_misses.dropDuplicates(["work"]))
        if not distinct_misses.n_rows:
            return
        to_run = join_lookup(
            scripts_with_sql, distinct_misses.rows, ["script_id", "work"], "left_semi"
        )
        for batch in batched(
            to_run.dropDuplicates(["work"]).toLocalIterator(), _SCRIPTS_PER_COMMIT
        ):
            results = pa.Table.from_pylist(
                map_concurrently(spark, run_script, batch, at_once)
            )
            new_outcomes = spark.createDataFrame(results, outcomes.schema).coalesce(1)
            append_rows(join_lookup(wave_scripts, new_outcomes, "work"), tables.history)
            if read_only:
                outcomes.append_new(new_outcomes)

    # Wave n is logged with run id first_run_id + n, which identifies this run's attempts.
    first_run_id = secrets.randbits(62)
    ready = stage(scripts.join(tracker.waits, "script_id", "left_anti"))
    for run_id in count(first_run_id):
        if not ready.n_rows:
            break
        run_wave(ready.rows.withColumn("run_id", lit(run_id)))
        wave_attempts = scan_table(spark, tables.history).filter(
            col("run_id") == run_id
        )
        unblocked = tracker.release(successes(wave_attempts))
        ready = stage(join_lookup(scripts, unblocked, "script_id", "left_semi"))
    _merge_statuses(spark, tables)
    attempts = scan_table(spark, tables.history).filter(
        col("run_id").between(first_run_id, run_id)
    )
    return attempts.select(
        (col("run_id") - first_run_id).cast("int").alias("wave"),
        "script_id",
        "status",
        "execution_duration",
        "error_message",
        "execution_time",
    )


def split_statements(text: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments. A ``BEGIN`` block is not split."""
    if text[_NO_CODE.match(text).end() :].upper().startswith("BEGIN"):
        return [text]
    return [part for part in _STATEMENT.findall(text) if not _NO_CODE.fullmatch(part)]


class _DependencyTracker:
    """Tracks how many of each script's ``unmet_parents`` have succeeded across waves.

    Stored tables are first filtered to the current wave's ids, which are staged so their size is
    known. A small wave therefore does not shuffle or write unrelated scripts.
    """

    def __init__(self, unmet_deps: DataFrame) -> None:
        parent_count_expr = "count(*) OVER (PARTITION BY script_id) AS n_awaited"
        self.waits = materialize(unmet_deps.selectExpr("*", parent_count_expr))
        self._folder = scratch_path(unmet_deps.sparkSession, "met-parents")
        self._waves = count()

    def release(self, succeeded: DataFrame) -> DataFrame:
        """Return the ids whose last unmet parent just ``succeeded``. Pass each script only once."""
        parents = materialize(key_by_parent_id(succeeded))
        children = write_table(
            join_lookup(self.waits, parents, "parent_id", "left_semi")
            .groupBy("script_id", "n_awaited")
            .agg(expr("count(*) AS n_met")),
            f"{self._folder}/wave={next(self._waves)}",
        )
        all_waves = succeeded.sparkSession.read.schema(children.schema).parquet(
            self._folder
        )
        return materialize(
            join_lookup(all_waves, children, "script_id", "left_semi")
            .groupBy("script_id", "n_awaited")
            .agg(expr("sum(n_met) AS n_met"))
            .filter("n_met = n_awaited")
            .select("script_id")
        )


def _attempt(
    spark: SparkSession, prepare: Callable[[SparkSession], None], script: Row
) -> dict[str, object]:
    """Run one script, stopping at the first failed statement, and return its outcome."""
    statements = split_statements(script.sql_text or "")
    session = spark.newSession()
    prepare(session)
    start_time = time.monotonic()
    error = "" if statements else "No SQL was found at the script's path"
    try:
        for statement in statements:
            result = session.sql(statement)
            if not result.isLocal():
                # Commands run eagerly, but queries are lazy and need an action.
                force_evaluation(result)
    except (PySparkException, Py4JJavaError) as exc:
        error = str(exc).partition("JVM stacktrace")[0].strip() or type(exc).__name__
    return {
        "work": script.work,
        "status": FAILED if error else SUCCESS,
        "execution_duration": math.ceil((time.monotonic() - start_time) * 1000),
        "error_message": error,
        "execution_time": datetime.now(timezone.utc).replace(tzinfo=None),
    }


def _merge_statuses(spark: SparkSession, tables: ScriptTables) -> None:
    """Update catalog statuses from all attempts logged with a run id, across all runs."""
    metadata, history = tables.read(spark)
    # Stage the attempts so their size is known and a small set does not shuffle the catalog.
    attempts = materialize(
        history.filter("run_id IS NOT NULL").drop("run_id", "error_message")
    )
    merged = rebuild_status(metadata, attempts)
    replace_rows(merged.drop("repaired"), tables.metadata)
